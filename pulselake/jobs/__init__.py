"""Batch jobs that create, load and maintain the stored tables."""
