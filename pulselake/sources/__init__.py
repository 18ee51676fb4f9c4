"""Readers for the landing folder, the multiplexed message log and exported snapshots."""
