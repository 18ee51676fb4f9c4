"""Prepares text corpora for language-model training: extraction, filtering, deduplication and tokenisation.

The rest of the library does not depend on this package.
"""
