"""Prepare text corpora for language model training: counting, scanning, deduplication and mixing.

Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.
"""
