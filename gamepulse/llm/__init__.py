"""Preparing text corpora: counting, cleaning, deduplicating, checking and mixing documents."""
