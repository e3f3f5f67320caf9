"""Operators for preparing text corpora: archives, quality, tokens, duplicates, mixing."""
