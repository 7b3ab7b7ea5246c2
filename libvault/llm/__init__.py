"""Preparing text corpora for language-model training: clean, deduplicate, scan and pack."""
