"""Corpus preparation for language-model training: scoring, deduplication, mixing, packing."""
