"""Preparation of text corpora for model training: filters, deduplication, search, packing."""
