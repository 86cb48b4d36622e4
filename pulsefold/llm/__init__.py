"""Preparing text corpora for training: filters, deduplication, mixing, packing."""
