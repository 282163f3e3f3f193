"""Cleaning, deduplicating, tokenising and packing text corpora for language model training."""
