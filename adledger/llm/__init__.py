"""Preparation of text corpora for training language models: cleaning, dedup, packing, search."""
