"""Preparing text corpora for language-model training: filters, near-copy removal, tokenising, packing."""
