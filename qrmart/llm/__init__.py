"""Preparing text for language-model training: filters, near-duplicates, tokens, packing."""
