"""Preparation of language-model training data: dedup, filters, tokens, archives, packing."""
