"""Preparation of language-model training data: scoring, cleaning, deduplication, tokens and packing."""
