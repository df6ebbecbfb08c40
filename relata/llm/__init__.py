"""Operators for preparing language-model training data: deduplication, quality, mixing, tokenizing, archives."""
