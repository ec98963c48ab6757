"""Corpus operators for language-model training data: tokens, duplicates, quality, toxicity, packing, search."""
