"""Preparation of language-model training data: deduplication, extraction, scoring, mixing and packing."""
