"""Operators for preparing language-model training data: cleaning, de-duplication, search, mixing and packing."""
