"""Operators for preparing language-model training data: cleaning, deduplication, search,
archives, tokens and scoring. Each takes DataFrames and returns DataFrames."""
