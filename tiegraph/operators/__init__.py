"""Relational building blocks over event DataFrames."""
