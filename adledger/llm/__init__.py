"""Operators for preparing language-model training data: filtering,
de-duplication, tokenising, formatting, sharding and exact search."""
