"""Operators for preparing text corpora: cleaning, deduplication, mixing,
tokenisation, classification and vector search."""
