"""Operators for preparing text corpora: filtering, deduplication, personal
data, tokenisation, chat formatting and packing."""
