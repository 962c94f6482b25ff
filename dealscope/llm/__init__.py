"""Operators that prepare text corpora for training: duplicates, contamination, quality, privacy,
URL rules, token counts, packing, sharding and exact vector search."""
