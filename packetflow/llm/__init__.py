"""Preparation of text corpora for training: filtering, deduplication, search and encoding.

Each module holds one operator over a DataFrame and the query that applies it to a
stored table. Operators take texts as they are: null texts count as empty, repeated
rows each keep a row of their own, and columns they do not know pass through or are
ignored, whatever their names.
"""
