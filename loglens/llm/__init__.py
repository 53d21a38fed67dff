"""Preparation of text corpora for language models: scoring, filtering, deduplication and packing.

Every module holds one operation.  The operators take DataFrames and file
paths; ``jobs`` applies each of them to a folder of tables.
"""
