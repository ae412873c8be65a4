"""Preparing training text at scale: packing, deduplication, secret scans,
tokens, quality and toxicity models, vector search, archives and token totals.

Each module holds one operator; ``queries`` applies them to a folder of
Parquet tables.
"""
