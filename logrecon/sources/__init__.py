"""Readers: tables, text and binary files, CSV and external connectors."""
