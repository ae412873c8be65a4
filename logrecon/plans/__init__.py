"""Batch jobs and report queries built from the operators."""
