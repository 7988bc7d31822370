"""Incremental jobs: streaming demand counts and keyed merges of return batches."""
