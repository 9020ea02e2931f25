"""Batch jobs that read their inputs from and write their outputs to the given locations."""
