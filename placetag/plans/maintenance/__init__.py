"""Incremental maintenance of stored results as new months and corrections arrive."""
