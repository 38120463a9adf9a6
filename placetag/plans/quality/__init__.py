"""Resolver coverage, accuracy and diagnostics."""
