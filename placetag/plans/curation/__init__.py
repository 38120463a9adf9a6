"""Curation reports for dictionary editors."""
