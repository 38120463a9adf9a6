"""The monthly pipeline: ingest, tag, export and load messages."""
