"""Structured Streaming jobs that process message files as they arrive in a directory.

Each ``start_*`` function returns a running query. When restarted with the same directories, the query resumes
from its checkpoint with exactly-once semantics.
"""
