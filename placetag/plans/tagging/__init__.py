"""Jobs that tag messages with a place."""
