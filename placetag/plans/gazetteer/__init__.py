"""Jobs that prepare, build, edit and validate the dictionaries."""
