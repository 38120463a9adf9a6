"""Place, user and language analysis of tagged messages."""
