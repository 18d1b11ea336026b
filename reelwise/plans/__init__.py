"""End-to-end jobs over the rating and party tables."""
