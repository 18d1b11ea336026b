"""Readers: typed tables, '::' text drops, apostrophe-delimited party files and
relational sources."""
