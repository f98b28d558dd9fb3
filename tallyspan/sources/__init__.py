"""Data readers, parsers and table storage."""
