"""I/O for tables, raw CSV extracts, result stores and small JSON files."""
