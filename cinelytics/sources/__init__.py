"""Table readers, CSV upload parsing and storage helpers."""
