"""Table definitions, storage access and parsers for raw text data."""
