"""Structured Streaming versions of the extraction and counting jobs over arriving review files."""
