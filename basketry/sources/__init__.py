"""Readers, parsers and sinks: Parquet tables, raw CSV and JSON lines, itemset text and reports."""
