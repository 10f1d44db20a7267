"""Readers of the six source tables: Parquet or catalog tables by declared schema,
headed CSV extract files, and CSV extracts held as a table of lines."""
