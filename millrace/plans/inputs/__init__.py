"""Data ingestion: load and merge delivered CSV files, and validate the stored tables."""
