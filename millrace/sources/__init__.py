"""Data sources and sinks: input tables, CSV reports, persisted tables and working directories."""
