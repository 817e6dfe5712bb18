"""Output sinks: Parquet tables with retry-safe writes, and tables in a keyed store."""
