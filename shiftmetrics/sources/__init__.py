"""Input sources: message topics and directories of Parquet tables."""
