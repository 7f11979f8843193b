"""The Parquet tables that the jobs maintain, with their layouts and lookups."""
