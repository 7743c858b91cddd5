"""Writers for Parquet tables, named XML files and catalog entries."""
