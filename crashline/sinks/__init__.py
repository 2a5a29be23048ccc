"""Writers for Parquet folders, the Spark catalog and relational databases."""
