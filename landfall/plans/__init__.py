"""Jobs: each module holds DataFrame-level functions and query entry points
of the form ``query(spark, tables_dir)`` that read Parquet input tables."""
