"""Ready-made jobs of ``(spark, data_dir)`` over a folder of Parquet tables, with reference SQL."""
