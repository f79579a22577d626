"""Stage runners and named jobs. Jobs take ``(spark, tables_dir)`` and return a DataFrame."""
