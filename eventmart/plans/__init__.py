"""End-to-end jobs and the catalog of queries that take (spark, data_dir)."""
