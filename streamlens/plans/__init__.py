"""End-to-end jobs over the tables, each a function of ``(spark, data_dir)``."""
