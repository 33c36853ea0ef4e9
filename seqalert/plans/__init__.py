"""Complete jobs over the landed tables, each taking ``(spark, data_dir)``."""
