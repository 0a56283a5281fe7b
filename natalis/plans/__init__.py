"""Jobs over a folder of tables, each ``job(spark, tables_dir) -> DataFrame``."""
