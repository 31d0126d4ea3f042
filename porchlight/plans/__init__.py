"""Predefined queries over a folder of input tables: ``query(spark, folder) -> DataFrame``."""
