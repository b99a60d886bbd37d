"""Whole jobs over a folder of tables: each takes (spark, folder, ...) and
returns a DataFrame, writing its side tables where the job calls for it."""
