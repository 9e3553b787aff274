"""Jobs over a folder of feed tables: ``job(spark, base_dir, ...)`` returns a DataFrame."""
