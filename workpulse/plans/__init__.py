"""Jobs over a directory of source tables: each takes (spark, source_dir) and returns a DataFrame."""
