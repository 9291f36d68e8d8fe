"""Jobs of (spark, tables_dir): read the input tables, run a step, return a DataFrame."""
