"""Jobs: one function of (spark, tables_dir) per report, profile, model or stream."""
