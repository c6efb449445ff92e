"""MLlib feature pipelines and model fitting, tuning and persistence."""
