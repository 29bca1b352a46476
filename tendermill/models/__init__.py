"""Models trained on the curated tables: forecasts, segments, outlier scores and product families."""
