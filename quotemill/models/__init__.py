"""Models trained on the warehouse table: forecasts, segments, factors and anomaly scores."""
