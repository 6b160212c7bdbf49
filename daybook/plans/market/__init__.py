"""Analysis of the stored price history: trends, data quality, co-movement and forecasts."""
