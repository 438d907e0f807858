"""Models trained on warehouse data: demand factors, forecasts, segments and recommendations."""
