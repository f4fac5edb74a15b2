"""Build monthly series, candidate forecasts and renewal volumes from raw subscription units."""
