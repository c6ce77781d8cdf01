"""Model training and prediction on log data."""
