"""Forecasting, risk scoring and clustering models trained on the activity tables."""
