"""Predictions, forecasts and other fitted models."""
