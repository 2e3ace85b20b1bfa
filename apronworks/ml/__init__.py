"""Predicting, explaining and forecasting component failures."""
