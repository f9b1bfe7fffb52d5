"""Forecasting and classification models trained on stored incidents and logged messages."""
