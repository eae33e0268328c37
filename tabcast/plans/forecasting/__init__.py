"""Forecast next month's units per shop and item, and blend forecasts."""
