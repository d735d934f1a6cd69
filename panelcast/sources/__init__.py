"""Typed readers and writers for the forecasting tables."""
