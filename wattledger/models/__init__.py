"""Spark ML models for consumption forecasting, risk classification and load-shape clustering."""
