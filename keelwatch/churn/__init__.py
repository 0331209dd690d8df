"""Churn models: features, splits, training, evaluation and forecasts."""
