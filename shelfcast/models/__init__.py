"""Estimators fitted per series inside Spark tasks."""
