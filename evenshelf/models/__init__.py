"""Spark models for shelf costs, shelf recommendations, clustering, topics and load forecasting."""
