"""Spark ML models: product classification, revenue forecasting and customer segmentation."""
