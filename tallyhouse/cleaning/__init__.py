"""Cleaning: normalize each staged batch and maintain the current state of customers, products and order lines."""
