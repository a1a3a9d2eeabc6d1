"""Staging layer: load source extracts into a common schema, one batch at a time."""
