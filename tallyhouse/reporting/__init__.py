"""Reporting layer: the star schema's calendar, dimensions, SCD Type 2 histories, sales facts and summaries."""
