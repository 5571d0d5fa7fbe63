"""Readers and writers for input tables, raw text deliveries, shapefiles and stored results."""
