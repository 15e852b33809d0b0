"""Schemas, readers, writers and the data lake that stores job tables."""
