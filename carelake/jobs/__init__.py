"""Batch jobs. Each job writes atomically through a lake transaction."""
