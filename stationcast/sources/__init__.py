"""Readers for station export data."""
