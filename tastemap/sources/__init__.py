"""Readers and writers for the rating tables."""
