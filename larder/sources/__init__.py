"""Readers for input tables and crash-safe writers for models and results."""
