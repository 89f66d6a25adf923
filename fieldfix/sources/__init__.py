"""Readers for the source tables."""
