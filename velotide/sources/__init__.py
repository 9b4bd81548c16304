"""Readers for the stored source tables."""
