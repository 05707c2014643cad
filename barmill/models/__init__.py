"""Sketch-based estimates and machine learning models for bar data."""
