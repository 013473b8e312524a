"""Scalar column expressions, each operating on one value at a time."""
