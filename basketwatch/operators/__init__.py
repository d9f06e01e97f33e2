"""Distributed operators that return exact results on heavily skewed data."""
