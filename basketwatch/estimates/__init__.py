"""Sketches, samples and confidence intervals that summarize a large history with known error bounds."""
