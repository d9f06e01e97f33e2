"""Threshold rules that turn platform comparisons into a short, ranked list of actionable findings."""
