"""Price and promotion trends over time."""
