"""Models fitted to historical data. Fitting is deterministic."""
