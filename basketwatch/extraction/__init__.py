"""Extract typed observations from captured store pages."""
