"""Data collection monitoring: scrape failures, coverage gaps and page changes that break extraction."""
