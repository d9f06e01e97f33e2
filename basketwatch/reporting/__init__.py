"""Reporting outputs: chart data, dashboard tables and the executive report."""
