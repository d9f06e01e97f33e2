"""Loading the JSON and CSV result files that collectors deliver, and exporting the history in those formats."""
