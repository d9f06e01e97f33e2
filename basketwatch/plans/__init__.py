"""The end-to-end jobs, which chain extraction, comparison, findings and reporting."""
