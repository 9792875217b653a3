"""Maintenance and reporting jobs for the stored z-score collections."""
