"""Data quality checks that identify dirty records and their impact on the reports."""
