"""Parsing, validation and initial metrics for raw CSV deliveries from multiple offices, processed in one run."""
