"""Models trained on crash records: risk scoring, imputation, segmentation and free-text clustering."""
