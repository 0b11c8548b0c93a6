"""Intermediate report steps as standalone extracts, for tracing a published metric back to its source rows."""
