"""Breakdowns, rankings and trends that extend the eight reports."""
