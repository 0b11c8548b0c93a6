"""Approximate aggregates from bounded-size sketches, for queries whose exact result needs a full-table shuffle."""
