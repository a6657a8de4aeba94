"""Approximate aggregations using mergeable sketches, which shuffle fixed-size state per group."""
