"""Streaming jobs.

No job uses a watermark, so late rows are never dropped. Results are independent of micro-batch
boundaries, batch order and restarts.
"""
