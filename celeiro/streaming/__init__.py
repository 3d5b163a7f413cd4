"""Structured Streaming versions of the batch loads, for continuous ingestion.

Each job takes a streaming DataFrame, a warehouse and a ``Runner``, and returns the started
query. No job sets a watermark: surveys restate past seasons and logs arrive late, and no row may
be dropped.
"""
