"""Reusable DataFrame operators: filters, joins, aggregations, ordering,
top-k and streaming-friendly sketches."""
