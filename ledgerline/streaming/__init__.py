"""Structured Streaming jobs over landed files: order feed ingest, order
status messages, and revenue reports kept current as item lines arrive."""
