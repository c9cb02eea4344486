"""ledgerline: retail order analytics on Spark DataFrames.

The package answers retail questions about orders, order items and the
product catalogue (top products, revenue by status and period, empty
orders, data-quality reports, basket analysis) and ingests raw order feeds
and order status messages, in batch and as Structured Streaming jobs.

Everything is a plain function over DataFrames, so Catalyst sees one
declarative plan per report and can push filters into scans, prune
columns and pick join strategies at run time.
"""

__version__ = "0.1.0"
