"""Retail store analytics on Apache Spark.

Batch and Structured Streaming jobs for an online store: sales and profit
reporting, catalogue search and offers, stacked discount pricing, cart and
checkout booking, stock ledgers, customer roll-ups and segments, delivery
tracking, store traffic, and labelling and answering chat messages.

Every job is a function from DataFrames to a DataFrame; the functions in
:mod:`emporium.plans.queries` wire them to Parquet tables in one folder.
"""

__version__ = "0.1.0"
