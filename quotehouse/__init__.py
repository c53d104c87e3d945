"""quotehouse: a Spark-native stock-trading warehouse.

It lands quote API responses into a replayable archive, loads listings,
accounts, orders, trades and daily price bars idempotently, models them as a
star schema with an incremental price fact, builds account, daily-trading,
stock and sector marts, and guards every layer with data-quality checks.
"""

__version__ = "0.1.0"
