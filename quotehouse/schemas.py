"""Declared schemas of the raw warehouse tables and their load rules.

Every read supplies one of these schemas; nothing is inferred, so a ticker
made of digits stays text and timestamps stay zone-less.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
AMOUNT = T.DecimalType(15, 2)
TS = T.TimestampNTZType()

STOCKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("created_at", TS),
])

ACCOUNTS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("account_type", T.StringType()),
    T.StructField("balance", AMOUNT),
    T.StructField("created_at", TS),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("order_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", TS),
])

TRADES = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_type", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price", MONEY),
    T.StructField("total_amount", AMOUNT),
    T.StructField("traded_at", TS),
])

DAILY_PRICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open_price", MONEY),
    T.StructField("high_price", MONEY),
    T.StructField("low_price", MONEY),
    T.StructField("close_price", MONEY),
    T.StructField("volume", T.LongType()),
    T.StructField("created_at", TS),
])

QUOTE_RESPONSES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ingest_date", T.DateType()),
    T.StructField("fetched_at", TS),
    T.StructField("body", T.StringType()),
])

# Landed file name (without .parquet) of each raw table.
RAW_TABLES = {
    "stocks": STOCKS,
    "accounts": ACCOUNTS,
    "stock_orders": ORDERS,
    "trades": TRADES,
    "daily_prices": DAILY_PRICES,
    "quote_responses": QUOTE_RESPONSES,
}

# Declared VARCHAR lengths of the raw tables, in characters.
MAX_LENGTHS = {
    "stocks": {"symbol": 10, "company_name": 100, "sector": 50, "exchange": 20},
    "accounts": {"account_id": 20, "user_name": 100, "email": 100, "account_type": 20},
    "stock_orders": {"order_id": 20, "account_id": 20, "symbol": 10, "order_type": 10,
                     "status": 20},
    "trades": {"trade_id": 20, "order_id": 20, "account_id": 20, "symbol": 10,
               "trade_type": 10},
    "daily_prices": {"symbol": 10},
}

# Primary key of each raw table.
KEYS = {"stocks": "symbol", "accounts": "account_id", "stock_orders": "order_id",
        "trades": "trade_id", "daily_prices": "id"}

# Columns declared NOT NULL besides the key.
NOT_NULL = {"stocks": ["company_name"], "accounts": ["user_name"], "stock_orders": [],
            "trades": [], "daily_prices": ["symbol", "price_date"]}

# Columns that together may occur only once, besides the key.
UNIQUE = {"daily_prices": ["symbol", "price_date"]}

# Accepted values of the enumerated columns.
SECTORS = ["Technology", "Finance", "Healthcare", "Energy", "Consumer Discretionary",
           "Consumer Staples"]
EXCHANGES = ["NASDAQ", "NYSE"]
ACCOUNT_TYPES = ["individual", "institutional"]
SIDES = ["buy", "sell"]
ORDER_STATUSES = ["filled", "cancelled", "partial"]

# Fields of one daily entry in a quote response, in bar-column order.
SERIES_KEY = "Time Series (Daily)"
SERIES_FIELDS = {"open_price": "1. open", "high_price": "2. high", "low_price": "3. low",
                 "close_price": "4. close", "volume": "5. volume"}

# Price facts and staged bars.
STG_PRICE_COLUMNS = ["price_id", "symbol", "price_date", "open_price", "high_price",
                     "low_price", "close_price", "volume", "price_change",
                     "price_change_pct", "created_at"]
