"""Reference SQL (DuckDB dialect) stating what some jobs return.

The statements read the landed tables as views named ``stocks``,
``accounts``, ``stock_orders``, ``trades``, ``daily_prices`` and
``quote_responses``. They are kept beside the jobs as an independent
statement of each result, for comparison in tests.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose result equals the statement of another name.
SAME_AS = {"dim_stocks": "stg_stocks", "dim_accounts": "stg_accounts",
           "fct_orders": "stg_orders", "fct_trades": "stg_trades",
           "fct_daily_prices": "stg_daily_prices"}


def available() -> list[str]:
    """Names that have a reference statement."""
    names = sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                   if p.name.endswith(".sql"))
    return names + sorted(k for k, v in SAME_AS.items() if v in names)


def reference_sql(name: str) -> str:
    """The reference statement of a job."""
    name = SAME_AS.get(name) or name
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
