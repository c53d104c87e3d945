"""Zone-less timestamp literals.

The warehouse's times are local wall-clock times without a zone
(``timestamp_ntz``). A Python ``datetime`` passed to ``lit`` would become a
zoned timestamp interpreted in the driver's and the session's time zones;
going through text keeps the wall-clock value whatever either zone is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal with exactly the wall-clock value of ``value``."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
