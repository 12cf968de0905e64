"""Column expressions shared by the operators.

All of them are Spark SQL built-ins, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from .columns import (
    epoch_day_date,
    epoch_seconds_to_hour,
    epoch_seconds_to_day,
    event_seconds,
    header_value,
    money,
    normalize_dimension,
    provider_of,
    safe_ratio,
    usd_sum,
)
