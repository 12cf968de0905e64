"""Past prices, recovered from recorded costs.

Rates have at most five decimals for 1,000 tokens, so counted in 10^-8 USD a cost is
``input_tokens * x + output_tokens * y`` with whole numbers x and y, the rates in 10^-5 USD.
Whether one price explains a set of calls follows from a few sums over them: they give
the price that fits best, and whether it leaves any difference at all.  Sums of days can
be added up, so a period is extended without looking at its calls again.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from math import gcd

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import money
from ..plans.archive import event_date_of

#: A dearer call counts as one that no price explains.  This keeps the sums of 10^12 calls within 38 digits.
MAX_CALL_USD = 100_000

#: Sums of the products of input tokens (i), output tokens (o) and cost (c).
SUMS = ("ii", "io", "oo", "ic", "oc", "cc")
HISTORY_SCHEMA = "model string, first_day date, last_day date, calls bigint, input_rate decimal(18,5), output_rate decimal(18,5)"

#: A price in 10^-5 USD, or a pair of None where several prices fit.
Price = tuple[int | None, int | None]
SEVERAL: Price = (None, None)


def daily_sums(raw: DataFrame) -> DataFrame:
    """``SUMS``, ``calls`` and ``odd_calls`` (with a cost that no price gives) per raw model and UTC day."""
    known = raw.where("event_ts is not null and model is not null and cost_usd is not null and input_tokens >= 0 and output_tokens >= 0 and input_tokens + output_tokens > 0")
    cost = F.round(money("cost_usd"), 8)
    units, usable = cost * 100_000_000, F.coalesce(cost.between(0, MAX_CALL_USD), F.lit(False))
    whole = lambda c: c.cast("decimal(19,0)")
    rows = known.select(
        "model", event_date_of().alias("day"), usable.alias("usable"),
        whole(F.col("input_tokens")).alias("i"), whole(F.col("output_tokens")).alias("o"), whole(F.when(usable, units)).alias("c"),
    )
    total = lambda pair: F.sum(F.when(F.col("usable"), F.col(pair[0]) * F.col(pair[1])).cast("decimal(38,0)"))
    return rows.groupBy("model", "day").agg(F.count(F.lit(1)).alias("calls"), F.count_if(~F.col("usable")).alias("odd_calls"), *(total(s).alias(s) for s in SUMS))


def explaining_price(ii: int, io: int, oo: int, ic: int, oc: int, cc: int) -> Price | None:
    """The price that gives every cost behind the sums exactly, ``SEVERAL`` if there are more, or None."""
    spread = ii * oo - io * io
    if spread:  # calls with different mixes of tokens: at most one price
        (x, x_rest), (y, y_rest) = divmod(ic * oo - oc * io, spread), divmod(oc * ii - ic * io, spread)
        exact = not x_rest and not y_rest and x >= 0 and y >= 0 and cc == x * ic + y * oc
        return (x, y) if exact else None
    # All calls are multiples of one mix of a input and b output tokens, which costs c
    a, b = (ii, io) if ii else (io, oo)
    a, b = a // gcd(a, b), b // gcd(a, b)
    size, cost = (ii // a**2, ic // a) if a else (oo, oc)
    c, rest = divmod(cost, size)
    if rest or c < 0 or cc != c * cost:
        return None
    if not a or not b:  # the other rate may be anything
        return SEVERAL
    x = c * pow(a, -1, b) % b  # the least x that leaves a multiple of b
    if a * x > c:
        return None
    return (x, (c - a * x) // b) if a * (x + b) > c else SEVERAL


def _periods(days: Iterator[tuple]) -> Iterator[list]:
    """[first day, last day, calls, price] of each period of (day, calls, odd calls, *sums) in order of days."""
    period, sums = None, None
    for day, calls, odd_calls, *of_day in days:
        of_day = None if odd_calls else [int(s) for s in of_day]
        joint = [a + b for a, b in zip(sums, of_day)] if sums and of_day else None
        price = explaining_price(*joint) if joint else None
        if price:
            period, sums = [period[0], day, period[2] + calls, price], joint
            continue
        if period:
            yield period
        price = explaining_price(*of_day) if of_day else None
        period, sums = [day, day, calls, price], of_day if price else None
    if period:
        yield period


def price_history(raw: DataFrame) -> DataFrame:
    """Periods of each model in which one price explains every recorded cost, earliest first.

    A period takes in following days as long as one price explains all of its calls; a day
    that none explains stands alone.  The rates are NULL unless exactly one price fits.
    Calls without a time, model, cost or any tokens are left out.  One task sees a model's
    days, never its calls.
    """

    def of_model(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        usd = lambda rate: None if rate is None else Decimal(rate).scaleb(-5)
        found = _periods(days[["day", "calls", "odd_calls", *SUMS]].itertuples(index=False, name=None))
        rows = [(days["model"].iloc[0], first, last, calls, *map(usd, price or SEVERAL)) for first, last, calls, price in found]
        return pd.DataFrame(rows, columns=["model", "first_day", "last_day", "calls", "input_rate", "output_rate"])

    return daily_sums(raw).groupBy("model").applyInPandas(of_model, HISTORY_SCHEMA)
