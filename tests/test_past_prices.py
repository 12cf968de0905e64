"""Recovered prices against planted ones and a search over all prices."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest

from tokenledger import jobs
from tokenledger.operators.past_prices import explaining_price, price_history

SCHEMA = "event_ts long, model string, input_tokens int, output_tokens int, cost_usd double"
DAY = 86_400_000
DAY_0 = 20_500


def sums(calls):
    pairs = lambda f: sum(f(i, o, c) for i, o, c in calls)
    return (
        pairs(lambda i, o, c: i * i), pairs(lambda i, o, c: i * o), pairs(lambda i, o, c: o * o),
        pairs(lambda i, o, c: i * c), pairs(lambda i, o, c: o * c), pairs(lambda i, o, c: c * c),
    )


def test_equals_a_search_over_all_prices():
    rng = random.Random(5)
    seen = set()
    for _ in range(3000):
        x, y = rng.randint(0, 6), rng.randint(0, 6)
        mix = (rng.randint(0, 4), rng.randint(0, 4))
        calls = []
        for _ in range(rng.randint(1, 3)):
            i, o = (k * rng.randint(1, 3) for k in mix) if rng.random() < 0.3 else [m * 2 for m in mix] if rng.random() < 0.5 else (rng.randint(0, 4), rng.randint(0, 4))
            if i or o:
                calls.append((i, o, i * x + o * y + (rng.random() < 0.1)))
        if not calls:
            continue
        limit = max(c for _, _, c in calls) + 2
        fits = [p for p in product(range(limit), repeat=2) if all(i * p[0] + o * p[1] == c for i, o, c in calls)]
        expected = None if not fits else fits[0] if len(fits) == 1 else (None, None)
        assert explaining_price(*sums(calls)) == expected, calls
        seen.add(len(fits) if len(fits) < 2 else 2)
    assert seen == {0, 1, 2}


def history(spark, rows):
    found = price_history(spark.createDataFrame(rows, SCHEMA)).collect()
    start = date(1970, 1, 1) + timedelta(days=DAY_0)
    usd = lambda rate: None if rate is None else float(rate)
    return {(r["model"], (r["first_day"] - start).days, (r["last_day"] - start).days, r["calls"], usd(r["input_rate"]), usd(r["output_rate"])) for r in found}


def call(day, model, i, o, cost):
    return ((DAY_0 + day) * DAY + 5, model, i, o, cost)


def test_a_price_change_is_found_on_its_day(spark):
    price = lambda day: (0.005, 0.015) if day < 6 else (0.0025, 0.01)
    rows = [call(d, "gpt-4o", i, o, (i * price(d)[0] + o * price(d)[1]) / 1000) for d in range(10) if d != 3 for i, o in ((1234, 77), (15, 900), (0, 3))]
    rows += [call(0, "odd", 10, 0, 0.01), call(1, "odd", 10, 5, -1.0), call(2, "odd", 10, 5, float("nan")), call(3, "odd", 7, 0, 0.0)]
    rows += [call(0, "gpt-4o", None, 5, 1.0), call(0, "gpt-4o", 0, 0, 1.0), call(0, None, 1, 5, 1.0), (None, "gpt-4o", 1, 5, 1.0), call(0, "gpt-4o", 1, 5, None)]
    assert history(spark, rows) == {
        ("gpt-4o", 0, 5, 15, 0.005, 0.015), ("gpt-4o", 6, 9, 12, 0.0025, 0.01),
        ("odd", 0, 0, 1, None, None), ("odd", 1, 1, 1, None, None), ("odd", 2, 2, 1, None, None), ("odd", 3, 3, 1, None, None),
    }
    assert history(spark, rows[:0]) == set()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_periods_explain_their_calls_and_cannot_grow(spark, request, folder):
    tables = request.getfixturevalue(folder)
    days = defaultdict(lambda: defaultdict(list))
    for r in spark.read.parquet(f"{tables}/inference_events.parquet").collect():
        i, o, cost = r["input_tokens"], r["output_tokens"], r["cost_usd"]
        if None not in (r["event_ts"], r["model"], cost, i, o) and min(i, o) >= 0 and i + o:
            units = int((Decimal(repr(cost)) * 10**8).quantize(Decimal(1), ROUND_HALF_UP))
            days[r["model"]][datetime.fromtimestamp(r["event_ts"] // 1000, timezone.utc).date()].append((i, o, units))
    periods = defaultdict(list)
    for r in jobs.price_history(spark, tables).collect():
        periods[r["model"]].append(r)
    assert periods.keys() == days.keys()
    for model, found in periods.items():
        found.sort(key=lambda r: r["first_day"])
        covered = []
        for r, following in zip(found, [*found[1:], None]):
            inside = sorted(d for d in days[model] if r["first_day"] <= d <= r["last_day"])
            calls = [c for d in inside for c in days[model][d]]
            covered += inside
            assert r["calls"] == len(calls)
            price = explaining_price(*sums(calls))
            assert price or len(inside) == 1
            assert (price or (None, None)) == tuple(None if x is None else int(x * 10**5) for x in (r["input_rate"], r["output_rate"]))
            if following and price:
                assert explaining_price(*sums(calls + days[model][following["first_day"]])) is None
        assert covered == sorted(days[model])
