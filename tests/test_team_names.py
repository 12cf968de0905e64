"""Misspelt team names against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from tokenledger import jobs
from tokenledger.operators.team_names import likely_misspelt_teams


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def all_pairs(calls):
    found = set()
    names = [t for t in calls if t not in (None, "", "unknown")]
    for a in names:
        near = [(distance(a, b), -calls[b], b) for b in names if b != a and calls[a] * 10 <= calls[b]]
        near = [x for x in near if x[0] <= 2 and 4 * x[0] <= len(a)]
        if near:
            d, n, b = min(near)
            found.add((a, b, d, calls[a], -n))
    return found


def mistyped(rng, name):
    for _ in range(rng.randint(1, 3)):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "é", "\t", name[at - 1 : at]]) + name[at + rng.randint(0, 1) :]
    return name


def test_equals_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    right = ["search-quality", "payments", "größe", "data", "ads", "platform infra", "检索平台质量小组", "web", "n" * 300]
    calls = Counter({name: rng.choice([10, 20, 40]) for name in right} | {None: 90, "": 50, "unknown": 60, "unknwn": 1})
    calls.update({mistyped(rng, rng.choice(right)): rng.randint(1, 3) for _ in range(150)})
    staged = spark.createDataFrame([(t, 0.5) for t, n in calls.items() for _ in range(n)], "team string, cost_usd double")
    got = likely_misspelt_teams(staged).collect()
    assert {(r["team"], r["suggested_team"], r["distance"], r["calls"], r["suggested_calls"]) for r in got} == all_pairs(calls)
    assert len(got) > 40 and all(r["cost_usd"] == r["calls"] / 2 for r in got)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job(spark, request, folder):
    tables = request.getfixturevalue(folder)
    calls = {r["team"]: r["count"] for r in jobs.staged_events(spark, tables).groupBy("team").count().collect()}
    rows = jobs.likely_misspelt_teams(spark, tables)
    assert rows.columns == ["team", "suggested_team", "distance", "calls", "cost_usd", "suggested_calls"]
    assert {(r["team"], r["suggested_team"], r["distance"], r["calls"], r["suggested_calls"]) for r in rows.collect()} == all_pairs(calls)
