"""Each batch job agrees with its independent DuckDB statement."""

import pytest

from tokenledger import jobs
from tokenledger.duckdb_sql import load_sql, sql_names

from .helpers import assert_same_rows, duck_rows

#: Columns rounded to few decimals may differ by one unit where the exact value sits on a half.
ROUNDED = {
    "cost_ratio": 0.0100001,
    "cost_per_1k_output_tokens": 0.0000011,
    "tokens_per_second": 0.0100001,
    "avg_latency_ms": 1.0000001,
    "total_cost_usd": 0.0000011,
}

ROUNDING_QUERIES = {"cost_anomalies", "recent_anomalies", "model_efficiency", "team_cost_report", "report_total"}


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    cols, expected = duck_rows(tables_dir, load_sql(name))
    assert df.columns == cols, f"{df.columns} != {cols}"
    tol = ROUNDED if name in ROUNDING_QUERIES else None
    assert_same_rows([tuple(r) for r in df.collect()], expected, cols, tolerances=tol)
