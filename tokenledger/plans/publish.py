"""Expose the staged events and the marts under stable names for SQL clients."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

#: Published name of each result.
VIEW_NAMES = {
    "staged": "stg_inference_events",
    "daily": "fct_cost_by_team_daily",
    "efficiency": "fct_model_efficiency",
    "anomalies": "fct_cost_anomalies",
}


def publish(results: Mapping[str, DataFrame], persist_as_tables: bool = False) -> list[str]:
    """Register each result under its name.

    By default a name is a temporary view over the lazy plan, so every query
    through it reads the current raw data.  ``persist_as_tables`` saves managed
    tables instead, fixing the data at publish time.
    """
    names = []
    for key, df in results.items():
        name = VIEW_NAMES.get(key, key)
        if persist_as_tables:
            df.write.mode("overwrite").saveAsTable(name)
        else:
            df.createOrReplaceTempView(name)
        names.append(name)
    return names


def published_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each published name, as a SQL client would see it, in one query."""
    parts = [f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))
