"""Staging: the cleaned view of the raw event table that every mart reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (
    epoch_seconds_to_day,
    epoch_seconds_to_hour,
    event_seconds,
    normalize_dimension,
)
from ..schemas import DIMENSIONS

STAGED_COLUMNS = (
    "id",
    "event_at",
    "team",
    "user_id",
    "feature",
    "model",
    "provider",
    "input_tokens",
    "output_tokens",
    "cost_usd",
    "latency_ms",
    "request_id",
    "event_hour",
    "event_date",
)


def drop_untimed(df: DataFrame) -> DataFrame:
    """Keep rows with an event time; the only rows staging removes."""
    return df.where(F.col("event_ts").isNotNull())


def with_event_at(df: DataFrame) -> DataFrame:
    """Add ``event_at``: ``event_ts div 1000`` as whole UTC seconds (milliseconds dropped)."""
    return df.withColumn("event_at", F.timestamp_seconds(event_seconds("event_ts")))


def normalize_dimensions(df: DataFrame) -> DataFrame:
    """Trim spaces from and lower-case the five attribution dimensions; NULL stays NULL."""
    return df.withColumns({d: normalize_dimension(d) for d in DIMENSIONS})


def fill_measures(df: DataFrame) -> DataFrame:
    """Replace NULL token counts, cost and latency with 0 (NaN is kept, unlike ``fillna``)."""
    return df.withColumns(
        {
            "input_tokens": F.coalesce(F.col("input_tokens"), F.lit(0)),
            "output_tokens": F.coalesce(F.col("output_tokens"), F.lit(0)),
            "cost_usd": F.coalesce(F.col("cost_usd"), F.lit(0.0)),
            "latency_ms": F.coalesce(F.col("latency_ms"), F.lit(0.0)),
        }
    )


def with_time_buckets(df: DataFrame) -> DataFrame:
    """Add ``event_hour`` and ``event_date``: the UTC hour and midnight of ``event_at``."""
    secs = F.unix_seconds("event_at")
    return df.withColumns(
        {"event_hour": epoch_seconds_to_hour(secs), "event_date": epoch_seconds_to_day(secs)}
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Clean raw events: keep timed rows, fold dimension case and padding, zero-fill measures.

    ``event_at`` is ``event_ts div 1000`` as whole UTC seconds; ``event_hour`` and
    ``event_date`` are its UTC hour and midnight.  Dimensions lose leading and
    trailing spaces (tabs stay) and are lower-cased; a NULL token count, cost or
    latency becomes 0.  Rows are not deduplicated.  The steps collapse into one
    filter and one projection, which fuse into the scan's code-generated stage.
    """
    return (
        raw.transform(drop_untimed)
        .transform(with_event_at)
        .transform(normalize_dimensions)
        .transform(fill_measures)
        .transform(with_time_buckets)
        .select(*STAGED_COLUMNS)
    )


def dimension_variants(raw: DataFrame) -> DataFrame:
    """Raw spellings that staging folds together, per dimension.

    One row per dimension and distinct raw value whose normalised form has two or
    more raw spellings; ``row_count`` counts raw rows (timed or not) with that value.
    The five dimensions are unpivoted in one scan, and a window over
    (dimension, normalized) sees only the handful of spellings of one value.
    """
    pairs = raw.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(d).alias("dimension"), F.col(d).alias("raw_value"))
                    for d in DIMENSIONS
                ]
            )
        ).alias("p")
    ).select("p.dimension", "p.raw_value")
    counts = (
        pairs.where(F.col("raw_value").isNotNull())
        .groupBy("dimension", "raw_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("normalized", normalize_dimension("raw_value"))
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("dimension", "normalized"))
    return (
        counts.withColumn("spellings", spellings)
        .where(F.col("spellings") >= 2)
        .select("dimension", "normalized", "raw_value", "row_count")
    )
