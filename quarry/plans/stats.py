"""Sampling and estimation jobs over the trips of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import estimate as ops
from quarry.plans import inputs

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
SUMMARY_COLUMNS = ("trip_distance", "fare_amount", "tip_amount")


def _trips(spark: SparkSession, base: str) -> DataFrame:
    """Trips with zone-less times read as session-time (UTC) timestamps."""
    trips = inputs.table(spark, base, "trips")
    return trips.select(*[
        F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in trips.schema.fields
    ])


def _durations(spark: SparkSession, base: str) -> DataFrame:
    return ops.trip_duration(_trips(spark, base))


def _paid(spark: SparkSession, base: str) -> DataFrame:
    return _trips(spark, base).where(F.col("payment_type").isNotNull())


def sample_trips(spark: SparkSession, base: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return ops.sample_n(_trips(spark, base), n, "trip_id", seed)


def card_share_ci(spark: SparkSession, base: str) -> DataFrame:
    return ops.proportion_ci(_paid(spark, base), F.col("payment_type") == 1)


def required_sample_size(spark: SparkSession, base: str, half_width: float = 0.01) -> DataFrame:
    return ops.required_sample_size(_paid(spark, base), F.col("payment_type") == 1, half_width)


def duration_mean_ci(spark: SparkSession, base: str) -> DataFrame:
    return ops.mean_ci(_durations(spark, base), "duration")


def duration_histogram(spark: SparkSession, base: str, bins: int = 30) -> DataFrame:
    return ops.histogram(_durations(spark, base), "duration", bins)


def capped_duration_summary(spark: SparkSession, base: str, cap: float = 120.0) -> DataFrame:
    return ops.capped_summary(_durations(spark, base), "duration", cap)


def duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return ops.quantiles(spark, _durations(spark, base), "duration", QUANTILES)


def bootstrap_median_ci(spark: SparkSession, base: str, reps: int = 1000) -> DataFrame:
    return ops.bootstrap_median_ci(_durations(spark, base), "duration", reps)


def trip_summary(spark: SparkSession, base: str) -> DataFrame:
    return ops.column_summary(_trips(spark, base), SUMMARY_COLUMNS)


def trip_estimates_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return ops.trip_estimates(_trips(spark, base))


def payment_type_profile(spark: SparkSession, base: str) -> DataFrame:
    return ops.duration_profile(inputs.table(spark, base, "trips"))
