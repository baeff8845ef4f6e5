"""Sampling and estimation: exact samples, proportions, means, histograms, exact quantiles,
bootstrap intervals and column summaries, all as distributed aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import stats as st
from quarry.operators.core import bounded_broadcast

# Largest slice whose order statistic is taken by a direct (per-task bounded) top-k.
SLICE_ROWS = 200_000
# Largest n taken by a direct top-n (each task keeps up to n rows).
TOP_K_ROWS = 100_000
ACCURACY = 10_000


def trip_duration(trips: DataFrame, pickup: str = "pickup_time", dropoff: str = "dropoff_time") -> DataFrame:
    """``duration`` in minutes for rows with both times (negative durations kept)."""
    micros = F.unix_micros(F.col(dropoff).cast("timestamp")) - F.unix_micros(F.col(pickup).cast("timestamp"))
    return trips.where(F.col(pickup).isNotNull() & F.col(dropoff).isNotNull()).select(
        (micros / 60_000_000.0).alias("duration")
    )


def sample_n(df: DataFrame, n: int, key: str, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` whole rows without replacement, every row equally likely.

    Rows are ranked by a seeded 64-bit hash of the key (a random permutation that repeats
    for the same seed). A small ``n`` is a per-task top-n and one merge. A large ``n``
    finds the ``n``-th smallest hash by distributed selection and keeps the rows below it,
    plus just enough rows tied at it, so no task holds ``n`` rows.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    if n <= TOP_K_ROWS:
        return df.orderBy(order, F.col(key)).limit(n)
    total = df.count()
    if n >= total:
        return df
    hashed = df.withColumn("__h", order)
    cut = order_statistics(hashed.select("__h"), "__h", [n - 1])[n - 1]
    below = hashed.where(F.col("__h") < cut)
    missing = n - below.count()
    tied = hashed.where(F.col("__h") == cut).orderBy(F.col(key)).limit(missing)
    return below.unionByName(tied).drop("__h")


def proportion_ci(df: DataFrame, condition: Column, alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """``n, p, se, lo, hi`` of the share of rows meeting ``condition`` (normal approximation), for
    each group of ``by`` columns if any."""
    z = st.z_value(alpha)
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.count_if(condition).alias("k"))
    p = F.try_divide(F.col("k"), F.col("n"))
    out = agg.select(*by, "n", p.cast("double").alias("p"))
    se = F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("n"))
    out = out.withColumn("se", se)
    return out.select(*by, "n", "p", "se", (F.col("p") - z * F.col("se")).alias("lo"), (F.col("p") + z * F.col("se")).alias("hi"))


def required_sample_size(df: DataFrame, condition: Column, half_width: float = 0.01, alpha: float = 0.05,
                         by: Sequence[str] = ()) -> DataFrame:
    """``p`` and ``ceil(z^2 p (1 - p) / h^2)``, for each group of ``by`` columns if any."""
    z = st.z_value(alpha)
    ci = proportion_ci(df, condition, alpha, by)
    n_req = F.ceil(F.lit(z * z) * F.col("p") * (1 - F.col("p")) / F.lit(half_width * half_width))
    return ci.select(*by, "p", n_req.cast("bigint").alias("n_required"))


def mean_ci(df: DataFrame, col: str, alpha: float = 0.05, by: Sequence[str] = ()) -> DataFrame:
    """``n, mean, se, lo, hi`` with a two-sided Student t interval (NULL bounds when n < 2), for each
    group of ``by`` columns if any."""
    agg = df.groupBy(*by).agg(F.count(col).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("s"))
    se = F.col("s") / F.sqrt(F.col("n"))
    t = F.when(F.col("n") >= 2, st.t_quantile_col(1 - alpha / 2, F.col("n") - 1))
    out = agg.select(*by, "n", "mean", F.when(F.col("n") >= 2, se).alias("se"), t.alias("t"))
    return out.select(*by, "n", "mean", "se", (F.col("mean") - F.col("t") * F.col("se")).alias("lo"),
                      (F.col("mean") + F.col("t") * F.col("se")).alias("hi"))


def order_statistics(values: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, float]:
    """Exact values at 0-based ``ranks`` of the non-null ``col``, ascending.

    Distributed selection for all ranks at once. Each pass picks two values of the data near
    every rank and counts the rows below, at, between and above them. A rank that falls on one of
    the two is found, however many rows share that value; any other goes on with the rows strictly
    between or beyond them. Slices of up to ``SLICE_ROWS`` rows are finished by a bounded top-k.
    """
    v, eps = F.col("v"), 2.0 / ACCURACY
    data = values.select(F.col(col).alias("v")).where(v.isNotNull())
    total = data.count()
    out: dict[int, float] = {}
    # Per rank: the open interval that holds it, its place there and the rows in it.
    open_ = {rank: (None, None, rank, total) for rank in set(ranks) if 0 <= rank < total}

    def inside(lo, hi):
        return (F.lit(True) if lo is None else v > lo) & (F.lit(True) if hi is None else v < hi)

    while large := {r: x for r, x in open_.items() if x[3] > SLICE_ROWS}:
        near = data.agg(*[
            F.percentile_approx(F.when(inside(lo, hi), v), [max(0.0, k / size - eps), min(1.0, k / size + eps)], ACCURACY)
            for lo, hi, k, size in large.values()]).first()
        counts = data.agg(*[F.struct(*[F.count_if(inside(lo, hi) & where) for where in (v < a, v == a, (v > a) & (v < b), (v == b) & (v > a))])
                            for (lo, hi, _, _), (a, b) in zip(large.values(), near)]).first()
        for (rank, (lo, hi, k, size)), (a, b), (below, at_a, between, at_b) in zip(large.items(), near, counts):
            if k < below:
                open_[rank] = lo, a, k, below
            elif k < below + at_a:
                out[rank] = a
            elif k < below + at_a + between:
                open_[rank] = a, b, k - below - at_a, between
            elif k < below + at_a + between + at_b:
                out[rank] = b
            else:
                passed = below + at_a + between + at_b
                open_[rank] = b, hi, k - passed, size - passed
            if rank in out:
                del open_[rank]
    for rank, (lo, hi, k, _) in open_.items():
        out[rank] = data.where(inside(lo, hi)).orderBy("v").offset(k).limit(1).first()["v"]
    return out


def interpolated_quantiles(values: DataFrame, col: str, ps: Sequence[float]) -> dict[float, float | None]:
    """``x[floor h] + (h - floor h) * (x[floor h + 1] - x[floor h])`` with ``h = p (n - 1)``."""
    n = values.where(F.col(col).isNotNull()).count()
    if n == 0:
        return {p: None for p in ps}
    wanted = {}
    for p in ps:
        h = p * (n - 1)
        lo = int(h)
        wanted[p] = (h, lo, min(lo + 1, n - 1))
    stats = order_statistics(values, col, [r for _, lo, hi in wanted.values() for r in (lo, hi)])
    return {p: stats[lo] + (h - lo) * (stats[hi] - stats[lo]) for p, (h, lo, hi) in wanted.items()}


def quantiles(spark: SparkSession, values: DataFrame, col: str, ps: Sequence[float]) -> DataFrame:
    """``(p, value)`` per requested probability."""
    got = interpolated_quantiles(values, col, ps)
    return spark.createDataFrame([(float(p), got[p]) for p in ps], "p double, value double")


def histogram(values: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over ``[min, max]`` scaled to a density; the maximum falls in the last
    bin; empty bins included. With ``max == min`` one bin holds everything, density NULL."""
    spark = values.sparkSession
    data = values.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    stats = data.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if stats["n"] == 0:
        return spark.createDataFrame([], "bin int, lo double, hi double, rows bigint, density double")
    lo, hi, n = stats["lo"], stats["hi"], stats["n"]
    if hi == lo:
        return spark.createDataFrame([(1, float(lo), float(hi), n, None)],
                                     "bin int, lo double, hi double, rows bigint, density double")
    w = (hi - lo) / bins
    raw = F.floor((F.col("v") - lo) / w).cast("int") + 1
    up = F.when(F.col("v") >= F.lit(lo) + raw * F.lit(w), raw + 1).otherwise(raw)
    fixed = F.when(F.col("v") < F.lit(lo) + (up - 1) * F.lit(w), up - 1).otherwise(up)
    bin_col = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))
    counts = data.groupBy(bin_col.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    joined = grid.join(counts, "bin", "left").fillna(0, ["rows"])
    return joined.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lo"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("hi"),
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") / F.lit(n * w)).alias("density"),
    ).orderBy("bin")


def capped_summary(values: DataFrame, col: str, cap: float = 120.0) -> DataFrame:
    """Rows at or below and above ``cap``; mean and exact median of those at or below."""
    spark = values.sparkSession
    v = F.col(col)
    agg = values.where(v.isNotNull()).agg(
        F.count_if(v <= cap).alias("below"), F.count_if(v > cap).alias("above"),
        F.avg(F.when(v <= cap, v)).alias("mean_below"),
    ).first()
    below = values.where(v <= cap)
    median = interpolated_quantiles(below, col, [0.5])[0.5]
    return spark.createDataFrame([(agg["below"], agg["above"], agg["mean_below"], median)],
                                 "below bigint, above bigint, mean_below double, median_below double")


def bootstrap_median_ci(values: DataFrame, col: str, reps: int = 1000, alpha: float = 0.05,
                        seed: int = 7, buckets: int = 2000) -> DataFrame:
    """Percentile interval of the median over ``reps`` Poisson(1) bootstrap resamples.

    The data is read twice, whatever ``reps`` is: once for ``buckets`` approximate-quantile
    cut points, once to count rows (and value range) per bucket. A resample gives every
    row an independent Poisson(1) weight, so a bucket's total weight is Poisson(rows in
    bucket); each replicate draws one such count per bucket (seeded per bucket), the
    replicate's median falls in the bucket where its cumulative weight passes half, and is
    placed inside it by its share of that bucket's weight. All work after the counts is
    ``buckets x reps`` rows.
    """
    from pyspark.ml.feature import Bucketizer

    spark = values.sparkSession
    data = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    cuts = data.agg(
        F.percentile_approx("v", [i / buckets for i in range(1, buckets)], ACCURACY).alias("q")
    ).first()["q"]
    splits = [float("-inf")] + sorted(set(cuts or [])) + [float("inf")]
    bucketed = Bucketizer(splits=splits, inputCol="v", outputCol="bucket").transform(data)
    per_bucket = bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("rows"), F.min("v").alias("bmin"), F.max("v").alias("bmax")
    )
    draws = per_bucket.select(
        "bucket", "bmin", "bmax",
        F.posexplode(st.poisson_counts(F.col("rows"), F.col("bucket"), reps, seed)).alias("rep", "c"),
    )
    by_rep = Window.partitionBy("rep").orderBy("bucket")
    cum = F.coalesce(F.sum("c").over(by_rep.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("c").over(Window.partitionBy("rep"))
    placed = draws.withColumn("cum", cum).withColumn("m", (total - 1) / 2.0)
    at_median = placed.where((F.col("c") > 0) & (F.col("cum") <= F.col("m")) & (F.col("m") < F.col("cum") + F.col("c")))
    share = (F.col("m") - F.col("cum") + 0.5) / F.col("c")
    medians = at_median.select((F.col("bmin") + share * (F.col("bmax") - F.col("bmin"))).alias("median"))
    bounds = medians.agg(
        F.percentile("median", alpha / 2).alias("lo"), F.percentile("median", 1 - alpha / 2).alias("hi")
    ).first()
    median = interpolated_quantiles(data, "v", [0.5])[0.5]
    return spark.createDataFrame([(median, bounds["lo"], bounds["hi"])], "median double, lo double, hi double")


def column_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column, statistic, value)``: count, mean, stddev, min, 25%, 50%, 75%, max per column."""
    spark = df.sparkSession
    rows = []
    for c in cols:
        agg = df.agg(F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
                     F.min(c).alias("min"), F.max(c).alias("max")).first()
        qs = interpolated_quantiles(df.select(F.col(c).cast("double").alias(c)), c, [0.25, 0.5, 0.75])
        for stat, value in [("count", agg["count"]), ("mean", agg["mean"]), ("stddev", agg["stddev"]),
                            ("min", agg["min"]), ("25%", qs[0.25]), ("50%", qs[0.5]), ("75%", qs[0.75]),
                            ("max", agg["max"])]:
            rows.append((c, stat, None if value is None else float(value)))
    return spark.createDataFrame(rows, "column string, statistic string, value double")


# Fractions of the values between which quantiles are looked for.
_GRID = 2000


def values_near(values: DataFrame, by: Sequence[str], col: str, ranges: Callable[[Column], list[tuple[Column, Column]]]) -> DataFrame:
    """``(*by, n, v, first, rows)``: per group, the distinct non-null values of ``col`` that hold the places
    of ``ranges(n)`` (first and last of each, from 0), with the place where each value starts.

    Mergeable quantile summaries of all groups give values close around the places. Only what lies
    between these is put in order; the rows in between are counted, so a group with most of the
    rows is no large sort.
    """
    data = values.select(*by, F.col(col).cast("double").alias("v")).where("v is not null")
    near = data.groupBy(*by).agg(F.count("*").alias("n"), F.percentile_approx("v", [i / _GRID for i in range(_GRID + 1)], ACCURACY).alias("grid"))
    at = lambda place: F.greatest(F.lit(0), F.least(F.lit(_GRID), place)).cast("int")
    spans = [F.struct(F.get("grid", at(F.floor((first / F.col("n") - 2 / ACCURACY) * _GRID) - 1)).alias("low"),
                      F.get("grid", at(F.ceil((last / F.col("n") + 2 / ACCURACY) * _GRID) + 1)).alias("high")) for first, last in ranges(F.col("n"))]
    spanned = bounded_broadcast(near.select(*[F.col(c).alias(f"__{c}") for c in by], "n", F.array(*spans).alias("spans")))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by], F.lit(True))
    inside = F.exists("spans", lambda s: F.col("v").between(s["low"], s["high"]))
    # Rows outside count at the end of the span before them.
    passed = F.array_max(F.transform(F.filter("spans", lambda s: s["high"] < F.col("v")), lambda s: s["high"]))
    placed = data.join(spanned, same).select(*by, "n", F.when(inside, F.col("v")).otherwise(passed).alias("v"), (~inside).alias("outside"))
    counted = placed.groupBy(*by, "n", "v", "outside").agg(F.count("*").alias("rows"))
    upto = F.sum("rows").over(Window.partitionBy(*by).orderBy(F.col("v").asc_nulls_first(), "outside"))
    return counted.withColumn("first", upto - F.col("rows")).where("not outside").select(*by, "n", "v", "first", "rows")


def quantiles_by(values: DataFrame, by: Sequence[str], col: str, ps: dict[str, float]) -> DataFrame:
    """``(*by, n, *ps)``: exact quantiles of each group's non-null values, interpolated between
    neighbours: ``x[floor h] + (h - floor h) * (x[floor h + 1] - x[floor h])`` with ``h = p (n - 1)``."""
    place = lambda p, n: F.lit(p) * (n - 1)
    upper = lambda p, n: F.least(F.floor(place(p, n)) + 1, n - 1)
    near = values_near(values, by, col, lambda n: [(F.floor(place(p, n)), upper(p, n)) for p in ps.values()])
    at = lambda k: F.max(F.when((F.col("first") <= k) & (k < F.col("first") + F.col("rows")), F.col("v")))
    n = F.col("n")
    found = near.groupBy(*by, "n").agg(*[at(k).alias(f"__{name}_{side}") for name, p in ps.items() for side, k in (("low", F.floor(place(p, n))), ("high", upper(p, n)))])
    share = lambda p: place(p, n) - F.floor(place(p, n))
    return found.select(*by, "n", *[(F.col(f"__{name}_low") + share(p) * (F.col(f"__{name}_high") - F.col(f"__{name}_low"))).alias(name) for name, p in ps.items()])


def medians_by(values: DataFrame, key: str, col: str, out: str = "median") -> DataFrame:
    """``(key, out)``: the exact median of each key's non-null values."""
    return quantiles_by(values, [key], col, {out: 0.5}).select(key, out)


def histogram_by(values: DataFrame, by: Sequence[str], col: str, width: float, bins: int = 30) -> DataFrame:
    """``(*by, bins)``: per group, how many values lie in each of ``bins`` ranges of ``width`` from 0 on,
    lower ends included."""
    v = F.col(col)
    return values.groupBy(*by).agg(F.array(*[F.count_if((v >= i * width) & (v < (i + 1) * width)) for i in range(bins)]).alias("bins"))


def _resampled_medians(n: int, reps: int, rng: np.random.Generator) -> np.ndarray:
    """Places, from 0, of the two middle values in ``reps`` resamples of ``n`` rows with replacement.

    The middle ones of ``n`` random places are distributed like those of ``n`` random fractions,
    which follow beta distributions; so no resample is drawn row by row.
    """
    lower = (n + 1) // 2
    first = rng.beta(lower, n - lower + 1, reps)
    second = first if n % 2 else first + (1 - first) * rng.beta(1, n - lower, reps)
    return np.minimum((np.stack([first, second]) * n).astype(np.int64), n - 1)


def bootstrap_medians_by(values: DataFrame, by: Sequence[str], col: str, reps: int = 1000, alpha: float = 0.05, seed: int = 7) -> DataFrame:
    """``(*by, lo, hi)``: per group, the bootstrap percentile interval of the median over ``reps``
    resamples of the group's non-null values.

    A resample's median lies within a few square roots of ``n`` of the middle, so only the values
    there are gathered.
    """
    reach = lambda n: F.ceil(4 * F.sqrt(n))
    near = values_near(values, by, col, lambda n: [(F.greatest(F.lit(0), F.floor(n / 2) - reach(n)), F.least(n - 1, F.floor(n / 2) + reach(n)))])
    ordered = near.groupBy(*by, "n").agg(F.array_sort(F.collect_list(F.struct("first", "v"))).alias("near"))

    @F.arrow_udf("struct<lo:double,hi:double>")
    def interval(n: pa.Array, near: pa.Array) -> pa.Array:
        bounds = []
        for size, values in zip(n.to_pylist(), near):
            first, v = (values.values.field(name).to_numpy() for name in ("first", "v"))
            places = _resampled_medians(size, reps, np.random.default_rng([seed, size]))
            medians = v[np.maximum(np.searchsorted(first, places, "right") - 1, 0)].mean(axis=0)
            bounds.append(dict(zip(("lo", "hi"), np.quantile(medians, [alpha / 2, 1 - alpha / 2]).tolist())))
        return pa.array(bounds, pa.struct([("lo", pa.float64()), ("hi", pa.float64())]))

    return ordered.select(*by, interval("n", "near").alias("bounds")).select(*by, "bounds.lo", "bounds.hi")


def duration_profile(trips: DataFrame, by: str = "payment_type", cap: float = 120.0, width: float = 4.0) -> DataFrame:
    """Trip durations in minutes per group: percentiles, trips under ``cap`` with their mean and median,
    a histogram, and the bootstrap interval of the median. Null is a group of its own."""
    minutes = (F.unix_micros(F.col("dropoff_time").cast("timestamp")) - F.unix_micros(F.col("pickup_time").cast("timestamp"))) / 60_000_000.0
    timed = trips.where("dropoff_time is not null").select(by, minutes.alias("duration"))
    short = timed.where(F.col("duration") < cap)
    parts = [
        quantiles_by(timed, [by], "duration", {"p10": 0.1, "p50": 0.5, "p90": 0.9}).withColumnRenamed("n", "trips"),
        timed.groupBy(by).agg(F.count_if(F.col("duration") < cap).alias("below"), F.avg(F.when(F.col("duration") < cap, F.col("duration"))).alias("mean_below")),
        quantiles_by(short, [by], "duration", {"median_below": 0.5}).drop("n"),
        histogram_by(timed, [by], "duration", width),
        bootstrap_medians_by(timed, [by], "duration").withColumnsRenamed({"lo": "median_lo", "hi": "median_hi"}),
    ]
    joined = parts[0]
    for number, part in enumerate(parts[1:]):
        other = part.withColumnRenamed(by, f"__by{number}")
        joined = joined.join(other, F.col(by).eqNullSafe(F.col(f"__by{number}")), "left").drop(f"__by{number}")
    return joined.select(by, "trips", "p10", "p50", "p90", "below", "mean_below", "median_below", "bins", "median_lo", "median_hi")


def trip_estimates(trips: DataFrame, half_width: float = 0.01, alpha: float = 0.05) -> DataFrame:
    """Card share with its interval and the sample size it needs, and mean and median duration, per
    pick-up hour."""
    minutes = (F.unix_micros("dropoff_time") - F.unix_micros("pickup_time")) / 60_000_000.0
    timed = trips.select(F.hour("pickup_time").alias("hour"), "payment_type", minutes.alias("duration"))
    trips_by_hour = timed.groupBy("hour").agg(F.count("*").alias("trips"))
    share = required_sample_size(timed.where("payment_type is not null"), F.col("payment_type") == 1, half_width, alpha, by=["hour"])
    bounds = proportion_ci(timed.where("payment_type is not null"), F.col("payment_type") == 1, alpha, by=["hour"])
    mean = mean_ci(timed, "duration", alpha, by=["hour"])
    joined = (trips_by_hour.join(bounds.select("hour", F.col("p").alias("card_share"), F.col("lo").alias("card_lo"), F.col("hi").alias("card_hi")), "hour", "left")
              .join(share.select("hour", F.col("n_required").alias("needed")), "hour", "left")
              .join(mean.select("hour", F.col("mean").alias("mean_minutes"), F.col("lo").alias("mean_lo"), F.col("hi").alias("mean_hi")), "hour", "left"))
    return joined.join(medians_by(timed, "hour", "duration", "median_minutes"), "hour", "left")
