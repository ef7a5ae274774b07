"""Planning analytics: sketches, samples, outliers and simple learned predictions.

The approximate reports use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary of ``percentile_approx`` for
quantiles), which combine map-side, so their cost does not depend on how
skewed the groups are. The predictions are medians and seasonal ratios fitted
with grouped aggregations; the candidate that does best on a held-back part
of the training period is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import dec, month_start
from ..session import ensure_checkpoint_dir
from .common import distinct_parcels, exact_quantile_positions, exact_quantiles
from .shipments import received_transit_days


def _parcels_by_destination_month(shipments: DataFrame, parcels: DataFrame) -> DataFrame:
    ships = shipments.select("shipment_id", "destination_id",
                             month_start("ship_date").alias("period"))
    return parcels.join(ships, "shipment_id", "inner")


def approx_distinct_clients_by_destination_month(shipments: DataFrame, parcels: DataFrame,
                                                 rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per destination and ship month (HyperLogLog++).

    Re-sent parcel copies cannot change a distinct count, so the parcels are
    not deduplicated first.
    """
    rows = _parcels_by_destination_month(shipments, parcels).where(F.col("client_id").isNotNull())
    return (rows.groupBy("destination_id", "period")
            .agg(F.approx_count_distinct("client_id", rsd).alias("clients_estimate")))


def approx_parcel_weight_quantiles(shipments: DataFrame, parcels: DataFrame,
                                   accuracy: int = 10_000) -> DataFrame:
    """Exact parcel count and approximate 50th, 90th and 99th percentile weight per destination.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    ships = shipments.select("shipment_id", "destination_id")
    rows = (distinct_parcels(parcels).where(F.col("weight_kg").isNotNull())
            .join(ships, "shipment_id", "inner"))
    q = F.percentile_approx("weight_kg", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("destination_id")
            .agg(F.count(F.lit(1)).alias("parcel_count"), q.alias("_q"))
            .select("destination_id", "parcel_count",
                    dec(F.col("_q")[0], 12, 3).alias("p50"),
                    dec(F.col("_q")[1], 12, 3).alias("p90"),
                    dec(F.col("_q")[2], 12, 3).alias("p99")))


def heavy_hitter_clients(parcels: DataFrame, share: float = 0.01,
                         margin: float = 0.0005) -> DataFrame:
    """Client codes owning at least ``share`` of all parcels, with their counts.

    Counts are exact per-client aggregates (combined map-side), and the cut
    is placed ``margin`` below ``share`` so that every client at or above the
    share is listed. Unknown client codes count like any other value.
    """
    counts = (distinct_parcels(parcels).where(F.col("client_id").isNotNull())
              .groupBy("client_id").agg(F.count(F.lit(1)).alias("parcel_estimate")))
    # One row per client code, read for the total and for the cut.
    ensure_checkpoint_dir(parcels.sparkSession)
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("parcel_estimate")).first()[0] or 0
    if total == 0:
        return counts.select("client_id", "parcel_estimate",
                             F.lit(None).cast("double").alias("share")).limit(0)
    cut = (share - margin) * total
    return (counts.where(F.col("parcel_estimate") >= F.lit(cut))
            .select("client_id", F.col("parcel_estimate").cast("bigint").alias("parcel_estimate"),
                    (F.col("parcel_estimate") / F.lit(float(total))).alias("share")))


def bernoulli_draw(key: str | Column, seed: int, fraction: float) -> Column:
    """True for a key drawn with probability ``fraction``, decided by the seed and the key alone."""
    scale = 1 << 40
    k = F.col(key) if isinstance(key, str) else key
    bucket = F.pmod(F.xxhash64(F.lit(seed), k), F.lit(scale))
    return bucket < F.lit(int(fraction * scale))


def parcel_audit_sample(parcels: DataFrame, seed: int = 17, fraction: float = 0.001) -> DataFrame:
    """About one parcel in ``1 / fraction``, each drawn independently by id.

    The draw depends only on the seed and ``parcel_id``, so every destination
    stratum receives its proportional share in expectation, reruns agree, and
    re-sent copies are drawn together. The sample is taken before removing
    copies, so only the drawn rows are shuffled.
    """
    return distinct_parcels(parcels.where(bernoulli_draw("parcel_id", seed, fraction)))


def expense_outliers(expenses: DataFrame, min_group: int = 5, threshold: float = 5.0) -> DataFrame:
    """Expenses far from the usual amount of their kind (same description).

    ``m`` is the median amount of the description and ``d`` the median of
    ``|amount - m|``; with an even count the median is the mean of the two
    middle values. An expense is flagged when ``d > 0`` and
    ``|amount - m| / d`` exceeds ``threshold``, in groups of at least
    ``min_group`` expenses. Medians are exact: a quantile sketch brackets them
and only the rows inside the bracket are ranked.
    """
    rows = expenses.where(F.col("amount").isNotNull()).select(
        "expense_id", "description", "amount",
        F.coalesce(F.col("description"), F.lit("")).alias("_g"),
        F.col("description").isNull().alias("_gn"))
    group = ["_g", "_gn"]
    n = F.col("n")
    mid = {"lo": (0.5, F.floor((n + 1) / 2)), "hi": (0.5, F.floor(n / 2) + 1)}
    centre = (exact_quantiles(rows, group, "amount", mid)
              .where(F.col("n") >= min_group)
              .select(*group, ((F.col("lo") + F.col("hi")) / 2).alias("m")))
    # The deviations feed three passes below; they are written once to the
    # checkpoint folder rather than recomputed from the expenses each time.
    ensure_checkpoint_dir(expenses.sparkSession)
    spread_rows = (rows.join(centre, group, "inner")
                   .withColumn("dev", F.abs(F.col("amount") - F.col("m")))
                   .checkpoint(eager=True))
    spread = (exact_quantiles(spread_rows, group, "dev", mid)
              .select(*group, ((F.col("lo") + F.col("hi")) / 2).alias("d")))
    scored = spread_rows.join(spread, group, "inner").where(F.col("d") > 0)
    score = (F.col("dev") / F.col("d")).cast("double")
    return (scored.where(score > threshold)
            .select("expense_id", "description", "amount", score.alias("score")))


def _median_by(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Lower median (the ceil(n/2)-th smallest) of ``value`` per key."""
    n = F.col("n")
    return (exact_quantile_positions(df, keys, value, {name: F.floor((n + 1) / 2)})
            .select(*keys, name))


def _predict_medians(train: DataFrame, score: DataFrame, keys: list[str]) -> DataFrame:
    """Median training transit per key, falling back to destination then overall median."""
    overall_median = _median_by(train.withColumn("_all", F.lit(1)), ["_all"], "transit_days",
                                "overall")
    by_dest = _median_by(train.withColumn("_d", F.coalesce("destination_id", F.lit("\u0000"))),
                         ["_d"], "transit_days", "dest_median")
    out = (score.withColumn("_all", F.lit(1))
           .withColumn("_d", F.coalesce("destination_id", F.lit("\u0000")))
           .join(F.broadcast(overall_median), "_all", "left")
           .join(by_dest, "_d", "left"))
    if keys:
        key_cols = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")).alias(f"_k{i}")
                    for i, k in enumerate(keys)]
        names = [f"_k{i}" for i in range(len(keys))]
        fitted = _median_by(train.select("transit_days", *key_cols), names, "transit_days",
                            "key_median")
        out = out.select("*", *key_cols).join(fitted, names, "left")
        guess = F.coalesce("key_median", "dest_median", "overall")
    else:
        guess = F.coalesce("dest_median", "overall")
    return out.select("shipment_id", "transit_days", guess.cast("double").alias("predicted_days"))


def transit_time_model(shipments: DataFrame, parcels: DataFrame, receptions: DataFrame,
                       cutoff: dt.date = dt.date(2024, 7, 1),
                       validation_days: int = 182, validations: int = 3,
                       least_gain: float = 0.03) -> DataFrame:
    """Predict days from shipping to first reception for shipments from ``cutoff`` on.

    The baseline is the median of the training transit days per destination, and
    the overall median for a destination without any. Candidates refine it by
    label, ship quarter, or the number of parcels in powers of two. Each is scored
    on several later parts of the training time, fitted on what came before. One
    replaces the baseline only if its mean absolute error is lower by
    ``least_gain`` on every part; otherwise chance would decide on small tables.
    Receptions only supply labels.
    """
    counts = (distinct_parcels(parcels).groupBy("shipment_id")
              .agg(F.count(F.lit(1)).alias("parcel_count")))
    examples = (received_transit_days(shipments, receptions)
                .join(counts, "shipment_id", "left")
                .select("shipment_id", "destination_id", "label", "ship_date", "transit_days",
                        F.quarter("ship_date").alias("quarter"),
                        F.floor(F.log2(F.coalesce("parcel_count", F.lit(0)) + 1)).alias("parcel_band")))
    # Every candidate is fitted and scored on these rows (one per received
    # shipment); they are written once instead of re-deriving them from parcels.
    ensure_checkpoint_dir(shipments.sparkSession)
    examples = examples.checkpoint(eager=True)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = examples.where(F.col("ship_date") < cut)
    test = examples.where(F.col("ship_date") >= cut)
    candidates = {"destination": [], "label": ["destination_id", "label"],
                  "quarter": ["destination_id", "quarter"],
                  "parcels": ["destination_id", "parcel_band"]}
    gains: dict[str, list[float]] = {name: [] for name in candidates}
    for part in range(validations, 0, -1):
        start, end = (F.lit(cutoff - dt.timedelta(days=validation_days * n)).cast("timestamp_ntz")
                      for n in (part, part - 1))
        fit = train.where(F.col("ship_date") < start)
        hold = train.where((F.col("ship_date") >= start) & (F.col("ship_date") < end))
        errors = {name: _predict_medians(fit, hold, keys).agg(
            F.avg(F.abs(F.col("predicted_days") - F.col("transit_days")))).first()[0]
            for name, keys in candidates.items()}
        base = errors["destination"]
        for name, error in errors.items():
            gains[name].append(1 - error / base if base and error is not None else 0.0)
    clear = {name: sum(gain) for name, gain in gains.items() if min(gain) >= least_gain}
    best = max(clear, key=clear.get) if clear else "destination"
    return _predict_medians(train, test, candidates[best]).select("shipment_id", "predicted_days")


def _month_add(d: dt.date, k: int) -> dt.date:
    total = d.year * 12 + d.month - 1 + k
    return dt.date(total // 12, total % 12 + 1, 1)


def receipts_forecast(monthly_receipts: DataFrame, first: dt.date = dt.date(2025, 1, 1),
                      months: int = 6) -> DataFrame:
    """Forecast monthly receipts for ``months`` months from ``first`` from earlier months only.

    Candidates are the same month a year earlier (``seasonal``), that value
    scaled by the year-on-year growth of the trailing twelve months
    (``seasonal_growth``), and the trailing twelve-month mean scaled the same
    way (``mean_growth``). Each is also computed as if forecasting the same
    months one year earlier, from the data before them; the candidate with the
    smallest absolute error there is used. Months are looked up through a small
    grid of (origin, month offset) rows joined to the monthly series, so only
    the series itself is aggregated and nothing is collected.
    """
    spark = monthly_receipts.sparkSession
    series = (monthly_receipts
              .where(F.col("period").isNotNull() & (F.col("period") < F.lit(first)))
              .select("period", F.coalesce(F.col("receipts"), F.lit(0)).cast("double")
                      .alias("r")))
    # The series (one row per month) is looked up several times; it is written
    # once to the checkpoint folder instead of re-aggregating the payments.
    ensure_checkpoint_dir(spark)
    series = series.checkpoint(eager=True)
    origins = {"forecast": first, "backtest": _month_add(first, -12)}
    grid = []
    for origin, start in origins.items():
        grid += [(origin, "trailing", lag, _month_add(start, -lag)) for lag in range(1, 25)]
        grid += [(origin, "same_month", k, _month_add(start, k - 12)) for k in range(months)]
        grid += [(origin, "actual", k, _month_add(start, k)) for k in range(months)]
    lookups = (spark.createDataFrame(grid, "origin string, role string, step int, period date")
               .join(series, "period", "left")
               .withColumn("r", F.coalesce("r", F.lit(0.0))))
    trailing = lookups.where(F.col("role") == "trailing")
    level = (trailing.groupBy("origin")
             .agg(F.sum(F.when(F.col("step") <= 12, F.col("r"))).alias("last12"),
                  F.sum(F.when(F.col("step") > 12, F.col("r"))).alias("prev12"))
             .withColumn("growth", F.when(F.col("prev12") > 0, F.col("last12") / F.col("prev12"))
                         .otherwise(F.lit(1.0))))
    per_step = (lookups.where(F.col("role") == "same_month").select("origin", "step",
                                                                     F.col("r").alias("same"))
                .join(lookups.where(F.col("role") == "actual")
                      .select("origin", "step", F.col("r").alias("actual"), "period"),
                      ["origin", "step"], "inner")
                .join(level, "origin", "inner"))
    candidates = per_step.select(
        "origin", "step", "actual", "period",
        F.explode(F.array(
            F.struct(F.lit("seasonal").alias("name"), F.col("same").alias("value")),
            F.struct(F.lit("seasonal_growth").alias("name"),
                     (F.col("same") * F.col("growth")).alias("value")),
            F.struct(F.lit("mean_growth").alias("name"),
                     (F.col("last12") / 12 * F.col("growth")).alias("value")))).alias("c"))
    candidates = candidates.select("origin", "step", "actual", "period", "c.name", "c.value")
    best = (candidates.where(F.col("origin") == "backtest")
            .groupBy("name").agg(F.sum(F.abs(F.col("value") - F.col("actual"))).alias("error"))
            .orderBy("error", "name").limit(1).select("name"))
    return (candidates.where(F.col("origin") == "forecast")
            .join(best, "name", "inner")
            .select("period", F.col("value").cast("double").alias("forecast_receipts")))
