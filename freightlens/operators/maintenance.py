"""Retention: removing old shipments together with their receptions."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


class PurgeResult(NamedTuple):
    report: DataFrame
    shipments: DataFrame
    receptions: DataFrame


def cascade_delete(candidates: DataFrame, shipments: DataFrame, receptions: DataFrame,
                   parcels: DataFrame, expenses: DataFrame) -> PurgeResult:
    """Remove candidate shipments with their receptions, unless still referenced.

    Receptions cascade with their shipment; parcels and expenses do not, so a
    shipment any of them references is kept and reported as ``blocked``
    instead of failing the whole purge. Parcels and expenses are left
    unchanged. The referenced ids are reduced to distinct values before the
    semi join, so a shipment with many parcels costs one row.
    """
    ids = candidates.select("shipment_id").distinct()
    referenced = (parcels.select("shipment_id").unionByName(expenses.select("shipment_id"))
                  .where(F.col("shipment_id").isNotNull()).distinct().withColumn("_referenced", F.lit(True)))
    # All three outputs need the outcome of each candidate, so the parcels and
    # expenses are scanned once and the outcomes written to the checkpoint folder.
    ensure_checkpoint_dir(shipments.sparkSession)
    outcomes = ids.join(referenced, "shipment_id", "left").checkpoint(eager=True)
    blocked = outcomes.where("_referenced")
    removed = outcomes.where("_referenced is null").select("shipment_id")
    per_shipment = (receptions.where(F.col("shipment_id").isNotNull())
                    .join(removed, "shipment_id", "left_semi")
                    .groupBy("shipment_id").agg(F.count(F.lit(1)).alias("receptions_removed")))
    report = (removed.join(per_shipment, "shipment_id", "left")
              .select("shipment_id", F.lit("removed").alias("outcome"),
                      F.coalesce("receptions_removed", F.lit(0)).cast("bigint")
                      .alias("receptions_removed"))
              .unionByName(blocked.select("shipment_id", F.lit("blocked").alias("outcome"),
                                          F.lit(0).cast("bigint").alias("receptions_removed"))))
    # A USING join puts the key first; select restores each table's column order.
    remaining_shipments = (shipments.join(removed, "shipment_id", "left_anti")
                           .select(*shipments.columns))
    remaining_receptions = (receptions.join(removed, "shipment_id", "left_anti")
                            .select(*receptions.columns))
    return PurgeResult(report, remaining_shipments, remaining_receptions)


def shipment_purge(shipments: DataFrame, receptions: DataFrame, parcels: DataFrame,
                   expenses: DataFrame, before: dt.datetime = dt.datetime(2020, 7, 1)
                   ) -> PurgeResult:
    """Purge shipments shipped before ``before``; undated shipments are never candidates."""
    candidates = shipments.where(F.col("ship_date") < F.lit(before).cast("timestamp_ntz"))
    return cascade_delete(candidates, shipments, receptions, parcels, expenses)
