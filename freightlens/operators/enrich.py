"""Table operators that add derived columns: status, month labels, the previous month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import month_name, month_start, status


def classify_status(df: DataFrame, shipped: str, received: str,
                    column: str = "status") -> DataFrame:
    """Add the status of each row from its ship (or dispatch) date and reception date.

    ``INCONNU`` without a ship date, ``EN COURS`` without a reception date,
    ``RECU`` otherwise, also when the reception precedes shipping.
    """
    return df.withColumn(column, status(shipped, received))


def label_months(df: DataFrame, date: str) -> DataFrame:
    """Add ``period`` (first day of the month), ``year``, ``month`` and ``month_name``.

    Month names are French without accents; a NULL date gives NULL in all four.
    """
    period = month_start(date)
    return (df.withColumn("period", period)
            .withColumn("year", F.year("period"))
            .withColumn("month", F.month("period"))
            .withColumn("month_name", month_name("period")))


def link_previous_period(df: DataFrame, start: dt.date, period: str = "period") -> DataFrame:
    """Add ``previous_period``, the calendar month before ``period``; NULL at ``start``.

    Date arithmetic carries the link across year ends, January to December.
    """
    return df.withColumn("previous_period",
                         F.when(F.col(period) != F.lit(start), F.add_months(F.col(period), -1)))
