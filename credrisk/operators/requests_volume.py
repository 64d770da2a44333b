"""Hourly request volume per caller, shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_volume(parsed: DataFrame) -> DataFrame:
    """window_start, caller, n_requests, n_invalid, n_late per caller and UTC hour of ``received_at``.

    A request is late when ``sent_at`` is more than one hour before ``received_at``.
    """
    late = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))) > F.lit(3_600_000_000)
    return (parsed.groupBy(F.window("received_at", "1 hour").alias("w"), "caller")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(F.size("errors") > 0).alias("n_invalid"),
                 F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"))
            .select(F.col("w.start").alias("window_start"), "caller", "n_requests", "n_invalid", "n_late"))
