"""Follow groups of requests as they age: what was known of their loans after one month, two months and so on.

A report counts from the first age at which it had arrived until a newer one replaces it. So it is enough to note
at which ages the counts of a week change, and to add these changes up over the ages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from credrisk.schema import LABEL

_DAY = 86_400_000_000  # microseconds
#: A month of age, in days.
MONTH_DAYS = 30
#: Requests are followed for so many months.
MONTHS = 14


def monday_of(micros: Column) -> Column:
    """The Monday, as days since 1970, of the UTC week that holds a time in microseconds."""
    day = F.floor(micros / _DAY)
    return day - F.pmod(day + 3, F.lit(7))


def default_vintages(requests: DataFrame, outcomes: DataFrame, months: int = MONTHS) -> DataFrame:
    """Per week of receipt and age in months: requests, those with a known outcome by then, and defaults among them.

    requests has one row per request_id with received_at; outcomes has request_id, reported_at and the label, where
    other labels than 0 and 1 say nothing yet. At each age the newest report by then counts. Of several at the same
    time, a default counts. An age is listed if the whole week had reached it when the last report came in.
    """
    latest = outcomes.agg(F.unix_micros(F.max("reported_at"))).first()[0]
    received = requests.select("request_id", F.unix_micros("received_at").alias("received"))
    reports = (outcomes.where(F.col(LABEL).isin(0, 1)).select("request_id", F.unix_micros("reported_at").alias("reported"), LABEL)
               .join(received, "request_id"))
    age = F.greatest(F.ceil((F.col("reported") - F.col("received")) / (MONTH_DAYS * _DAY)), F.lit(1))
    # The newest report at each age, then what it changes against the age before.
    states = (reports.select("request_id", "received", age.cast("int").alias("months"), "reported", LABEL).where(F.col("months") <= months)
              .groupBy("request_id", "received", "months").agg(F.max(F.struct("reported", LABEL)).alias("newest")))
    before = F.lag(f"newest.{LABEL}").over(Window.partitionBy("request_id", "received").orderBy("months"))
    changes = (states.select(monday_of(F.col("received")).alias("monday"), "months", F.col(f"newest.{LABEL}").alias("now"), before.alias("before"))
               .groupBy("monday", "months").agg(F.count_if(F.col("before").isNull()).alias("known"),
                                                F.sum(F.col("now") - F.coalesce("before", F.lit(0))).alias("defaults")))
    weeks = received.groupBy(monday_of(F.col("received")).alias("monday")).agg(F.count(F.lit(1)).alias("n_requests"))
    ages = weeks.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("months"))
    so_far = Window.partitionBy("monday").orderBy("months")
    covered = (F.col("monday") + 7 + F.col("months") * MONTH_DAYS) * F.lit(_DAY) <= F.lit(latest).cast("long")
    return (ages.join(changes, ["monday", "months"], "left")
            .select(F.date_from_unix_date(F.col("monday").cast("int")).alias("week"), "monday", "months", "n_requests",
                    F.coalesce(F.sum("known").over(so_far), F.lit(0)).alias("n_known"),
                    F.coalesce(F.sum("defaults").over(so_far), F.lit(0)).alias("n_default"))
            .where(covered).drop("monday").withColumn("default_share", F.col("n_default") / F.col("n_requests")))
