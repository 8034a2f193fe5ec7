"""Funnel conversion and cohort retention analysis."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.time import utc_date
from eventweir.plans.salting import SaltingPlan


def compute_funnel(
    steps: Mapping[str, DataFrame], user_col: str, time: str
) -> DataFrame:
    """Return one row per user and completed ``step``, with the times they ``reached`` it and ``entered`` the funnel.

    A step is reached at its earliest event at or after the time the previous step was reached. Each step joins its
    events to one row per user, so a user's full history never has to fit in a single partition.
    """
    (first_step, entry_events), *remaining_steps = (
        (name, df.dropna(subset=[user_col, time])) for name, df in steps.items()
    )
    salting = SaltingPlan.plan(
        [user_col],
        reduce(DataFrame.union, (df.select(user_col) for df in steps.values())),
    )

    conversions = entry_events.groupBy(user_col).agg(
        F.min(time).alias("entered"), F.min(time).alias("reached")
    )
    result = conversions.withColumn("step", F.lit(first_step))
    for step, events in remaining_steps:
        eligible_events = salting.join(events, conversions).filter(
            F.col(time) >= F.col("reached")
        )
        conversions = eligible_events.groupBy(user_col, "entered").agg(
            F.min(time).alias("reached")
        )
        result = result.unionByName(conversions.withColumn("step", F.lit(step)))
    return result


def compute_retention(
    signups: DataFrame, visits: DataFrame, user_col: str, time: str
) -> DataFrame:
    """Compute daily retention for cohorts defined by UTC date of first signup. Days with no visits are omitted.

    Returns ``cohort_date``, ``day_offset``, ``cohort_size``, ``active`` and ``retention`` (``active / cohort_size``).
    """
    cohorts = (
        signups.select(user_col, time)
        .dropna()
        .groupBy(user_col)
        .agg(utc_date(F.min(time)).alias("cohort_date"))
    )
    cohort_sizes = cohorts.groupBy("cohort_date").agg(F.count("*").alias("cohort_size"))
    active_days = (
        visits.select(user_col, utc_date(time).alias("date")).dropna().distinct()
    )
    day_offsets = active_days.join(cohorts, user_col).withColumn(
        "day_offset", F.datediff("date", "cohort_date")
    )
    active_counts = (
        day_offsets.filter("day_offset >= 0")
        .groupBy("cohort_date", "day_offset")
        .agg(F.count("*").alias("active"))
    )
    return active_counts.join(cohort_sizes, "cohort_date").selectExpr(
        "cohort_date",
        "day_offset",
        "cohort_size",
        "active",
        "active / cohort_size AS retention",
    )
