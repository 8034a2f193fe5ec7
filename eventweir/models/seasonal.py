"""Seasonal forecasting of event counts per time step."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventweir.functions.time import epoch_micros, floor_to, micros
from eventweir.plans.lineage import materialize


def forecast_counts(
    events: DataFrame,
    time: str,
    cutoff: datetime,
    step: timedelta,
    season: timedelta,
    horizon: timedelta,
) -> DataFrame:
    """Return ``step_start``, the actual ``events`` count and ``forecast`` per step of ``horizon`` from ``cutoff``.

    The forecast is the median count of the same step in all seasons before the cutoff, including empty steps.
    Unlike the mean, the median is robust to occasional spikes.
    """
    step_us = micros(step)
    cutoff_us = epoch_micros(cutoff)
    if cutoff_us % step_us or micros(season) % step_us:
        raise ValueError("the cutoff and the season must be whole numbers of steps")
    counts = materialize(
        events.groupBy(floor_to(F.unix_micros(time), step_us).alias("start")).count()
    )

    def build_dense_series(start_us: int, end_us: int) -> DataFrame:
        steps = events.sparkSession.range(start_us, end_us, step_us).toDF("start")
        return (
            steps.join(counts, "start", "left")
            .fillna(0)
            .withColumn("phase", F.pmod("start", F.lit(micros(season))))
        )

    earliest_us = counts.select(F.least(F.min("start"), F.lit(cutoff_us))).first()[0]
    seasonal_medians = (
        build_dense_series(earliest_us, cutoff_us)
        .groupBy("phase")
        .agg(F.median("count").alias("forecast"))
    )
    forecasts = (
        build_dense_series(cutoff_us, cutoff_us + micros(horizon))
        .join(seasonal_medians, "phase", "left")
        .fillna(0)
    )
    return forecasts.select(
        F.timestamp_micros("start").alias("step_start"),
        F.col("count").alias("events"),
        "forecast",
    )
