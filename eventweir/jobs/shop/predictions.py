"""Prediction jobs for the shop. Each job trains only on data from before its ``cutoff``."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventweir.functions.events import is_event_type
from eventweir.functions.time import DAY, HOUR, epoch_micros
from eventweir.jobs.shop.audience import VIEW_COLUMNS
from eventweir.jobs.shop.correlation import CONVERSION_WINDOW
from eventweir.models.propensity import PropensityModel
from eventweir.models.recommender import recommend
from eventweir.models.seasonal import forecast_counts
from eventweir.operators.joins import flag_follow_ups, build_follow_up_buckets
from eventweir.schemas import CART_ADD
from eventweir.sources.tables import read_table
from eventweir.streaming.run import BEFORE_FIRST_BATCH, Run, resumable

CUTOFF = datetime(2025, 3, 14, tzinfo=timezone.utc)

_USER_PRODUCT_KEY = ["user_id", "product_id"]


@resumable
def view_add_propensity(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    *,
    cutoff: datetime = CUTOFF,
    span: timedelta = CONVERSION_WINDOW,
) -> DataFrame:
    """Model the probability that a view converts to a cart add within ``span``, and score later views as a stream.

    The first run saves the model to the ``model`` table, and every run scores with that saved model. The result
    includes the actual outcome alongside each score.
    """
    is_training = _is_before(cutoff)
    adds = (
        read_table(spark, data_dir, "cart_events")
        .filter(is_event_type(CART_ADD))
        .withColumnRenamed("sku", "product_id")
    )

    model_table = run.table("model")
    if model_table.last_batch is None:
        train_views = (
            read_table(spark, data_dir, "catalog_events")
            .select(*VIEW_COLUMNS)
            .dropna()
            .filter(is_training)
        )
        labeled = _with_conversion_label(train_views, adds.filter(is_training), span)
        model_table.replace(
            PropensityModel.fit(labeled, _USER_PRODUCT_KEY, "converted").effects,
            BEFORE_FIRST_BATCH,
        )
    model = PropensityModel(model_table.read(), _USER_PRODUCT_KEY)

    new_views = (
        run.stream(data_dir, "catalog_events")
        .select("seq", *VIEW_COLUMNS)
        .dropna()
        .filter(~is_training)
    )
    scored = run.append_each(
        new_views, "scores", lambda batch, batch_id: model.score(batch)
    )
    return _with_conversion_label(scored, adds.filter(~is_training), span).select(
        "seq", "converted", "score"
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = CUTOFF,
    places: int = 10,
    tastes: int = 64,
    passes: int = 4,
) -> DataFrame:
    """Recommend products each user has not yet viewed, ranked by popularity among users with similar preferences."""
    views = (
        read_table(spark, data_dir, "catalog_events")
        .dropna(subset=VIEW_COLUMNS)
        .filter(_is_before(cutoff))
    )
    ranked = recommend(
        views.selectExpr("user_id AS viewer", "product_id AS item"),
        places,
        tastes,
        passes,
    )
    return ranked.withColumnsRenamed({"viewer": "user_id", "item": "product_id"})


def cart_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = CUTOFF,
    horizon: timedelta = 3 * DAY,
) -> DataFrame:
    """Forecast hourly cart event arrivals after the cutoff using daily seasonality, alongside the actual counts."""
    events = read_table(spark, data_dir, "cart_events")
    forecast = forecast_counts(
        events, "ingest_ts", cutoff, step=HOUR, season=DAY, horizon=horizon
    )
    return forecast.withColumnRenamed("step_start", "hour_start")


def _is_before(cutoff: datetime) -> Column:
    return F.col("ts") < F.timestamp_micros(F.lit(epoch_micros(cutoff)))


def _with_conversion_label(
    views: DataFrame, adds: DataFrame, span: timedelta
) -> DataFrame:
    buckets = build_follow_up_buckets(adds, _USER_PRODUCT_KEY, "ts", span)
    return flag_follow_ups(views, buckets, _USER_PRODUCT_KEY, "ts", span, "converted")
