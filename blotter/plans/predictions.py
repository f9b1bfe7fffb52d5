"""Forecasting and classification on deduplicated data, trained only on rows before a cutoff."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.columns import is_non_empty
from blotter.functions.times import utc_timestamp_literal
from blotter.models import forecast, resolution
from blotter.models.decision_list import DESCRIPTION_MODEL, LOCATION_MODEL, DecisionList
from blotter.models.hot_spots import HotSpotScan
from blotter.operators.records import (
    deduplicate_incidents,
    filter_has_event_time,
    with_valid_point,
)
from blotter.sources.messages import MessageDecoder
from blotter.sources.tables import read_incidents, read_messages, read_table
from blotter.storage import materialize

TRAINING_END = datetime(2024, 3, 11)
FORECAST_START = datetime(2024, 3, 18)
NOWCAST_START = date(2024, 3, 25)


def hourly_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's hourly incident counts per district from eleven weeks of history."""
    with_district = read_incidents(spark, data_dir).filter("pddistrict IS NOT NULL")
    incidents = deduplicate_incidents(with_district, "pddistrict", "event_time")
    return forecast.forecast_hourly_counts(
        incidents, "pddistrict", FORECAST_START, history_weeks=11
    )


def late_count_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, at the end of each recent day, each district's count after a week of late data."""
    messages = (
        MessageDecoder(["pddistrict"]).decode(read_messages(spark, data_dir)).distinct()
    )
    nowcasts = forecast.nowcast_daily_counts(messages, "pddistrict", wait_days=7)
    return nowcasts.filter(
        (F.col("event_date") >= F.lit(NOWCAST_START)) & (F.col("known") > 0)
    )


def resolution_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of resolution for each incident at or after the training cutoff."""
    incidents = filter_has_event_time(read_incidents(spark, data_dir))
    is_before_cutoff = F.col("event_time") < utc_timestamp_literal(TRAINING_END)
    training_df = deduplicate_incidents(
        incidents.filter(is_before_cutoff), resolution.traits(), "resolution"
    )
    scoring_df = deduplicate_incidents(
        incidents.filter(~is_before_cutoff), resolution.traits()
    )
    return resolution.score_resolutions(training_df, scoring_df).select(
        "pdid", "probability"
    )


def _predict_labels(
    incidents: DataFrame, model: DecisionList, label: str, name: str
) -> DataFrame:
    """Train on labelled incidents before the cutoff and predict labels for all other incidents."""
    is_training_row = is_non_empty(label) & (
        F.col("event_time") < utc_timestamp_literal(TRAINING_END)
    )
    training_label = F.when(is_training_row, F.col(label)).alias(label)
    dataset = materialize(deduplicate_incidents(incidents, model.item, training_label))
    rules = model.learn(dataset.filter(F.isnotnull(label)), label)
    predictions = model.predict(rules, dataset.filter(F.isnull(label)))
    return predictions.select("pdid", F.col("prediction").alias(name))


def district_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the district of post-cutoff and unlabelled incidents from their coordinates."""
    with_location = with_valid_point(read_incidents(spark, data_dir))
    return _predict_labels(
        with_location, LOCATION_MODEL, "pddistrict", "predicted_district"
    )


def category_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of post-cutoff and unlabelled incidents from their descriptions."""
    with_description = read_incidents(spark, data_dir).filter(is_non_empty("descript"))
    return _predict_labels(
        with_description, DESCRIPTION_MODEL, "category", "predicted_category"
    )


def emerging_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas whose recent counts exceed what their history and the citywide trend predict."""
    return _find_hot_spots(read_incidents(spark, data_dir))


def spring_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot spots in the spring dataset, which has a rising citywide trend and local spikes."""
    return _find_hot_spots(read_table(spark, f"{data_dir}/spring_incidents.parquet"))


def _find_hot_spots(incidents: DataFrame) -> DataFrame:
    return HotSpotScan().find(
        deduplicate_incidents(
            with_valid_point(filter_has_event_time(incidents)), "event_time", "point"
        )
    )
