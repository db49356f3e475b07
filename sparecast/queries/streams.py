"""Queries that backfill each streaming job by replaying the full history in arrival order, stopping between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparecast.queries.common import Network, cast_decimals_to_double
from sparecast.streaming.feeds import LandingZone, replay, replay_forecast_sheets
from sparecast.streaming.jobs import StreamJob
from sparecast.streaming.matching import summarize_pairs
from sparecast.streaming.standard import StandardStreams


def _build_streams(spark: SparkSession, data_dir: str) -> StandardStreams:
    network = Network(spark, data_dir)
    return StandardStreams(
        network.inputs,
        LandingZone(spark, network.warehouse.path("landing")),
        network.warehouse,
    )


def _backfill(streams: StandardStreams, job: StreamJob, *tables: str) -> DataFrame:
    return replay(
        job,
        streams.landing,
        {table: getattr(streams.inputs, table) for table in tables},
    )


def stream_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all order lines and return the resulting demand table."""
    streams = _build_streams(spark, data_dir)
    return _backfill(streams, streams.daily_demand(), "order_lines")


def stream_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dealer's streaming weekly trend, along with late data that arrived after each week closed."""
    streams = _build_streams(spark, data_dir)
    return cast_decimals_to_double(
        _backfill(streams, streams.weekly_trend(), "order_lines")
    )


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active outlier alerts for recent days, using fences computed from earlier days."""
    streams = _build_streams(spark, data_dir)
    return _backfill(streams, streams.outlier_alerts(), "order_lines")


def stream_order_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order line and header streams and aggregate the matches per dealer and order date."""
    streams = _build_streams(spark, data_dir)
    return cast_decimals_to_double(
        summarize_pairs(
            _backfill(streams, streams.order_pairs(), "order_lines", "order_headers")
        )
    )


def stream_billing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all billing lines and return the billing totals per dealer and part."""
    streams = _build_streams(spark, data_dir)
    return cast_decimals_to_double(
        _backfill(streams, streams.billing_summary(), "billing_lines")
    )


def stream_sheet_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score forecast files as they arrive and return one accuracy row per file."""
    streams = _build_streams(spark, data_dir)
    sheets_dir = streams.landing.folder("forecast_sheets")
    return replay_forecast_sheets(
        streams.sheet_scores(), sheets_dir, streams.inputs.forecast_sheets
    )
