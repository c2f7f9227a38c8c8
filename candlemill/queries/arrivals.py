"""Queries that process storage events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators.notices import get_trigger_events
from candlemill.operators.sessions import arrival_bursts
from candlemill.plans.refining import refine_all
from candlemill.plans.triggering import route_events, run_once_for_pending_triggers
from candlemill.queries import inputs
from candlemill.session import scratch_folder
from candlemill.sources.layers import refined_layer
from candlemill.sources.tables import table_path


def route_arrival_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as a refine job trigger, ignored or an error."""
    return route_events(
        inputs.read_events(spark, data_dir), scratch_folder(spark, "routing")
    )


def coalesce_arrival_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one refine request per bucket and trigger session."""
    return arrival_bursts(get_trigger_events(inputs.read_events(spark, data_dir)))


def start_refine_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one refine job under a lock for all pending triggers; return them with the bar count."""
    folder = scratch_folder(spark, "triggered-refine")
    raw_folder = table_path(data_dir, "raw_bars")
    refined_folder = f"{folder}/refined"
    decisions = run_once_for_pending_triggers(
        inputs.read_events(spark, data_dir),
        lambda: refine_all(
            spark, raw_folder, refined_folder, inputs.unique_table_name()
        ),
        f"{folder}/control",
    )
    bar_count = refined_layer(spark, refined_folder).read().agg(F.count("*"))
    return decisions.withColumn("refined_bars", bar_count.scalar())
