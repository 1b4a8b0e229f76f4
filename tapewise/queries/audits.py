"""Health and partitioning audits for the feed and its topics."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.operators import audits, rebalance
from tapewise.sources.files import create_scratch_folder
from tapewise.sources.tables import FEED_TICKS, TICK_MESSAGES, TREND_MESSAGES


def feed_quality_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted messages, rejects by reason and coerced prices per minute."""
    return audits.summarize_quality_by_minute(
        TICK_MESSAGES.read_spread(spark, data_dir)
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in payloads, and when each first appeared."""
    return audits.detect_schema_drift(TICK_MESSAGES.read_spread(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the stored tick and trend topics. Check this before relying on a replay."""
    topics = {
        "ticks": TICK_MESSAGES.read(spark, data_dir),
        "trends": TREND_MESSAGES.read(spark, data_dir),
    }
    return audits.find_offset_gaps(topics)


def symbol_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol's messages are keyed by symbol, stay in one partition and are in time order."""
    return audits.audit_symbol_ordering(TICK_MESSAGES.read_spread(spark, data_dir))


def partition_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the topic's partition skew and hottest key per minute."""
    return audits.summarize_partition_load(TICK_MESSAGES.read(spark, data_dir))


def feed_rate_and_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's throughput and delivery latency per minute."""
    return audits.measure_throughput_and_latency(FEED_TICKS.read(spark, data_dir))


def trend_publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay from each minute's end to publication on the result topic, and count resent trends."""
    return audits.measure_publication_delays(
        TREND_MESSAGES.read_spread(spark, data_dir)
    )


def resend_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the resent ticks missed at each deduplication horizon, for tuning state retention."""
    return audits.sweep_dedup_horizons(FEED_TICKS.read(spark, data_dir))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active symbols per minute, hour and day, for sizing window state."""
    return audits.estimate_distinct_keys(TICK_MESSAGES.read(spark, data_dir))


def approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with at least 1% of an hour's messages, as candidates for splitting across partitions."""
    return audits.find_hot_keys(TICK_MESSAGES.read(spark, data_dir))


def hot_symbol_rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance the tick topic into 12 partitions, splitting only hot symbols, and report each key's assignment."""
    path = f"{create_scratch_folder(spark, 'rebalance')}/messages"
    assigned_df = rebalance.assign_target_partitions(
        TICK_MESSAGES.read(spark, data_dir)
    )
    assigned_df.write.partitionBy("target").parquet(path)
    return rebalance.build_placement_report(
        spark.read.schema(assigned_df.schema).parquet(path)
    )
