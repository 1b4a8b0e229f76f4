"""Raw message parsing, tick deduplication and console formatting."""

from pyspark.sql import DataFrame, SparkSession

from tapewise import schemas
from tapewise.functions.columns import any_null
from tapewise.operators import encoding, history, parsing, ticks
from tapewise.sources.files import create_scratch_folder
from tapewise.sources.tables import FEED_TICKS, TICK_MESSAGES


def parse_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted raw messages into typed ticks, coercing fields with mismatched types."""
    parsed_df = parsing.parse_tick_messages(
        TICK_MESSAGES.read_spread(spark, data_dir), "partition_id", "msg_offset"
    )
    return parsing.filter_accepted(parsed_df).select(schemas.names(schemas.PARSED_TICK))


def rejected_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid tick messages with their full payload and rejection reason."""
    quarantine = history.quarantine_table(create_scratch_folder(spark, "quarantine"))
    history.quarantine_rejects(TICK_MESSAGES.read_spread(spark, data_dir), quarantine)
    return quarantine.read(spark).select(schemas.names(schemas.REJECT))


def normalize_tick_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payload's raw timestamp with its UTC instant and zone offset, both null if it is invalid."""
    return parsing.payload_times(TICK_MESSAGES.read_spread(spark, data_dir))


def deduplicate_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticks that were resent or stored twice, keeping the earliest arrival of each."""
    return ticks.deduplicate_by_first_receipt(FEED_TICKS.read(spark, data_dir))


def tick_console_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each complete feed tick as a line of text for manual inspection."""
    complete_df = FEED_TICKS.read(spark, data_dir).filter(
        ~any_null(encoding.TICK_FIELDS.values())
    )
    # tick_id alone is a sufficient key, but adding symbol lets Spark deduplicate without sorting.
    return complete_df.dropDuplicates(["tick_id", "symbol"]).select(
        "tick_id", encoding.tick_line().alias("line")
    )
