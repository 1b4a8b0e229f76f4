"""Sinks for trend streams. A sink is any callable that takes a micro-batch and its batch ID."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TextIO

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, left, lit, replace, struct, to_json

from tapewise.operators.encoding import parse_trend_line, trend_line, trend_messages
from tapewise.plans.lineage import cached
from tapewise.sources.batch_log import BatchLog
from tapewise.sources.topics import Topic
from tapewise.streaming.jobs import Sink

# Escape line breaks in symbols so that each record stays on one log line.
_LOG_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("\r", "%0D"))
# Console output limits: lines per batch and characters per line. Topics and logs are not truncated.
_PRINTED_LINES, _PRINTED_CHARACTERS = 1_000, 2_000


def fan_out(*sinks: Sink) -> Sink:
    """Return a sink that computes each batch once and writes it to all sinks concurrently. Skips empty batches."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # The count also forces Spark to commit the query's state when every sink skips a retried batch.
            if batch_df.count():
                run_concurrently(
                    batch_df.sparkSession,
                    *(partial(sink, batch_df, batch_id) for sink in sinks),
                )

    return write_batch


def run_concurrently(spark: SparkSession, *actions: Callable[[], None]) -> None:
    """Run actions in threads and wait for all. Their Spark jobs are still cancelled when the calling query stops."""
    with ThreadPoolExecutor(len(actions)) as pool:
        for future in [
            pool.submit(_inherit_query_context(spark, action)) for action in actions
        ]:
            future.result()


def filtered_sink(condition: Column | str, sink: Sink) -> Sink:
    """Wrap a sink so that it only receives rows matching ``condition``."""
    return lambda batch_df, batch_id: sink(batch_df.filter(condition), batch_id)


def to_topic(topic: Topic) -> Sink:
    """Return a sink that publishes every trend as JSON."""
    return lambda trends, batch_id: topic.send(trend_messages(trends), batch_id)


def alerts_to_topic(topic: Topic) -> Sink:
    """Return a sink that publishes anomalous trends as JSON."""
    return filtered_sink("is_volatility_anomaly", to_topic(topic))


def print_trends(trends: DataFrame, batch_id: int) -> None:
    """Print a batch's trends to stdout, up to the console limits. Use ``ConsoleLog`` for the full output."""
    _print_rows(trends, trend_line(), sys.stdout)


def print_rejects(rejects: DataFrame, batch_id: int) -> None:
    """Print rejected messages to stderr as JSON lines, up to the console limits."""
    _print_rows(rejects, to_json(struct("*")), sys.stderr)


class ConsoleLog:
    """A sink that writes console-formatted lines to text files from the executors, once per batch."""

    def __init__(self, path: str) -> None:
        self._log = BatchLog(path, "value string", format="text")

    def __call__(self, trends: DataFrame, batch_id: int) -> None:
        line = trend_line()
        for character, escape in _LOG_ESCAPES:
            line = replace(line, lit(character), lit(escape))
        self._log.append(trends.select(line.alias("value")), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Parse the logged lines back into trends."""
        line = col("value")
        for character, escape in reversed(_LOG_ESCAPES):
            line = replace(line, lit(escape), lit(character))
        return self._log.read(spark).select(*parse_trend_line(line))


def _print_rows(df: DataFrame, line: Column, output: TextIO) -> None:
    lines = df.select(left(line, lit(_PRINTED_CHARACTERS))).take(_PRINTED_LINES + 1)
    for (text,) in lines[:_PRINTED_LINES]:
        print(text, file=output, flush=True)
    if len(lines) > _PRINTED_LINES:
        print(f"... and {df.count() - _PRINTED_LINES} more", file=output, flush=True)


def _inherit_query_context(
    spark: SparkSession, action: Callable[[], None]
) -> Callable[[], None]:
    decorator = inheritable_thread_target(spark)
    return decorator(action) if callable(decorator) else action
