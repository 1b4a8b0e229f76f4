"""Recover quarantined messages. A trend needs only a symbol and a price, and many rejects have both."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, isnotnull, isnull, lit, when

from tapewise import schemas
from tapewise.functions.clock import MINUTE, window_end_ms
from tapewise.functions.prices import ANOMALY_THRESHOLD
from tapewise.operators.history import with_arrival_date
from tapewise.operators.parsing import (
    filter_accepted,
    parse_tick_messages,
    rejected,
    extract_prices_from_rejects,
)
from tapewise.operators.trends import (
    WINDOW_KEY,
    ticks_to_totals,
    merge_total_aggs,
    with_trend,
)
from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join
from tapewise.sources.merging_table import MergingTable
from tapewise.sources.versioned_table import VersionedTable

_QUARANTINE_SCHEMA = f"{schemas.TIMED_REJECT}, recovered_by bigint, arrival_date date"


class TrendStore:
    """Stores arrival-time trends and quarantined messages under one directory.

    Replays are idempotent. Recovered messages are marked with the replay's batch ID only after the trend upsert
    commits. If a replay fails in between, the next one reuses the batch ID, so the upsert is not applied twice.
    """

    def __init__(
        self, path: str, size: timedelta = MINUTE, threshold: float = ANOMALY_THRESHOLD
    ) -> None:
        def merge_totals(partial_totals: DataFrame) -> DataFrame:
            return with_trend(
                partial_totals.groupBy(WINDOW_KEY).agg(*merge_total_aggs()), threshold
            )

        self.trends = MergingTable(
            f"{path}/trends", schemas.WINDOW_TOTALS, merge_totals
        )
        self._quarantine = VersionedTable(
            f"{path}/quarantine", _QUARANTINE_SCHEMA, "arrival_date"
        )
        self._size = size

    def load(self, messages: DataFrame) -> None:
        """Initialize a new store from raw messages, aggregating valid ticks and quarantining rejects."""
        parsed = parse_tick_messages(
            messages, "partition_id", "msg_offset", "arrived_at"
        )
        parsed = materialize(
            parsed.select("symbol", "price", *schemas.names(schemas.TIMED_REJECT))
        )
        self.trends.upsert(self._totals(filter_accepted(parsed)), batch_id=0)
        rejects = with_arrival_date(rejected(parsed))
        self._quarantine.replace(
            rejects.withColumn("recovered_by", lit(None).cast("bigint"))
        )

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Return the messages still in quarantine, with their reject reasons."""
        return (
            self._quarantine.read(spark)
            .filter(isnull("recovered_by"))
            .select(schemas.names(schemas.TIMED_REJECT))
        )

    def replay(self, spark: SparkSession) -> DataFrame:
        """Merge quarantined messages that have a symbol and a price into their trends, and mark them as recovered.

        Returns:
            Each updated trend with its recovered tick count and its previous average and anomaly flag, if any.
        """
        quarantine = self._quarantine.read(spark)
        batch_id = (quarantine.agg(F.max("recovered_by")).first()[0] or 0) + 1
        reparsed = materialize(
            extract_prices_from_rejects(quarantine, *quarantine.columns)
        )
        is_recoverable = (
            isnull("recovered_by") & isnotnull("symbol") & isnotnull("price")
        )
        updates = self._totals(reparsed.filter(is_recoverable))

        recovered_counts = materialize(
            updates.groupBy(WINDOW_KEY).agg(count("*").alias("recovered_count"))
        )
        renames = {
            "average_price": "previous_average",
            "is_volatility_anomaly": "previous_anomaly",
        }
        previous = lookup_join(
            self.trends.read(spark), recovered_counts, WINDOW_KEY, "left_semi"
        ).select(*WINDOW_KEY, *renames)
        previous = materialize(previous.withColumnsRenamed(renames))
        if not recovered_counts.isEmpty():
            self.trends.upsert(updates, batch_id)
            self._quarantine.replace(
                reparsed.withColumn(
                    "recovered_by",
                    coalesce("recovered_by", when(is_recoverable, batch_id)),
                )
            )
        restated = lookup_join(
            self.trends.read(spark), recovered_counts, WINDOW_KEY, "left_semi"
        ).join(recovered_counts, WINDOW_KEY)
        restated = restated.join(previous, WINDOW_KEY, "left")
        return restated.select(
            *WINDOW_KEY, "recovered_count", "tick_count", *renames, *renames.values()
        )

    def _totals(self, ticks: DataFrame) -> DataFrame:
        return ticks_to_totals(
            ticks.withColumn("window_end_ms", window_end_ms("arrived_at", self._size))
        )
