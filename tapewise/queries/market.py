"""Cross-symbol analysis: breadth, beta, correlations and factor loadings."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.models import factor
from tapewise.operators import correlations, market
from tapewise.operators.ticks import filter_tradable
from tapewise.sources.tables import FEED_TICKS, INSTRUMENTS


def sector_anomaly_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous, rising and falling symbols per sector and minute to separate broad and isolated moves."""
    return market.compute_sector_breadth(*_read_ticks_and_instruments(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed symbol's market beta from five-minute returns."""
    return market.compute_betas(*_read_ticks_and_instruments(spark, data_dir))


def sector_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of five-minute returns for sector peers that trade in the same windows."""
    return correlations.sector_correlations(
        *_read_ticks_and_instruments(spark, data_dir)
    )


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of correlated symbols so that their alerts can be grouped."""
    return correlations.comoving_groups(*_read_ticks_and_instruments(spark, data_dir))


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listed symbol's loading on the dominant market factor."""
    return factor.compute_factor_loadings(*_read_ticks_and_instruments(spark, data_dir))


def _read_ticks_and_instruments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return filter_tradable(FEED_TICKS.read(spark, data_dir)), INSTRUMENTS.read(
        spark, data_dir
    )
