"""Definitions of the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.sources.tables import Table


class CorpusTable(Table):
    """An externally written table. Numeric type widths are inferred from its files, which may have extra columns."""

    @property
    def columns(self) -> list[str]:
        """The names of the required columns."""
        return [field.split()[0] for field in self.schema.split(",")]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table from Parquet, selecting only the required columns."""
        return spark.read.parquet(self.path(data_dir)).select(*self.columns)


DOCUMENTS = CorpusTable(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    spread_by="doc_id",
)
LABELS = CorpusTable("labels", "doc_id bigint, quality int")
PAGES = CorpusTable(
    "pages", "page_id bigint, url string, html string", spread_by="page_id"
)
EMBEDDINGS = CorpusTable(
    "embeddings", "vec_id bigint, embedding array<float>, label int"
)
