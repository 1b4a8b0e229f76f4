"""Convert raw documents to token ids for training: filter, deduplicate, redact, mix and encode.

Each stage is a function of ``(spark, docs, data_dir)``. Its output is written to Parquet and read back as the next
stage's ``docs``, so losing an executor recomputes at most part of one stage. Every stage reads only the columns of the
``documents`` schema, accepts nulls in all of them, never truncates text, and returns empty output for empty input.
All stages except the last return that same schema.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tapewise.llm import bpe
from tapewise.llm.expressions import sanitize_text
from tapewise.llm.mixing import round_robin_weights, plan_mix
from tapewise.llm.pii.examples import generate_synthetic_examples
from tapewise.llm.pii.model import fit_span_model
from tapewise.llm.pii.redaction import redact_personal_data
from tapewise.llm.quality_rules import apply_quality_rules
from tapewise.llm.queries import ENCODING_RANKS_FILE, SOURCE_WEIGHTS, tokenizer_path
from tapewise.llm.simhash import drop_near_duplicates
from tapewise.llm.tables import DOCUMENTS
from tapewise.plans.lineage import IterationTable


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty ones. Duplicate rows get the same result."""
    return apply_quality_rules(docs).filter("kept").select(*DOCUMENTS.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest id per group. Null and empty texts form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENTS.columns), shingle_words=3, max_distance=3
    )


def redact_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for redacted rows. Other rows pass through unchanged."""
    redacted_df = redact_personal_data(
        docs, fit_span_model(generate_synthetic_examples(spark))
    )
    n_chars = when(size("spans") > 0, length("redacted")).otherwise(col("n_chars"))
    return redacted_df.withColumns(
        {"text": col("redacted"), "n_chars": n_chars}
    ).select(*DOCUMENTS.columns)


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Interleave the sources by weight. Each row appears zero to three times; rows with no words are dropped."""
    return plan_mix(
        docs.select(*DOCUMENTS.columns), round_robin_weights(SOURCE_WEIGHTS)
    ).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether its text round-trips. Null text has no tokens."""
    ranks = bpe.read_ranks(tokenizer_path(ENCODING_RANKS_FILE))
    return bpe.encode_and_decode(docs, ranks).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == sanitize_text("text").cast("binary")).alias("round_trips"),
    )


PIPELINE_STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact_documents),
    ("source_mixing", mix_documents),
    ("byte_level_bpe", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to a folder's ``documents``. The latest result is kept under ``spark.checkpoint.dir``."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    checkpoint_table = IterationTable(spark)
    for _, stage in PIPELINE_STAGES:
        docs = checkpoint_table.replace(stage(spark, docs, data_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Turn the documents of a data folder into token ids for training."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the token ids"
    )
    arguments = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus-pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, arguments.data).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
