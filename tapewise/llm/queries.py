"""Jobs that take ``(spark, data_dir)`` and run a corpus operator over a full table with production settings.

Tokenizer files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tapewise.llm import bpe
from tapewise.llm.embeddings import find_near_duplicate_vectors
from tapewise.llm.language import fit_language_model, identify_languages
from tapewise.llm.main_text import extract_main_text
from tapewise.llm.mixing import round_robin_weights, plan_mix
from tapewise.llm.pii.candidates import PII_KINDS
from tapewise.llm.pii.examples import generate_synthetic_examples
from tapewise.llm.pii.model import fit_span_model
from tapewise.llm.pii.redaction import redact_personal_data
from tapewise.llm.quality_classifier import fit_rule_ensemble, score_quality
from tapewise.llm.quality_rules import REPEATED_PHRASES, TOO_SHORT, apply_quality_rules
from tapewise.llm.sampling import assign_fold
from tapewise.llm.simhash import find_near_duplicates
from tapewise.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tapewise.llm.token_counts import count_tokens, read_tokenizer

ENCODING_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 1_024
MIN_QUALITY_SCORE = 0.3


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    ranks = bpe.read_ranks(tokenizer_path(ENCODING_RANKS_FILE, tokenizer_dir))
    return bpe.encode_and_decode(DOCUMENTS.read_spread(spark, data_dir), ranks).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        bpe.ids_sha256("token_ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its strict-format spans."""
    redacted = redact_personal_data(
        DOCUMENTS.read_spread(spark, data_dir),
        fit_span_model(generate_synthetic_examples(spark)),
    )
    strict_spans = F.filter("spans", lambda span: span["is_strict"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(strict_spans), 256).alias("base_sha256")
    return redacted.select(
        "doc_id",
        *map(count_spans, PII_KINDS),
        digest,
        _format_spans(col("spans")).alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's measures, whether it is too short or repetitive, and whether it passes all rules."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated = apply_quality_rules(
        DOCUMENTS.read_spread(spark, data_dir), report=report
    )
    base_failed = TOO_SHORT.rejects(evaluated) | REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select("doc_id", *report, base_failed.alias("base_failed"), "kept")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a rule ensemble trained on 80% of the labels, holding out the rest for testing."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    held_out = assign_fold("doc_id", 5) == 0
    scored = score_quality(
        docs, fit_rule_ensemble(docs, LABELS.read(spark, data_dir).filter(~held_out))
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    tokenizer = read_tokenizer(tokenizer_path(COUNTING_TOKENIZER_FILE, tokenizer_dir))
    counts = count_tokens(DOCUMENTS.read_spread(spark, data_dir), tokenizer)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and its near-duplicate group, using a maximum Hamming distance of 3."""
    groups = find_near_duplicates(
        DOCUMENTS.read_spread(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix with round-robin source weights of 5, 2 and 1."""
    mix = plan_mix(
        DOCUMENTS.read_spread(spark, data_dir), round_robin_weights(SOURCE_WEIGHTS)
    )
    return mix.report().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extract_main_text(PAGES.read_spread(spark, data_dir))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus, holding out the rest for testing."""
    docs = DOCUMENTS.read_spread(spark, data_dir)
    held_out = assign_fold("doc_id", 4) == 2
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and group within its label, at a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        EMBEDDINGS.read(spark, data_dir), min_cosine=0.98, within="label"
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then by start."""

    def to_sortable_entry(span: Column) -> Column:
        entry = concat_ws(":", span["kind"], span["start"], span["end"]).alias("entry")
        return struct(
            array_position(lit(list(PII_KINDS)), span["kind"]),
            span["start"],
            span["end"],
            entry,
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["entry"], ",")
