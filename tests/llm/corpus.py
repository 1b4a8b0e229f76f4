"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.helpers import records

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t\r\x0b\x0c  ",
    "a",
    "Two words",
    "It's we'll they'RE 'tis ''s !'s x'",
    "  lead and trail  \n\n",
    "no\u00a0break\u2003em\x1cunit\x85next\u2028line",
    "ÉCOLE école İ ß ǅ e\u0301 \ufeff",
    "日本語のテキスト、そして中文。😀 👩\u200d👩\u200d👧 𝒳",
    "<|endoftext|> a<|endoftext|>, <s> </s> ▁x ▁ y",
    "1234567 ½ Ⅷ 3.14 #*$%&|<>",
    "nul \x00 inside",
    "same\nsame\n \n \nsame \r\nsame",
    "x x x x",
]

# Column names that the operators use internally or in their output.
_CONFLICTING_COLUMNS = """block candidate cell component_id copies count decoded digest fingerprint group id key kept label
    lang_pred lot n_bytes n_tokens n_words node position queue range redacted rejected_by root row score size spans
    target token_ends token_ids vector words""".split()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words=120):
    """Generate clean text that shares no phrases with text from other seeds."""
    rng = random.Random(seed)
    syllables = "an be co di el fa go hu in jo ka li mo nu or pa ri so tu ve".split()
    random_words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in random_words
    ).strip()


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_documents(texts):
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row, strict=True)) for row in rows],
        SCHEMAS[name],
    )


def make_dataframe(spark, rows, name="documents"):
    return spark.createDataFrame(make_arrow_table(name, rows))


def with_conflicting_columns(df):
    """Add columns whose names need escaping or collide with the operators' own columns."""
    names = [
        name
        for name in [*_CONFLICTING_COLUMNS, "dotted.name", "back`tick"]
        if name not in df.columns
    ]
    return df.select("*", *(lit("extra").alias(name) for name in names))


def write_corpus(data_dir, **tables):
    """Write all corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def sorted_records(df, key="doc_id"):
    return sorted(records(df), key=lambda row: (row[key] is None, row[key]))


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def brute_force_components(ids, adjacency):
    """Return the minimum non-null ID in each row's connected component, given an adjacency matrix."""
    component_ids = {}
    for start in range(len(ids)):
        if start not in component_ids:
            members, stack = {start}, [start]
            while stack:
                unvisited = set(adjacency[stack.pop()].nonzero()[0].tolist()) - members
                members |= unvisited
                stack += unvisited
            component_ids |= dict.fromkeys(
                members,
                min((ids[i] for i in members if ids[i] is not None), default=None),
            )
    return [component_ids[i] for i in range(len(ids))]
