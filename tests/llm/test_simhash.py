import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from tapewise.llm import queries
from tapewise.llm.simhash import drop_near_duplicates, fingerprint, find_near_duplicates
from tests.helpers import assert_rows, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_components,
    make_document,
    make_dataframe,
    make_documents,
    generate_text,
    with_conflicting_columns,
    words,
)


def simhash(text):
    tokens = words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def cluster_by_brute_force(docs, max_distance=3):
    ids = [doc[0] for doc in docs]
    fingerprints = np.array([simhash(doc[1]) for doc in docs], np.uint64)
    return (
        ids,
        fingerprints,
        brute_force_components(
            ids, np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ),
    )


def make_near_duplicate_chain(seed, steps):
    """Yield texts that each differ from the previous one by one word, forming long chains of near-duplicates."""
    rng = random.Random(seed)
    tokens = words(generate_text(seed, 400))
    for step in range(steps):
        tokens[rng.randrange(len(tokens))] = f"edit{step}"
        yield " ".join(tokens)


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize(
    ("max_distance", "segments", "block_rows"), [(3, 2, 7), (5, 2, 1000), (3, 5, 20)]
)
def test_near_duplicate_groups_match_brute_force(
    spark, max_distance, segments, block_rows
):
    similar_texts = [f"{generate_text(9, 300)} tail{i}" for i in range(150)]
    docs = make_documents(
        [
            *EDGE_CASE_TEXTS,
            *make_near_duplicate_chain(1, 120),
            *similar_texts,
            *[generate_text(3)] * 100,
            generate_text(3).upper(),
            generate_text(4, 80_000),
        ]
    )
    docs += [
        docs[20],
        make_document(None, generate_text(3)),
        make_document(None, generate_text(5)),
        make_document(0, generate_text(6)),
    ]
    ids, fingerprints, groups = cluster_by_brute_force(docs, max_distance)
    result_df = find_near_duplicates(
        with_conflicting_columns(make_dataframe(spark, docs)),
        3,
        max_distance,
        segments,
        block_rows,
    )
    assert_rows(result_df, zip(ids, fingerprints.view(np.int64).tolist(), groups))


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs_df = make_dataframe(spark, make_documents(["One\ttwo  Three"]))
    assert docs_df.select(
        fingerprint("text") == xxhash64(lit("one two three"))
    ).first()[0]


def test_deduplication_keeps_one_full_row_per_group(spark):
    expected = [
        make_document(*row)
        for row in [
            (1, generate_text(1)),
            (2, generate_text(2)),
            (2, generate_text(3)),
            (None, generate_text(4)),
            (5, None),
        ]
    ]
    near_duplicates = [
        (9, generate_text(1).upper()),
        (None, generate_text(2)),
        (6, " "),
        (5, generate_text(1)),
    ]
    duplicates = [
        expected[0],
        expected[3],
        *(make_document(*row) for row in near_duplicates),
    ]
    docs_df = with_conflicting_columns(make_dataframe(spark, expected + duplicates))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select(docs_df.columns[:5]), expected)


def test_simhash_groups_match_brute_force_on_recorded_corpus(spark, recorded):
    ids, fingerprints, groups = cluster_by_brute_force(
        [(doc["doc_id"], doc["text"]) for doc in read_table(recorded, "documents")]
    )
    assert len(set(groups)) < len(ids)
    assert_rows(
        queries.simhash_groups(spark, recorded),
        zip(ids, (f"{bits:016x}" for bits in fingerprints), groups),
    )
