"""Near-duplicate document detection with SimHash fingerprints and multi-index hashing.

If two fingerprints differ in at most d bits, one of their m segments differs in at most d // m (Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Each segment therefore has an index of its
values, each value probes that index within a small Hamming ball, and the fingerprints of matching values are compared
in full. Two 32-bit segments keep random collisions rare across billions of documents; four 16-bit segments would not.

Texts are read once and never shuffled. Fingerprints are deduplicated up front, and segment values are deduplicated
before the lookup, so that join has no hot keys. Values shared by many fingerprints are compared tile by tile.
"""

from collections.abc import Callable, Iterator
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from tapewise.llm.batches import batch_by_bytes
from tapewise.llm.expressions import sanitize_text
from tapewise.llm.links import BLOCK_ROWS, compare_in_cells, find_duplicate_groups
from tapewise.plans.groups import Columns
from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join

NUM_SEGMENTS = 2
_HASH_SEED = 42
_BATCH_BYTES = 2**20
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a signed long. Each bit is set if it is set in over half of the shingle hashes.

    Shingles are n-grams of ``shingle_words`` words, ASCII-lowercased, joined with spaces and hashed with XXH64.
    Every occurrence counts. A shorter text forms a single shingle, and a null or blank text has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in batch_by_bytes(batch, _BATCH_BYTES):
                yield pa.array(
                    [
                        _compute_simhash(data, shingle_words)
                        for data in texts.to_pylist()
                    ],
                    pa.int64(),
                )

    return fingerprints(sanitize_text(text).cast("binary"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    num_segments: int = NUM_SEGMENTS,
    block_rows: int = BLOCK_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints within a Hamming distance of ``max_distance`` are linked, with no false negatives. Null and empty
    texts have fingerprint 0 and are linked normally. Duplicate rows are preserved. Rows with a null id are linked too,
    but ``component_id`` is null only if the component has no non-null id. Other columns are ignored.
    """
    groups = _assign_components(
        docs.select(id_col, fingerprint(text_col, shingle_words)),
        max_distance,
        num_segments,
        block_rows,
    )
    return groups.drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping only the row with the smallest id in each ``find_near_duplicates`` group.

    Rows that share an id, including null, are distinguished by fingerprint, and exact duplicates collapse to one row.
    All columns are preserved. Texts are shuffled only if there are too many ids to drop to broadcast them.
    """
    groups = _assign_components(
        docs.select(id_col, fingerprint(text_col, shingle_words)),
        max_distance,
        NUM_SEGMENTS,
        BLOCK_ROWS,
    )
    # Wrap the id in a struct for a null-safe join key: structs compare equal even if their fields are null.
    groups = materialize(groups.withColumn("key", struct("doc_id")))
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    id_flags = groups.groupBy("key").agg(
        (F.count("*") > 1).alias("is_shared"), bool_and(is_canonical).alias("is_first")
    )
    flagged_ids = materialize(id_flags.filter(col("is_shared") | ~col("is_first")))
    keyed_docs = docs.select(
        struct(col(id_col).alias("doc_id")).alias("key"), struct("*").alias("row")
    )
    deduplicated = lookup_join(keyed_docs, flagged_ids, ["key"], "left_anti").select(
        "row"
    )

    shared_ids = flagged_ids.filter("is_shared")
    if not shared_ids.isEmpty():
        canonical_rows = lookup_join(
            groups.filter(is_canonical), shared_ids, ["key"], "left_semi"
        )
        canonical_keys = (
            canonical_rows.groupBy("root")
            .agg(F.min(struct("key", "fingerprint")).alias("first"))
            .select("first.*")
        )
        candidates = lookup_join(keyed_docs, shared_ids, ["key"], "left_semi")
        candidates = candidates.withColumn(
            "fingerprint", fingerprint(col("row")[text_col], shingle_words)
        )
        distinct = candidates.dropDuplicates(["key", "fingerprint"])
        deduplicated = deduplicated.union(
            distinct.join(canonical_keys, ["key", "fingerprint"], "left_semi").select(
                "row"
            )
        )
    return deduplicated.select("row.*")


def _assign_components(
    fingerprinted: DataFrame, max_distance: int, num_segments: int, block_rows: int
) -> DataFrame:
    """Add ``component_id`` and ``root``, the component's smallest fingerprint, to (id, fingerprint) rows."""
    if not 2 <= num_segments <= 64:
        raise ValueError("a fingerprint has from 2 to 64 segments")
    fingerprints = materialize(fingerprinted.toDF("doc_id", "node"))
    nodes = materialize(
        fingerprints.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    entries = nodes.select(
        "node", "copies", explode(_segment_keys(col("node"), num_segments)).alias("key")
    )
    routes = _route_keys_to_cells(
        entries,
        _hamming_ball_masks(-(-64 // num_segments), max_distance // num_segments),
    )
    members = (
        lookup_join(entries, routes, ["key"])
        .withColumn("is_home", col("key") == col("cell"))
        .drop("key")
    )

    def make_comparator(
        tile: Columns,
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        bits = tile["node"].view(np.uint64)
        return (
            lambda left, right: np.bitwise_count(bits[left, None] ^ bits[right])
            <= max_distance
        )

    groups = find_duplicate_groups(
        nodes,
        compare_in_cells(materialize(members), ["cell"], make_comparator, block_rows),
    )
    with_components = lookup_join(
        fingerprints,
        materialize(groups.select("node", "root", "component_id")),
        ["node"],
        "left",
    )
    return with_components.select(
        "doc_id",
        col("node").alias("fingerprint"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("root", "node").alias("root"),
    )


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _segment_keys(bits: Column, num_segments: int) -> Column:
    """Return one index key per segment, with the segment number in the upper 32 bits and its value in the lower 32."""
    bounds = pairwise(64 * i // num_segments for i in range(num_segments + 1))
    values = (
        shiftrightunsigned(bits, low).bitwiseAND((1 << high - low) - 1)
        for low, high in bounds
    )
    return array(*(value.bitwiseOR(i << 32) for i, value in enumerate(values)))


def _hamming_ball_masks(width: int, radius: int) -> list[int]:
    """Return all XOR masks that flip between 1 and ``radius`` bits of a segment."""
    bit_combinations = (
        positions
        for count in range(1, radius + 1)
        for positions in combinations(range(width), count)
    )
    return [sum(1 << bit for bit in positions) for positions in bit_combinations]


def _route_keys_to_cells(entries: DataFrame, masks: list[int]) -> DataFrame:
    """Map each ``key`` with candidate matches to its comparison cells. A pair of keys uses the smaller key's cell."""
    key_counts = materialize(entries.groupBy("key").count())
    probes = key_counts.select(
        "key", explode(lit(masks).cast("array<long>")).alias("mask")
    )
    probes = probes.select(
        "key", col("key").bitwiseXOR(col("mask")).alias("cell")
    ).filter("cell < key")
    matches = probes.join(
        key_counts.select(col("key").alias("cell")), "cell", "left_semi"
    )
    near_match_routes = matches.select(
        explode(array("key", "cell")).alias("key"), "cell"
    )
    exact_match_routes = key_counts.filter(col("count") > 1).select(
        "key", col("key").alias("cell")
    )
    return materialize(near_match_routes.union(exact_match_routes).distinct())
