"""Near-duplicate detection using 64-bit SimHash fingerprints."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from xxhash import xxh64_digest

from carelake.llm.links import connected_components
from carelake.llm.pigeonhole import find_hamming_links
from carelake.llm.rows import (
    convert_column,
    restore_original_columns,
    nest_original_columns,
    whole_text,
)
from carelake.operators.skew import SkewAwareLookup
from carelake.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_MAX_SHINGLES_PER_BATCH = 65_535


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    n_shingles = max(len(words) - shingle_words + 1, 1) if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _MAX_SHINGLES_PER_BATCH):
        offsets = range(start, start + min(shingle_words, len(words)))
        windows = zip(
            *[words[offset : offset + _MAX_SHINGLES_PER_BATCH] for offset in offsets]
        )
        hashes = b"".join(
            [xxh64_digest(shingle, _SEED) for shingle in map(b" ".join, windows)]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    packed = b"".join([_compute_fingerprint(text, shingle_words) for text in texts])
    return pa.array(np.frombuffer(packed, ">i8").astype(np.int64))


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` with ``fingerprint``: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle
    contributes its XXH64 hash. Text shorter than ``shingle_words`` forms a single shingle, and text
    with no words has a fingerprint of zero.
    """
    return convert_column(
        docs,
        "text",
        whole_text(),
        "fingerprint",
        "long",
        lambda: partial(_compute_fingerprints, shingle_words),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    **search_options,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest reachable id) per row.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``. The search has no false negatives. Null text and text with no words have a
    fingerprint of zero and are linked as usual. Duplicate rows are preserved. Rows with a null id
    create no links and get a null component. Other columns are ignored. ``search_options`` are
    passed to ``find_hamming_links``.
    """
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    fingerprints_df = materialize(with_fingerprints(texts_df, shingle_words))
    # Search each distinct fingerprint once, represented by its smallest document id.
    nodes_df = materialize(
        fingerprints_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), count("*").alias("copies"))
    )
    edges_df = materialize(
        find_hamming_links(nodes_df.drop("copies"), max_distance, **search_options)
    )
    components_df = (
        nodes_df.join(connected_components(edges_df), "id", "left")
        .filter("copies > 1 OR component_id IS NOT NULL")
        .select("fingerprint", coalesce("component_id", "id").alias("component_id"))
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("component_id", "doc_id"))
    return (
        SkewAwareLookup(components_df, ["fingerprint"])
        .join(fingerprints_df, "left")
        .select("doc_id", "fingerprint", component_id.alias("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group.

    At most one row is kept per id. All rows with a null id are kept.
    """
    duplicates_lookup = SkewAwareLookup(
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .dropna()
        .groupBy("doc_id")
        .agg(
            (F.min("component_id") < col("doc_id")).alias("is_copy"),
            count("*").alias("rows"),
        )
        .filter("is_copy OR rows > 1"),
        ["doc_id"],
    )
    nested_df = nest_original_columns(docs, col("doc_id").cast("long"))
    deduped_df = duplicates_lookup.join(nested_df, "left_anti")
    duplicate_ids_df = duplicates_lookup.stored.filter("NOT is_copy")
    if not duplicate_ids_df.isEmpty():
        representatives_df = (
            SkewAwareLookup(duplicate_ids_df, ["doc_id"])
            .matching(nested_df)
            .dropDuplicates(["doc_id"])
        )
        deduped_df = deduped_df.unionByName(representatives_df)
    return restore_original_columns(deduped_df)
