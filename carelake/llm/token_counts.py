"""Per-document token counts, computed without materializing each document's token ids.

Each distinct pre-token in the corpus is tokenized once. A document's count is the sum, over its
pre-tokens, of token count (``pieces``) times frequency.

Word frequencies are heavily skewed, so the join is split in two. The most frequent pre-tokens,
up to a fixed size budget, are broadcast and joined map-side. The rest use a shuffle join,
where no remaining key is frequent enough to overload a task.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    length,
    lit,
    log2,
    xxhash64,
)

from carelake.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from carelake.llm.pretokens import broadcast_tokenizer, json_tokenizer, pretokenize
from carelake.llm.rows import Batches, map_batches, split_batches, whole_text
from carelake.session import materialize

# Broadcast budget: slot count and bytes per slot (32 MB total). Long pre-tokens use several slots.
FREQUENT_PRETOKENS, _SLOT_BYTES = 250_000, 128


def _count_pretokens(vocabulary: Broadcast, batches: Batches) -> Batches:
    special_tokens = list(json_tokenizer(vocabulary.value).specials)
    for batch in split_batches(batches):
        distinct, codes, _ = pretokenize(batch["text"], special_tokens)
        yield pa.record_batch({"pretoken": distinct, "frequency": np.bincount(codes)})


def _add_token_counts(vocabulary: Broadcast, batches: Batches) -> Batches:
    count_fn = json_tokenizer(vocabulary.value).count
    for batch in batches:
        token_counts = map(count_fn, batch["pretoken"].to_numpy(zero_copy_only=False))
        yield batch.append_column("pieces", pa.array(token_counts, pa.int64()))


def _build_pretoken_stats(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return each distinct ``pretoken``, its corpus ``frequency`` and token count (``pieces``)."""
    schema = "pretoken binary, frequency long"
    frequencies = (
        map_batches(texts, partial(_count_pretokens, vocabulary), schema)
        .groupBy("pretoken")
        .agg(F.sum("frequency").alias("frequency"))
    )
    return map_batches(
        frequencies, partial(_add_token_counts, vocabulary), f"{schema}, pieces long"
    )


def _select_top_pretokens(pretoken_stats: DataFrame, max_slots: int) -> pa.Table:
    """Select the pre-tokens with the highest frequency per slot that fit in ``max_slots``.

    The cutoff comes from a histogram to avoid a global sort.
    """
    slots = ceil(length("pretoken") / _SLOT_BYTES)
    bucket = floor(log2(col("frequency") / slots) * 8)
    histogram = sorted(
        pretoken_stats.groupBy(bucket).agg(F.sum(slots)).collect(), reverse=True
    )
    cutoff = np.searchsorted(
        np.cumsum([n_slots for _, n_slots in histogram]), max_slots, "right"
    )
    selected = pretoken_stats.filter(
        bucket.isin([value for value, _ in histogram[:cutoff]])
    )
    return selected.select("pretoken", "pieces").toArrow().combine_chunks()


def _count_document_pretokens(
    vocabulary: Broadcast, frequent: Broadcast, batches: Batches
) -> Batches:
    """Per document, emit a token subtotal for frequent pre-tokens and a row per rare pre-token."""
    special_tokens = list(json_tokenizer(vocabulary.value).specials)
    for batch in split_batches(batches):
        distinct, codes, offsets = pretokenize(batch["text"], special_tokens)
        indices = pc.index_in(distinct, frequent.value["pretoken"])
        token_counts = (
            frequent.value["pieces"].take(indices).fill_null(0).to_numpy()[codes]
        )
        keys = batch.select(["doc_id", "digest"])
        yield (
            keys.append_column(
                "n_bytes", pc.binary_length(batch["text"]).cast(pa.int64())
            )
            .append_column("pretoken", pa.nulls(len(batch), pa.binary()))
            .append_column(
                "frequency",
                pa.array(np.diff(lengths_to_offsets(token_counts)[offsets])),
            )
        )
        is_rare = token_counts == 0
        pairs = offsets_to_row_indices(offsets)[is_rare] << 32 | codes[is_rare]
        pairs, frequency = np.unique(pairs, return_counts=True)
        yield (
            keys.take(pairs >> 32)
            .append_column("n_bytes", pa.nulls(len(pairs), pa.int64()))
            .append_column("pretoken", distinct.take(pairs & 0xFFFFFFFF))
            .append_column("frequency", pa.array(frequency))
        )


def count_tokens(
    docs: DataFrame, tokenizer: str, frequent_pretokens: int = FREQUENT_PRETOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per document using a byte-level tokenizer file.

    No special tokens are added; one that appears in the text counts as a single token. Null or
    empty text has zero bytes and tokens. Null ids are treated like any other id. Rows with the same
    id and text are deduplicated and counted in ``n_rows``. Other columns are ignored.
    ``frequent_pretokens`` only sets the broadcast budget and does not affect the counts.
    """
    spark = docs.sparkSession
    vocabulary = broadcast_tokenizer(spark, tokenizer)
    texts = docs.select(col("doc_id").cast("long"), whole_text())
    pretoken_stats = materialize(
        _build_pretoken_stats(texts.select("text"), vocabulary)
    )
    frequent = spark.sparkContext.broadcast(
        _select_top_pretokens(pretoken_stats, frequent_pretokens)
    )

    frequencies = map_batches(
        texts.withColumn("digest", xxhash64("text")),
        partial(_count_document_pretokens, vocabulary, frequent),
        "doc_id long, digest long, n_bytes long, pretoken binary, frequency long",
    )
    # Salt null join keys to avoid skew. The salted keys are invalid UTF-8, so they never match.
    salted_key = concat(lit(b"\xff"), F.hex(F.hash("doc_id", "digest")).cast("binary"))
    token_count = col("frequency") * coalesce("pieces", lit(1))
    return (
        frequencies.withColumn("pretoken", coalesce("pretoken", salted_key))
        .join(pretoken_stats.drop("frequency"), "pretoken", "left")
        .groupBy("doc_id", "digest")
        .agg(
            F.max("n_bytes").alias("n_bytes"),
            F.sum(token_count).alias("all_tokens"),
            count("n_bytes").alias("n_rows"),
        )
        .selectExpr("doc_id", "n_bytes", "all_tokens DIV n_rows AS n_tokens", "n_rows")
    )
