"""Pack tokenized documents into as few training sequences as possible, using minimum bin slack.

Chunks of equal length are interchangeable, so packing is planned on a histogram of chunk lengths,
whose size is bounded by the sequence capacity. The plan assigns a slot to the n-th chunk of each
length. Spark ranks the chunks and joins them to the plan. The corpus is therefore packed globally,
with no slack at partition boundaries.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from carelake.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    lengths_to_offsets,
    concat_ranges,
)
from carelake.llm.pretokens import (
    ID_TYPE,
    TextEncoder,
    broadcast_tokenizer,
    json_tokenizer,
)
from carelake.llm.rows import (
    Batches,
    map_batches,
    restore_original_columns,
    nest_original_columns,
    split_batches,
    whole_text,
)
from carelake.operators.ordered import with_row_number
from carelake.session import materialize
from carelake.sources.tables import create_literal_df

MAX_SEQUENCE_LENGTH = 1024

# Each heuristic sets how many long chunks seed a sequence, and whether to conserve short chunks
# when filling the remaining capacity.
_PACKING_HEURISTICS = ((1, True), (1, False), (2, True))

_SLOTS_SCHEMA = (
    "length long, first_rank long, pieces long, copies long, sequence long, offset long"
)


def chunk_documents(
    docs: DataFrame, tokenizer: str, eos_id: int, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only a document's first chunk can be partial. Null or
    empty text yields one chunk containing ``eos_id``. Rows are chunked independently, even if their
    id is null or duplicated. Other columns are ignored.
    """
    vocabulary = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        model = json_tokenizer(vocabulary.value)
        encode = TextEncoder(model.encode, list(model.specials))
        for batch in split_batches(batches):
            data, offsets = flatten_binary_column(encode(batch["text"]))
            offsets = offsets // ID_TYPE.itemsize
            ids = np.insert(data.view(ID_TYPE), offsets[1:], eos_id)
            sizes = np.diff(offsets) + 1
            counts = (sizes - 1) // capacity + 1
            row_idx = np.repeat(np.arange(len(batch)), counts)
            chunk_idx = concat_ranges(0, counts)
            end = sizes[row_idx] - (counts[row_idx] - 1 - chunk_idx) * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_column(ids, lengths_to_offsets(length)),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), whole_text())
    return map_batches(
        texts,
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def solve_subset_sum(
    counts: Mapping[int, int], capacity: int, conserve_short: bool = True
) -> Counter:
    """Return the multiset of lengths from ``counts`` with the largest sum within ``capacity``.

    Bit ``s`` of ``sums`` is set if a subset of the lengths seen so far sums to ``s``. With
    ``conserve_short``, ties are broken by maximizing the shortest chunk, which saves short chunks
    for gaps that nothing else can fill. Otherwise the subset with the longest chunk is selected.
    """
    sums = 1
    steps = []
    capacity_mask = (2 << capacity) - 1
    for length in sorted(
        (length for length in counts if length <= capacity), reverse=conserve_short
    ):
        for _ in range(min(counts[length], capacity // length)):
            steps.append((length, sums))
            sums |= sums << length & capacity_mask
        if conserve_short and sums >> capacity:
            break
    selected = Counter()
    target = sums.bit_length() - 1
    for length, prev_sums in reversed(steps):
        is_required = not prev_sums >> target & 1
        is_feasible = prev_sums << length >> target & 1
        if is_required if conserve_short else is_feasible:
            selected[length] += 1
            target -= length
    return selected


def _select_longest_fitting(counts: Counter, capacity: int, max_chunks: int) -> Counter:
    """Greedily select up to ``max_chunks`` chunks, each the longest that still fits."""
    selected = Counter()
    for _ in range(max_chunks):
        if candidates := [length for length in counts - selected if length <= capacity]:
            selected[max(candidates)] += 1
            capacity -= max(candidates)
    return selected


def _iter_packing_patterns(
    counts: Counter, capacity: int, num_seeds: int, conserve_short: bool
) -> Iterator[tuple[Counter, int]]:
    while counts:
        seed = _select_longest_fitting(counts, capacity, num_seeds)
        pattern = seed + solve_subset_sum(
            counts - seed, capacity - sum(seed.elements()), conserve_short
        )
        repeats = min(counts[length] // copies for length, copies in pattern.items())
        counts -= {length: copies * repeats for length, copies in pattern.items()}
        yield pattern, repeats


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return (packing pattern, sequence count) pairs that cover all chunks in ``counts``.

    Each pattern holds the longest remaining chunk plus the subset that best fills the rest. It is
    repeated while enough chunks remain, which reduces the count of some length to below both
    ``capacity`` and half its previous value. The plan's size thus depends only on the capacity.

    Early exact fits can exhaust the short chunks and leave medium ones that pack poorly, which a
    second seed prevents. No heuristic is always best, so the plan with fewest sequences is used.
    """
    plans = [
        list(_iter_packing_patterns(Counter(counts), capacity, *heuristic))
        for heuristic in _PACKING_HEURISTICS
    ]
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _iter_slots(counts: Mapping[int, int], capacity: int) -> Iterator[dict]:
    """Yield the chunk rank range and starting position for each pattern and length."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(counts, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            yield {
                "length": length,
                "first_rank": assigned_counts[length] + 1,
                "pieces": copies * repeats,
                "copies": copies,
                "sequence": sequence_id,
                "offset": offset,
            }
            assigned_counts[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` in it, leaving no gaps.

    Chunks of equal ``length`` are assigned in order of ``doc_id`` and ``piece``. Duplicate rows get
    separate slots. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    order_by = ["doc_id", "piece"]
    materialized = materialize(
        nest_original_columns(
            chunks, *order_by, "length", monotonically_increasing_id().alias("row_id")
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    slots = create_literal_df(
        chunks.sparkSession, _iter_slots(counts, capacity), _SLOTS_SCHEMA
    )
    assignments = (
        with_row_number(materialized.drop("row"), ["length"], order_by, "rank")
        .join(broadcast(slots), "length")
        .withColumn("turn", col("rank") - col("first_rank"))
        .filter("turn >= 0 AND turn < pieces")
        .selectExpr(
            "row_id",
            "sequence + turn DIV copies AS sequence_id",
            "offset + turn % copies * length AS offset",
        )
    )
    packed = materialized.select("row", "row_id").join(assignments, "row_id")
    return restore_original_columns(
        packed, {"sequence_id": col("sequence_id"), "offset": col("offset")}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``lengths``."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
