"""Distributed removal of text windows that also occur in an earlier document.

Shuffling every window would transfer many times the corpus size. Instead, a ``Matcher`` maps
windows to *anchors*, short substrings chosen so that a duplicate window and its source share one.
Documents are hash-partitioned into *blocks* and anchors into the same number of *shards*, each a
few megabytes in size:

1. Blocks report their distinct anchors, using four bytes each. Shards respond with those that
   occur more than once.
2. Blocks send the *excerpts* around these anchors. Shards compare their windows exactly and
   respond with those that also occur in an earlier document.
3. Blocks remove these windows from their texts.

Hashes only determine where text is compared, never whether it is equal. Each block deduplicates
its excerpts before sending them, so a passage shared by many documents costs its shard one record
per block. Windows around a hot anchor are partitioned individually, by a hash of their content.

For a large corpus, each task processes a *shuffle group* (the ``depot`` column) of several blocks
or shards sequentially and batches their messages. This keeps shuffled rows large and the working
set small.
"""

import math
from collections.abc import Callable
from functools import partial
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from carelake.llm import arrays
from carelake.llm.parcels import (
    ENVELOPE_SCHEMA,
    batch_messages,
    pack,
    unbatch_messages,
    unpack,
)
from carelake.llm.rows import (
    columns_by_name,
    restore_original_columns,
    nest_original_columns,
    whole_text,
)
from carelake.session import distribute_package

# Target text size per block. A task needs about fifty times this much memory.
BLOCK_BYTES = 4 * 1024 * 1024

# Maximum blocks per shuffle group, and target input text size per shuffled row. Groups only grow
# until they reach this target, which amortizes per-row overhead and lets the excerpts compress.
DEPOT_BLOCKS, _TEXT_PER_CRATE = 8, 32 * 1024

# Approximate occurrence count at which an anchor is treated as a hot key.
HOT_KEY_THRESHOLD = 20_000

# A report packs 26 bits of the anchor hash (the shard id implies more), an indexed flag, and log2
# of the occurrence count. A response replaces the last two with a hot-key flag.
_ANCHOR_REPORT_DTYPE = np.dtype("<u4")
_KEY_BITS = 26
_DETAIL_BITS = 6
_INDEXED = 0b100000
_HOT = 0b1

_EXCERPT_DTYPE = np.dtype(
    [
        ("rank", "<i8"),
        ("first", "<i4"),
        ("size", "<i4"),
        ("count", "<u2"),
        ("lead", "<u2"),
    ]
)

# The ``count`` windows starting at ``first`` are either duplicates or inherit the results of the
# windows starting at ``source``.
_MATCH_RESULT_DTYPE = np.dtype([("first", "<i4"), ("count", "<i4"), ("source", "<i4")])
_REPEATED = -1

_MAX_RANK = 2**63 - 1
_RESULTS_SCHEMA = "n_units long, n_removed long, removed array<struct<start long, end long>>, kept binary"


class Units(NamedTuple):
    """The units that make up windows. Text ``i`` spans units ``offsets[i]`` to ``offsets[i + 1]``.

    ``starts`` and ``ends`` give each unit's byte range. If omitted, each unit is one byte.
    """

    offsets: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def byte_spans(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            (start, end)
            if self.starts is None
            else (self.starts[start], self.ends[end - 1])
        )


class Anchors(NamedTuple):
    """Anchors that each represent ``count`` windows of text ``row``, starting at unit ``first``."""

    hash: np.ndarray
    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    # Offset in units from the first window's start to the anchor, if the matcher aligns on it.
    lead: np.ndarray
    # Anchors with the same hash are only match candidates if at least one of them is indexed.
    is_indexed: np.ndarray

    def select(self, indexer: np.ndarray) -> "Anchors":
        return Anchors(*(field[indexer] for field in self))


class Matcher(Protocol):
    """Strategy for finding equal windows of ``window`` units."""

    window: int

    def units(self, data: np.ndarray, offsets: np.ndarray) -> Units:
        """Split texts into units."""

    def anchors(self, data: np.ndarray, units: Units) -> Anchors:
        """Return anchors such that any two equal windows share an indexed hash."""

    def content(self, window: bytes) -> bytes:
        """Return the canonical form of a window, identical for all equal windows."""

    def window_classes(
        self, excerpts: pa.Array, counts: np.ndarray, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        """Return a small class id for each window of each excerpt; only equal windows share one."""


class _Block:
    """A block's documents, sorted deterministically so that every pass sees the same order."""

    def __init__(self, docs: pa.Table, matcher: Matcher):
        self.docs = docs.sort_by([("rank", "ascending"), ("text", "ascending")])
        self.number = docs["block"][0].as_py()
        self.ranks = self.docs["rank"].to_numpy()
        self.data, self.offsets = arrays.flatten_binary_column(self.docs["text"])
        self.units = matcher.units(self.data, self.offsets)
        self.window = matcher.window

    def excerpts(self, anchors: Anchors) -> pa.Array:
        text_bytes = self.data.tobytes()
        ends = anchors.first + anchors.count + self.window - 1
        spans = self.units.byte_spans(anchors.first, ends)
        texts = (text_bytes[start:end] for start, end in zip(*map(memoryview, spans)))
        return pa.array(texts, pa.binary(), size=len(anchors.first))

    def first_copies(self, anchors: Anchors) -> tuple[Anchors, pa.Array, np.ndarray]:
        """Deduplicate excerpts within the block.

        Returns the anchors and texts of the first occurrences, and match results for the rest.
        """
        anchors = anchors.select(np.argsort(anchors.row, stable=True))
        texts = self.excerpts(anchors)
        codes = arrays.dictionary_encode(texts)[1].astype(np.int64) << 16 | anchors.lead
        _, first_idx, inverse_idx = np.unique(
            codes, return_index=True, return_inverse=True
        )
        original_idx = first_idx[inverse_idx]
        is_later_doc = self.ranks[anchors.row] > self.ranks[anchors.row[original_idx]]
        source = np.where(is_later_doc, _REPEATED, anchors.first[original_idx])
        results = np.rec.fromarrays(
            [anchors.first, anchors.count, source], _MATCH_RESULT_DTYPE
        )
        return (
            anchors.select(first_idx),
            texts.take(first_idx),
            np.delete(results, first_idx),
        )


def _keys(anchors: Anchors, shards: int) -> np.ndarray:
    """Return each anchor's key: its shard id, then ``_KEY_BITS`` identifying it in that shard."""
    return (arrays.mix_hashes(anchors.hash) % np.uint64(shards << _KEY_BITS)).astype(
        np.int64
    )


def _emit_anchor_reports(matcher: Matcher, shards: int, docs: pa.Table) -> pa.Table:
    block = _Block(docs, matcher)
    anchors = matcher.anchors(block.data, block.units)
    flagged_keys = np.sort(_keys(anchors, shards) << 1 | ~anchors.is_indexed)
    run_starts = np.flatnonzero(arrays.is_run_start(flagged_keys >> 1))
    keys = flagged_keys[run_starts] >> 1
    is_indexed = flagged_keys[run_starts] & 1 == 0
    log_count = (
        np.log2(np.diff(run_starts, append=len(flagged_keys))).round().astype(np.int64)
    )
    reports = keys << _DETAIL_BITS | is_indexed * _INDEXED | log_count
    return pack(block.number, keys >> _KEY_BITS, reports.astype(_ANCHOR_REPORT_DTYPE))


def _find_shared_anchors(hot_occurrences: int, parcels: pa.Table) -> pa.Table:
    reports, block_ids = unpack(parcels, _ANCHOR_REPORT_DTYPE)
    keys = reports >> _DETAIL_BITS
    anchor_ids = arrays.dictionary_encode(pa.array(keys))[1]
    occurrences = np.bincount(anchor_ids, 1 << reports % _INDEXED)[anchor_ids]
    is_shared = (occurrences > 1) & (
        np.bincount(anchor_ids, reports & _INDEXED)[anchor_ids] > 0
    )
    responses = (keys << _DETAIL_BITS | (occurrences >= hot_occurrences) * _HOT).astype(
        _ANCHOR_REPORT_DTYPE
    )
    return pack(
        parcels["receiver"][0].as_py(), block_ids[is_shared], responses[is_shared]
    )


def _explode_windows(anchors: Anchors) -> Anchors:
    shift = arrays.concat_ranges(0, anchors.count)
    exploded = anchors.select(np.repeat(np.arange(len(anchors.count)), anchors.count))
    return exploded._replace(
        first=exploded.first + shift,
        count=np.ones_like(shift),
        lead=np.maximum(exploded.lead - shift, 0),
    )


def _emit_excerpts(
    matcher: Matcher, shards: int, docs: pa.Table, parcels: pa.Table
) -> pa.Table:
    block = _Block(docs, matcher)
    responses, shard_ids = unpack(parcels, _ANCHOR_REPORT_DTYPE)
    shared_keys = shard_ids.astype(np.int64) << _KEY_BITS | responses >> _DETAIL_BITS

    def has_key_in(anchors: Anchors, keys: np.ndarray) -> np.ndarray:
        return pc.is_in(_keys(anchors, shards), pa.array(keys)).to_numpy(
            zero_copy_only=False
        )

    def pack_excerpts(
        anchors: Anchors, texts: pa.Array, receivers: np.ndarray
    ) -> pa.Table:
        sizes = pc.binary_length(texts).to_numpy()
        fields = [
            block.ranks[anchors.row],
            anchors.first,
            sizes,
            anchors.count,
            anchors.lead,
        ]
        return pack(
            block.number, receivers, np.rec.fromarrays(fields, _EXCERPT_DTYPE), texts
        )

    anchors = matcher.anchors(block.data, block.units)
    anchors, texts, excerpt_results = block.first_copies(
        anchors.select(has_key_in(anchors, shared_keys))
    )
    is_hot = has_key_in(anchors, shared_keys[responses & _HOT > 0])
    cold_anchors = anchors.select(~is_hot)
    window_anchors, windows, window_results = block.first_copies(
        _explode_windows(anchors.select(is_hot))
    )
    canonical_windows = map(matcher.content, windows.to_numpy(zero_copy_only=False))
    window_hashes = map(xxhash.xxh32_intdigest, canonical_windows)
    local_results = np.concatenate([excerpt_results, window_results])
    return pa.concat_tables(
        [
            pack_excerpts(
                cold_anchors,
                texts.filter(~is_hot),
                _keys(cold_anchors, shards) >> _KEY_BITS,
            ),
            pack_excerpts(
                window_anchors, windows, np.fromiter(window_hashes, np.int64) % shards
            ),
            pack(
                block.number, np.full(len(local_results), block.number), local_results
            ),
        ]
    )


def _match_excerpts(matcher: Matcher, parcels: pa.Table) -> pa.Table:
    shard_id = parcels["receiver"][0].as_py()
    # Results that a block resolved locally are passed through unchanged, back to that block.
    is_passthrough = pc.binary_length(parcels["texts"]).to_numpy() == 0
    passthrough = parcels.filter(is_passthrough)
    parcels = parcels.filter(~is_passthrough)
    records, block_ids = unpack(parcels, _EXCERPT_DTYPE)
    counts = records["count"].astype(np.int64)
    anchor_offsets = records["lead"].astype(np.int64)
    text_bytes = arrays.flatten_binary_column(parcels["texts"])[0]
    texts = arrays.to_binary_column(
        text_bytes, arrays.lengths_to_offsets(records["size"])
    )

    class_ids = matcher.window_classes(texts, counts, anchor_offsets)
    ranks = records["rank"].repeat(counts)
    min_ranks = np.full(class_ids.max(initial=0) + 1, _MAX_RANK)
    np.minimum.at(min_ranks, class_ids, ranks)
    offsets = arrays.lengths_to_offsets(counts)
    starts, ends = arrays.find_true_runs(min_ranks[class_ids] < ranks, offsets)
    excerpt_idx = np.searchsorted(offsets, starts, "right") - 1
    unit_starts = records["first"][excerpt_idx] + starts - offsets[excerpt_idx]
    results = np.rec.fromarrays(
        [unit_starts, ends - starts, np.full_like(unit_starts, _REPEATED)],
        _MATCH_RESULT_DTYPE,
    )
    return pa.concat_tables(
        [pack(shard_id, block_ids[excerpt_idx], results), passthrough]
    )


def _coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    order = np.argsort(starts)
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts[order], np.append(0, ends)[:-1])
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _removed_units(block: _Block, results: np.ndarray) -> np.ndarray:
    n_units = block.units.offsets[-1]
    confirmed, inherited = (
        results[(results["source"] == _REPEATED) == flag] for flag in (True, False)
    )
    is_duplicate = _coverage_mask(
        n_units, confirmed["first"], confirmed["first"] + confirmed["count"]
    )
    target_idx, source_idx = (
        arrays.concat_ranges(inherited[field], inherited["count"])
        for field in ("first", "source")
    )
    # Propagate twice: a deduplicated excerpt may itself contain individually deduplicated windows.
    for _ in range(2):
        is_duplicate[target_idx[is_duplicate[source_idx]]] = True
    starts, ends = arrays.find_true_runs(is_duplicate, block.units.offsets)
    return _coverage_mask(n_units, starts, ends + block.window - 1)


def _remove_duplicate_spans(
    matcher: Matcher, whole_characters: bool, docs: pa.Table, parcels: pa.Table
) -> pa.Table:
    block = _Block(docs, matcher)
    unit_starts, unit_ends = arrays.find_true_runs(
        _removed_units(block, unpack(parcels, _MATCH_RESULT_DTYPE)[0]),
        block.units.offsets,
    )
    span_offsets = np.searchsorted(unit_starts, block.units.offsets)
    starts, ends = block.units.byte_spans(unit_starts, unit_ends)
    doc_starts = block.offsets[:-1].repeat(np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    if whole_characters:
        is_continuation_byte = np.append(block.data >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    is_removed = _coverage_mask(len(block.data), starts, ends)
    starts, ends = arrays.find_true_runs(is_removed, block.offsets)
    removed_before = arrays.lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, block.offsets)
    ]
    return pa.table(
        {
            "row": block.docs["row"],
            "n_units": np.diff(block.units.offsets),
            "n_removed": np.diff(
                arrays.lengths_to_offsets(unit_ends - unit_starts)[span_offsets]
            ),
            "removed": pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), spans
            ),
            "kept": arrays.to_binary_column(
                block.data[~is_removed], block.offsets - removed_before
            ),
        }
    )


def _blocks_per_shuffle_group(n_blocks: int, block_bytes: int, max_blocks: int) -> int:
    """Choose the group size. Groups of ``n`` blocks put ``n * n`` times as many records in a row."""
    return max(
        min(round(math.sqrt(_TEXT_PER_CRATE * n_blocks / block_bytes)), max_blocks), 1
    )


def _apply_per_key(
    func: Callable[..., pa.Table], key: str, rows: pa.Table, *parcels: pa.Table
) -> pa.Table:
    """Group ``rows`` by ``key`` and apply ``func`` to each group and the messages sent to it."""

    def select_inputs(key_value: pa.Scalar) -> list[pa.Table]:
        messages = [
            table.filter(pc.equal(table["receiver"], key_value)) for table in parcels
        ]
        return [rows.filter(pc.equal(rows[key], key_value)), *messages]

    key_values = pc.unique(rows[key])
    if len(key_values) == 1:
        return func(rows, *parcels)
    return pa.concat_tables(func(*select_inputs(key_value)) for key_value in key_values)


def remove_duplicate_windows(
    docs: DataFrame,
    matcher: Matcher,
    unit_count_col: str,
    as_text: bool = True,
    block_bytes: int = BLOCK_BYTES,
    hot_occurrences: int = HOT_KEY_THRESHOLD,
    depot_blocks: int = DEPOT_BLOCKS,
) -> DataFrame:
    """Remove windows from ``docs`` that also occur in a document with a smaller ``doc_id``.

    Adds the unit count as ``unit_count_col``, plus ``n_removed`` and ``removed``, the maximal
    removed runs as byte spans of the input. If ``as_text`` is true, ``text`` is replaced with the
    remaining text, dropping any partially removed character. Otherwise, the exact remaining bytes
    are returned as ``kept_bytes``.

    Windows are matched against the original input. Duplicates within a document are retained. Rows
    with the same id are not deduplicated against each other, and null ids sort last. Null text is
    returned as empty. The last three parameters only tune partitioning and never affect results.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    rank = coalesce(col("doc_id").cast("long"), lit(_MAX_RANK)).alias("rank")
    nested_df = nest_original_columns(docs, rank, whole_text(), without=["text"])
    total_bytes = (
        nested_df.agg(F.sum(octet_length("text") + lit(64).cast("long"))).first()[0]
        or 0
    )
    parallelism = spark.sparkContext.defaultParallelism
    shards = max(math.ceil(total_bytes / block_bytes), parallelism)
    group_size = _blocks_per_shuffle_group(
        shards, block_bytes, min(depot_blocks, shards // parallelism)
    )

    # The texts are shuffled once; Spark reuses the exchange for all three passes.
    grouped_blocks = (
        nested_df.withColumn(
            "block", pmod(xxhash64("rank", "text"), lit(shards)).cast("int")
        )
        .withColumn("depot", expr(f"int(block DIV {group_size})"))
        .groupBy("depot")
    )

    def report_anchors(texts: pa.Table) -> pa.Table:
        return batch_messages(
            _apply_per_key(
                partial(_emit_anchor_reports, matcher, shards), "block", texts
            ),
            group_size,
        )

    def apply_per_shard(envelopes_df: DataFrame, func) -> DataFrame:
        def process_group(envelopes: pa.Table) -> pa.Table:
            return batch_messages(
                _apply_per_key(func, "receiver", unbatch_messages(envelopes)),
                group_size,
            )

        return envelopes_df.groupBy("depot").applyInArrow(
            process_group, ENVELOPE_SCHEMA
        )

    def apply_per_block(
        envelopes_df: DataFrame, func, final_schema: StructType | None = None
    ) -> DataFrame:
        def process_cogroup(texts: pa.Table, envelopes: pa.Table) -> pa.Table:
            results = _apply_per_key(func, "block", texts, unbatch_messages(envelopes))
            return results if final_schema else batch_messages(results, group_size)

        return grouped_blocks.cogroup(envelopes_df.groupBy("depot")).applyInArrow(
            process_cogroup, final_schema or ENVELOPE_SCHEMA
        )

    reports_df = grouped_blocks.applyInArrow(report_anchors, ENVELOPE_SCHEMA)
    shared_anchors_df = apply_per_shard(
        reports_df, partial(_find_shared_anchors, hot_occurrences)
    )
    excerpts_df = apply_per_block(
        shared_anchors_df, partial(_emit_excerpts, matcher, shards)
    )
    matches_df = apply_per_shard(excerpts_df, partial(_match_excerpts, matcher))
    schema = StructType([nested_df.schema["row"], *StructType.fromDDL(_RESULTS_SCHEMA)])
    deduped_df = apply_per_block(
        matches_df, partial(_remove_duplicate_spans, matcher, as_text), schema
    )

    content_cols = (
        {"text": col("kept").cast("string")} if as_text else {"kept_bytes": col("kept")}
    )
    return restore_original_columns(
        deduped_df,
        {
            **content_cols,
            unit_count_col: col("n_units"),
            **columns_by_name("n_removed", "removed"),
        },
    )
