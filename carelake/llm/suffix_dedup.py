"""Exact substring deduplication across documents using suffix arrays.

Suffixes are sharded by the minimizer of their first ``min_bytes`` bytes, so suffixes sharing that
prefix always land in the same shard. A suffix with a unique minimizer cannot have a match and is
not shuffled. Each shard sorts its suffixes by bucket-pointer refinement (Schürmann and Stoye,
2007). At depth ``min_bytes``, each bucket contains all occurrences of one substring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm import arrays
from carelake.llm.repeats import Anchors, Units, remove_duplicate_windows

MIN_BYTES = 50

# Suffixes are initially bucketed by q-grams the size of a machine word.
_QGRAM_SIZE = 8

# Number of windows per chunk when computing minimizers, sized to fit in the CPU cache.
_STRIDE = 32_768


def compute_bucket_pointers(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the 1-based start of each suffix's bucket in a suffix array sorted to ``depth``.

    Suffixes are first bucketed by q-gram. Each bucket is then refined by sorting its members on
    the pointers of the suffixes ``offset`` bytes later. Pointers are updated in place, so each
    pass builds on the previous ones and doubles the sorted depth. Singleton buckets are skipped.
    """
    q, size = min(_QGRAM_SIZE, depth), len(text)
    pointers = np.zeros(size + depth, np.int32)

    def refine_buckets(members: np.ndarray, ranks: np.ndarray, keys: np.ndarray):
        order = np.argsort(keys)
        members = members[order]
        is_bucket_start = arrays.is_run_start(keys[order])
        pointers[members] = np.maximum.accumulate(ranks * is_bucket_start)
        unresolved = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start, True)[1:])
        )
        return members[unresolved], ranks[unresolved]

    words = np.ndarray(size, ">u8", np.pad(text, (0, _QGRAM_SIZE)), strides=1)
    suffixes = np.arange(size, dtype=np.int32)
    members, ranks = refine_buckets(
        suffixes, suffixes + 1, words >> 8 * (_QGRAM_SIZE - q)
    )
    for offset in arrays.doubling_steps(depth, q):
        keys = pointers[members].astype(np.int64) << 32 | pointers[members + offset]
        members, ranks = refine_buckets(members, ranks, keys)
    return pointers[:size]


@dataclass(frozen=True)
class SuffixMatcher:
    """Finds duplicate substrings of ``window`` bytes."""

    window: int

    def units(self, data: np.ndarray, offsets: np.ndarray) -> Units:
        return Units(offsets)

    def _minimizers(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of each run of windows sharing a minimizer.

        A window's minimizer is the smallest hash among its n-grams of half the window length.
        """
        ngram_size = (self.window + 1) // 2
        positions = [np.zeros(0, np.int64)]
        minimizers = [np.zeros(0, np.uint64)]
        for start in range(0, len(data) - self.window + 1, _STRIDE):
            min_hashes = arrays.rolling_hashes(
                data[start : start + _STRIDE + self.window - 1], ngram_size
            )
            for shift in arrays.doubling_steps(self.window - ngram_size + 1):
                min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
            run_starts = np.flatnonzero(arrays.is_run_start(min_hashes))
            positions.append(run_starts + start)
            minimizers.append(min_hashes[run_starts])
        return np.concatenate(positions), np.concatenate(minimizers)

    def anchors(self, data: np.ndarray, units: Units) -> Anchors:
        positions, minimizers = self._minimizers(data)
        # Periodic text yields unbounded minimizer runs. Splitting them gives mostly equal chunks.
        n_chunks = (np.diff(positions, append=len(data)) - 1) // self.window + 1
        positions = (
            positions.repeat(n_chunks) + arrays.concat_ranges(0, n_chunks) * self.window
        )
        window_ends = np.maximum(
            units.offsets[1:] - self.window + 1, units.offsets[:-1]
        )
        boundaries = np.sort(np.concatenate([positions, units.offsets, window_ends]))
        starts = boundaries[:-1]
        counts = np.diff(boundaries)
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        rows = arrays.offsets_to_row_indices(np.searchsorted(starts, units.offsets))
        in_bounds = starts < window_ends[rows]
        rows = rows[in_bounds]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        hashes = minimizers.repeat(n_chunks)[
            np.searchsorted(positions, starts, "right") - 1
        ]
        return Anchors(
            hashes, rows, starts, counts, np.zeros_like(rows), np.ones(len(rows), bool)
        )

    def content(self, window: bytes) -> bytes:
        return window

    def window_classes(
        self, excerpts: pa.Array, counts: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        distinct, codes = arrays.dictionary_encode(excerpts)
        text, offsets = arrays.flatten_binary_column(distinct)
        return compute_bucket_pointers(text, self.window)[
            arrays.concat_ranges(offsets[codes], counts)
        ]


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, **options
) -> DataFrame:
    """Remove every ``min_bytes``-long substring that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed`` and the ``removed`` spans. Shorter texts are unchanged. See
    ``remove_duplicate_windows`` for the options and the handling of nulls, ties and duplicate rows.
    """
    return remove_duplicate_windows(
        docs, SuffixMatcher(min_bytes), "n_bytes", **options
    )
