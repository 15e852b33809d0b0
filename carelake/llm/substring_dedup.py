"""Deduplication of word sequences against earlier documents, using fixed-block anchors.

Each document is split into non-overlapping blocks of half the window size, which are indexed. Every
window contains a complete block, so probing the index at each word position finds all duplicates.
Each hit is then extended word by word in both directions. Extensions that reach the window length
are exact duplicates, and overlapping ones are merged into maximal spans.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from carelake.llm import arrays
from carelake.llm.repeats import Anchors, Units, remove_duplicate_windows

MIN_WORDS = 13


def _encode_words(data: np.ndarray, words: Units) -> tuple[pa.Array, np.ndarray]:
    word_bytes = data[arrays.word_byte_mask(data)]
    return arrays.dictionary_encode(
        arrays.to_binary_column(
            word_bytes, arrays.lengths_to_offsets(words.ends - words.starts)
        )
    )


@dataclass(frozen=True)
class BlockMatcher:
    """Finds equal sequences of ``window`` words, ignoring differences in whitespace."""

    window: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend beyond a block it contains."""
        return self.window - self.block

    def units(self, data: np.ndarray, offsets: np.ndarray) -> Units:
        starts, ends = arrays.find_true_runs(arrays.word_byte_mask(data), offsets)
        return Units(np.searchsorted(starts, offsets), starts, ends)

    def anchors(self, data: np.ndarray, units: Units) -> Anchors:
        distinct_words, codes = _encode_words(data, units)
        word_hashes = map(
            xxhash.xxh64_intdigest, distinct_words.to_numpy(zero_copy_only=False)
        )
        block_hashes = arrays.rolling_hashes(
            np.fromiter(word_hashes, np.uint64)[codes], self.block
        )

        word_counts = np.diff(units.offsets)
        probe_counts = np.where(
            word_counts >= self.window, word_counts - self.block + 1, 0
        )
        row = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(probe_counts))
        position = arrays.concat_ranges(0, probe_counts)
        start = units.offsets[row] + position
        n_before = np.minimum(position, self.reach)
        n_after = np.minimum(probe_counts[row] - 1 - position, self.reach)
        n_windows = n_before + n_after - self.reach + 1
        return Anchors(
            block_hashes[start],
            row,
            start - n_before,
            n_windows,
            n_before,
            position % self.block == 0,
        )

    def content(self, window: bytes) -> bytes:
        return b" ".join(window.split())

    def window_classes(
        self, excerpts: pa.Array, counts: np.ndarray, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        """Assign an equivalence class id to each window.

        All hits for a block are extended together to avoid pairwise comparisons. Hits share a class
        in ``left[n]`` or ``right[n]`` if they match on the block and ``n`` more words on that side.
        """
        data, offsets = arrays.flatten_binary_column(excerpts)
        words = self.units(data, offsets)
        codes = _encode_words(data, words)[1]
        anchor_starts = words.offsets[:-1] + anchor_offsets

        def refine_classes(class_ids: np.ndarray, steps: range) -> list[np.ndarray]:
            refinements = [class_ids]
            for step in steps:
                next_words = codes.take(anchor_starts + step, mode="clip")
                refinements.append(arrays.factorize_pairs(refinements[-1], next_words))
            return refinements

        right = refine_classes(codes[anchor_starts], range(1, self.window))[
            self.block - 1 :
        ]
        left = refine_classes(right[0], range(-1, -self.reach - 1, -1))
        classes_by_offset = np.stack(
            [arrays.factorize_pairs(*pair) for pair in zip(left, reversed(right))]
        )
        excerpt_idx = arrays.offsets_to_row_indices(arrays.lengths_to_offsets(counts))
        offset_in_window = anchor_offsets[excerpt_idx] - arrays.concat_ranges(0, counts)
        return (
            offset_in_window * len(counts)
            + classes_by_offset[offset_in_window, excerpt_idx]
        )


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, **options
) -> DataFrame:
    """Remove sequences of ``min_words`` words that also occur in a document with a smaller id.

    Adds ``n_words``, ``n_removed`` and the ``removed`` spans. The remaining text keeps its
    formatting, and shorter texts are unchanged. See ``remove_duplicate_windows`` for the options
    and the handling of nulls, ties and duplicate rows.
    """
    return remove_duplicate_windows(docs, BlockMatcher(min_words), "n_words", **options)
