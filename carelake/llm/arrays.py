"""NumPy and Arrow helpers for the work inside tasks.

Rows of unequal length are held as one flat array and ``offsets``: row ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers with well-mixed bits, those of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def iter_bounded_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices that each hold ``budget`` at most, or else one single item."""
    offsets, first = lengths_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[first] + budget, "right")) - 1,
            first + 1,
        )
        yield slice(first, end)
        first = end


def is_run_start(ordered: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before them."""
    differs = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=differs[1:])
    return differs


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number the distinct pairs of two arrays of codes below 2**31."""
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the runs of true values. No run crosses into another row."""
    continues = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues[1:-1])
    continues[offsets] = False
    return (
        np.flatnonzero(mask > continues[:-1]),
        np.flatnonzero(mask > continues[1:]) + 1,
    )


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to words: all but the space and the codes 9 to 13."""
    return (data != 32) & (data - np.uint8(9) > 4)


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Each row of a flat array of any type as one binary value."""
    byte_offsets = pa.array(offsets * flat.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(flat.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of a column, and each row's place among them."""
    encoded = column.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def concat_parts(parts: pa.Array, codes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Per row of ``codes``, the binary ``parts`` that they name, concatenated."""
    data, part_offsets = flatten_binary_column(parts.take(codes))
    return to_binary_column(data, part_offsets[offsets])


def doubling_steps(width: int, covered: int = 1) -> Iterator[int]:
    """Shifts that widen a summary of ``covered`` elements to ``width``, by doubling its reach."""
    while covered < width:
        shift = min(covered, width - covered)
        yield shift
        covered += shift


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit polynomial hash of every ``width`` consecutive values."""
    hashes = values.astype(np.uint64) * np.uint64(_MIX_1)
    for shift in doubling_steps(width):
        hashes = (
            hashes[:-shift] * np.uint64(pow(_GOLDEN, shift, 2**64)) + hashes[shift:]
        )
    return hashes


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit made to depend on all others."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(_MIX_1)
    hashes = (hashes ^ hashes >> 27) * np.uint64(_MIX_2)
    return hashes ^ hashes >> 31
