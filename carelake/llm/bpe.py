"""Byte-level BPE encoding and decoding from a rank file, by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged
when re-encoded in isolation. Each prefix of a pre-token therefore has one valid last token: the one
that ends there and is compatible with the last token of the preceding prefix. Backtracking through
the table of those tokens gives the encoding. Appending bytes never changes existing entries, and
an edit leaves the table valid up to the first changed byte.
"""

import base64
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, greatest, lit, zeroifnull

from carelake.llm.arrays import flatten_binary_column, concat_parts
from carelake.llm.pretokens import ID_TYPE, TextEncoder, broadcast_vocabulary
from carelake.llm.rows import (
    Batches,
    convert_column,
    map_batches,
    columns_by_name,
    restore_original_columns,
    nest_original_columns,
    split_batches,
    whole_text,
)

# Zero-length sentinel that precedes the first token of a pre-token.
_START = -1

_PAIR_CACHE_SIZE = 500_000

# Whitespace after a visible character starts a new pre-token, regardless of context.
_STABLE_BOUNDARY = re.compile(rb"[!-~][ \n]")


def _common_prefix_length(first: bytes, second: bytes) -> int:
    size = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:size], "big") ^ int.from_bytes(
        second[:size], "big"
    )
    return size - (diff_bits.bit_length() + 7) // 8


class PrefixCodec:
    """BPE codec for a rank file, in which each line holds a base64-encoded token and its rank."""

    def __init__(self, content: bytes):
        lines = map(bytes.split, filter(None, content.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._bytes = [b""] * (max(self._ranks.values()) + 2)
        for token, rank in self._ranks.items():
            self._bytes[rank] = token
        self._longest = max(map(len, self._ranks))
        self._parts = pa.array(self._bytes[:_START], pa.binary())
        self._verdicts: dict[int, bool] = {}

    def _stays_apart(self, left: int, right: int) -> bool:
        """Check whether BPE-encoding the bytes of two tokens yields the same two tokens."""
        pair = [self._bytes[left], self._bytes[right]]
        parts = [bytes([byte]) for byte in b"".join(pair)]
        while merges := [
            (rank, pos)
            for pos in range(len(parts) - 1)
            if (rank := self._ranks.get(parts[pos] + parts[pos + 1])) is not None
        ]:
            _, pos = min(merges)
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts == list(filter(None, pair))

    def extend_table(self, table: list[int], pretoken: bytes) -> None:
        """Extend ``table`` in place so entry ``n`` is the last token of the first ``n`` bytes."""
        ranks, pair_cache = self._ranks, self._verdicts
        if len(pair_cache) > _PAIR_CACHE_SIZE:
            pair_cache.clear()
        for end in range(len(table), len(pretoken) + 1):
            # The new byte usually extends the previous token or a suffix of it, so try those first.
            hint = end - 1 - len(self._bytes[table[-1]])
            for start in chain(
                range(hint, end), range(max(end - self._longest, 0), hint)
            ):
                token = ranks.get(pretoken[start:end])
                if token is None:
                    continue
                pair_key = table[start] << 32 | token
                if pair_key not in pair_cache:
                    pair_cache[pair_key] = self._stays_apart(table[start], token)
                if pair_cache[pair_key]:
                    table.append(token)
                    break
            else:
                raise ValueError(
                    f"The rank file has no token for byte {pretoken[end - 1]}"
                )

    def encode(self, pretokens: list[bytes]) -> Iterable[list[int]]:
        """Yield each pre-token's ids. Sort the input to reuse the table across shared prefixes."""
        table, previous = [_START], b""
        for pretoken in pretokens:
            if pretoken in self._ranks:
                yield [self._ranks[pretoken]]
                continue
            del table[_common_prefix_length(previous, pretoken) + 1 :]
            self.extend_table(table, previous := pretoken)
            ids, end = [], len(pretoken)
            while end:
                ids.append(table[end])
                end -= len(self._bytes[table[end]])
            yield ids[::-1]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_binary_column(packed_ids)
        return concat_parts(
            self._parts, data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        )

    def around_edit(
        self, ids: bytes, start: int, end: int, new: str
    ) -> tuple[bytes, str, bytes]:
        """Return the unchanged prefix ids, the edited text span and the unchanged suffix ids."""
        data, offsets = flatten_binary_column(
            self._parts.take(np.frombuffer(ids, ID_TYPE))
        )
        raw = data.tobytes()
        start = min(start, len(raw))
        end = max(start, end)
        left_bounds = (
            i + 1 for i in range(start - 2, -1, -1) if _STABLE_BOUNDARY.match(raw, i)
        )
        right_match = _STABLE_BOUNDARY.search(raw, end)
        low = next(left_bounds, 0)
        high = right_match.start() + 1 if right_match else len(raw)
        prefix_end, suffix_start = (
            np.searchsorted(offsets, [low, high]) * ID_TYPE.itemsize
        )
        edited = raw[low:start] + new.encode() + raw[end:high]
        return ids[:prefix_end], edited.decode(errors="replace"), ids[suffix_start:]


@lru_cache(maxsize=1)
def _load_codec(content: bytes) -> PrefixCodec:
    return PrefixCodec(content)


def _packed_ids() -> Column:
    return coalesce("ids", lit(b"")).alias("ids")


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """Replace ``text`` with ``ids``, its token ids as little-endian unsigned 32-bit integers.

    No special tokens are used. Null or empty text yields no ids. Rows are encoded independently
    without a shuffle, so duplicate rows and nulls in other columns are preserved.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, rank_file)

    def make_encoder() -> TextEncoder:
        return TextEncoder(_load_codec(vocabulary.value).encode)

    return convert_column(docs, "text", whole_text(), "ids", "binary", make_encoder)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Replace ``ids`` with ``decoded``, the bytes that they encode.

    Null ids decode to empty bytes. An id outside the rank file's range raises an error.
    """
    vocabulary = broadcast_vocabulary(encoded.sparkSession, rank_file)
    return convert_column(
        encoded,
        "ids",
        _packed_ids(),
        "decoded",
        "binary",
        lambda: _load_codec(vocabulary.value).decode,
    )


def apply_edits(edits: DataFrame, rank_file: str) -> DataFrame:
    """Update ``ids`` to reflect replacing the byte range ``start`` to ``end`` with ``inserted``.

    Only the words around the edit are re-encoded, but the result matches encoding the full edited
    text. A null ``start`` appends, a null ``end`` deletes nothing, a null ``inserted`` is empty.
    """
    vocabulary = broadcast_vocabulary(edits.sparkSession, rank_file)
    prepared = nest_original_columns(
        edits,
        _packed_ids(),
        greatest(coalesce("start", lit(2**62)), lit(0)).alias("start"),
        zeroifnull("end").alias("end"),
        coalesce("inserted", lit("")).alias("new"),
        without=["ids", "start", "end", "inserted"],
    )

    def reencode(batches: Batches) -> Batches:
        codec = _load_codec(vocabulary.value)
        encode = TextEncoder(codec.encode)
        for batch in split_batches(batches, "ids"):
            batch_edits = batch.drop_columns("row").to_pylist()
            prefixes, texts, suffixes = zip(
                *[codec.around_edit(**edit) for edit in batch_edits]
            )
            ids = map(
                b"".join, zip(prefixes, encode(pa.array(texts)).to_pylist(), suffixes)
            )
            yield pa.record_batch(
                {"row": batch["row"], "ids": pa.array(ids, pa.binary())}
            )

    return restore_original_columns(
        map_batches(prepared, reencode, prepared.select("row", "ids").schema),
        columns_by_name("ids"),
    )
