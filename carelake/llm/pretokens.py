r"""Pre-tokenization: split text into the segments that a byte-level BPE encodes independently.

Pre-tokens are the matches of the standard split pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A small set of pre-tokens makes up most of a corpus, so each batch is dictionary-encoded and the
expensive steps run only on its distinct values.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Regex, Tokenizer, pre_tokenizers

from carelake.llm.arrays import (
    to_binary_column,
    dictionary_encode,
    flatten_binary_column,
    concat_parts,
)
from carelake.sources.files import HadoopFileSystem

_LETTER, _NUMBER, _SPACE, _OTHER = range(4)
_CLASS_TESTS = [
    pre_tokenizers.Split(Regex(c), "removed") for c in (r"\p{L}", r"\p{N}", r"\s")
]
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# Token ids are stored as binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Limits of the per-task token id cache: number of entries, and pre-token length in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 400_000, 64


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file, whose size is independent of the corpus.

    A bare file name is resolved against the ``TOKENIZER_DIR`` directory.
    """
    if "/" not in path:
        path = f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{path}"
    return spark.sparkContext.broadcast(HadoopFileSystem(spark).read(path))


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify with the ``tokenizers`` regex engine, as Python's Unicode version may differ."""
    unmatched = [
        splitter.pre_tokenize_str(chr(code_point)) for splitter in _CLASS_TESTS
    ]
    return unmatched.index([]) if [] in unmatched else _OTHER


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character that each UTF-8 byte belongs to."""
    ascii_classes = bytes(map(_classify_code_point, range(128))).ljust(256)
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    is_non_ascii = data >= 0x80
    non_ascii = data[is_non_ascii]
    code_points = np.frombuffer(non_ascii.tobytes().decode().encode("utf-32-le"), "<u4")
    distinct, codes = dictionary_encode(pa.array(code_points))
    char_classes = np.array(
        [_classify_code_point(cp) for cp in distinct.to_pylist()], np.uint8
    )[codes]
    classes[is_non_ascii] = char_classes[
        np.cumsum(non_ascii >= 0xC0, dtype=np.int32) - 1
    ]
    return classes


def _find_special_token_spans(
    raw: bytes, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> list[tuple]:
    present = sorted(
        (token for token in special_tokens if token in raw), key=len, reverse=True
    )
    if not present:
        return []
    pattern = re.compile(b"|".join(map(re.escape, present)))
    return [
        match.span()
        for bounds in pairwise(offsets)
        for match in pattern.finditer(raw, *bounds)
    ]


def pretoken_offsets(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes] = ()
) -> np.ndarray:
    """Return pre-token start offsets plus the final end offset. Special tokens are never split."""
    raw = data.tobytes()
    classes = _classify_bytes(data)
    special_spans = _find_special_token_spans(raw, offsets, special_tokens)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[np.array(special_spans, np.int64)] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; a plain space attaches to the word.
    is_space = classes == _SPACE
    last_space = np.flatnonzero(is_space[:-1] > (is_space[1:] | is_boundary[1:-1]))
    is_start[last_space + 1] = data[last_space] != ord(" ")
    for _ in range(2):
        last_space -= data[last_space] >> 6 == 0b10
    is_start[last_space] = True

    for start, end in map(re.Match.span, _CONTRACTION.finditer(raw)):
        if is_start[start] and not (is_boundary[start + 1] or is_boundary[end - 1]):
            is_start[start + 1], is_start[end] = False, True
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    return np.flatnonzero(is_start)


class Pretokens(NamedTuple):
    """Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def pretokenize(texts: pa.Array, special_tokens: Sequence[bytes] = ()) -> Pretokens:
    data, offsets = flatten_binary_column(texts)
    starts = pretoken_offsets(data, offsets, special_tokens)
    return Pretokens(
        *dictionary_encode(to_binary_column(data, starts)),
        np.searchsorted(starts, offsets),
    )


class TextEncoder:
    """Encodes batches of texts as packed token ids, using the given pre-token encoder."""

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[list[int]]],
        special_tokens: Sequence[bytes] = (),
    ):
        self._encode = encode
        self._specials = special_tokens
        self._known: dict[bytes, bytes] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        pretokens = pretokenize(texts, self._specials)
        distinct = pretokens.distinct.to_numpy(zero_copy_only=False).tolist()
        packed = list(map(self._known.get, distinct))
        cache_misses = sorted(
            (i for i, ids in enumerate(packed) if not ids), key=distinct.__getitem__
        )
        has_capacity = len(self._known) < _REMEMBERED
        for i, ids in zip(
            cache_misses, self._encode([distinct[i] for i in cache_misses])
        ):
            packed[i] = array("I", ids).tobytes()
            if has_capacity and len(distinct[i]) <= _REMEMBERED_BYTES:
                self._known[distinct[i]] = packed[i]
        return concat_parts(
            pa.array(packed, pa.binary()), pretokens.codes, pretokens.offsets
        )


class JsonTokenizer:
    """A byte-level tokenizer from the ``tokenizers`` library, applied to individual pre-tokens."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        unsupported_flags = [
            t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]
        ]
        if (
            (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            != ("ByteLevel", False)
            or not pre_tokenizer.get("use_regex", True)
            or spec["normalizer"]
            or any(unsupported_flags)
        ):
            raise ValueError(
                "The tokenizer must be byte-level and leave the text as it is"
            )
        self.specials = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self._model = Tokenizer.from_buffer(content).model
        # Printable bytes map to themselves; the rest map to consecutive code points from 256.
        alphabet = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        replacements = iter(range(256, 512))
        self._letters = [
            byte if byte in alphabet else next(replacements) for byte in range(256)
        ]

    def _pieces(self, pretoken: bytes) -> list:
        return self._model.tokenize(pretoken.decode("latin-1").translate(self._letters))

    def count(self, pretoken: bytes) -> int:
        return 1 if pretoken in self.specials else len(self._pieces(pretoken))

    def encode(self, pretokens: list[bytes]) -> Iterable[list[int]]:
        for pretoken in pretokens:
            if pretoken in self.specials:
                yield [self.specials[pretoken]]
            else:
                yield [token.id for token in self._pieces(pretoken)]


@lru_cache(maxsize=1)
def json_tokenizer(content: bytes) -> JsonTokenizer:
    """Load a tokenizer from JSON content, cached so it is parsed once per worker."""
    return JsonTokenizer(content)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file for ``json_tokenizer``, failing fast if it is unsupported."""
    vocabulary = broadcast_vocabulary(spark, path)
    json_tokenizer(vocabulary.value)
    return vocabulary
