"""Brute-force reference versions of the corpus operators. Documents are (doc_id, text) pairs."""

import base64
import hashlib
import os
import re
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def vocabulary_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def _load_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(vocabulary_path("byte_bpe_50k.json")))


def encode_with_tokenizers(text: str | None) -> list[int]:
    return _load_tokenizer().encode(text or "", add_special_tokens=False).ids


@cache
def _load_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_tiktoken(
    text: str | None, name: str = "byte_bpe_50k.tiktoken"
) -> list[int]:
    return _load_tiktoken_encoding(name).encode_ordinary(text or "")


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_quality_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def compute_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def smallest_reachable(ids: list[int], adjacency: np.ndarray) -> list[int]:
    """Label connected components by propagating the min id over a symmetric adjacency matrix."""
    labels = np.array(ids)
    while True:
        next_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if (next_labels == labels).all():
            return labels.tolist()
        labels = next_labels


def hamming_components(
    ids: list[int], fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    codes = np.array(fingerprints, np.uint64)
    return smallest_reachable(
        ids, np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    )


def cosine_adjacency_matrix(
    vectors: np.ndarray, min_cosine: float = 0.95
) -> np.ndarray:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (normalized @ normalized.T >= min_cosine) & ~np.eye(
        len(normalized), dtype=bool
    )


def duplicate_window_masks(docs: list[tuple], window_size: int) -> list[list[bool]]:
    """For each (doc_id, units), flag units in windows that also occur under a smaller doc id."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, units) for doc_id, units in docs
    ]
    min_rank_by_window = {}
    for rank, units in sorted(ranked_docs, key=lambda doc: doc[0]):
        for i in range(len(units) - window_size + 1):
            min_rank_by_window.setdefault(units[i : i + window_size], rank)
    masks = []
    for rank, units in ranked_docs:
        masks.append([False] * len(units))
        for i in range(len(units) - window_size + 1):
            if min_rank_by_window[units[i : i + window_size]] < rank:
                masks[-1][i : i + window_size] = [True] * window_size
    return masks


def _digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def _is_valid_card_number(value: str) -> bool:
    digits = _digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _find_spans(rules: dict, text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if is_valid(match)
    ]


def find_strict_pii_spans(text: str | None) -> list[tuple]:
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda m: max(map(float, m[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: _is_valid_card_number(m[0])),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 8 <= len(_digits(m[0])) <= 15,
        ),
    }
    return _find_spans(rules, text)


def find_base_secret_spans(text: str | None) -> list[tuple]:
    key_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?"""
    rules = {
        "assign": (
            key_pattern + r""" *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            lambda m: len(m[2]) >= 12,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16),
    }
    return sorted(_find_spans(rules, text), key=lambda span: span[1])


def format_spans(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
