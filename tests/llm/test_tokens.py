"""Tests for pre-tokenization, byte-level BPE, token counts and packing, using synthetic text."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import packing
from carelake.llm.bpe import PrefixCodec, apply_edits, decode_ids, encode_texts
from carelake.llm.queries import RANKS
from tests.llm import brute_force as brute
from tests.support import column, make_df

FRAGMENTS = [
    *" \n\t'.stdm1é\u00a0\u2003日🙂",
    "re",
    "ll",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join)
)


@pytest.fixture(scope="module", params=[RANKS, "byte_bpe_multi_50k.tiktoken"])
def ranks(request) -> tuple[str, PrefixCodec]:
    return request.param, PrefixCodec(brute.vocabulary_path(request.param).read_bytes())


def test_appends_and_edits_match_full_reencoding(spark):
    rng, rows, expected = random.Random(5), [], {}
    for row_id in range(300):
        text, inserted = (
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(n))) for n in (60, 4)
        )
        start = rng.choice([len(text), rng.randint(0, len(text))])
        end = rng.randint(start, min(start + 5, len(text)))
        byte_offsets = {
            "start": len(text[:start].encode()),
            "end": len(text[:end].encode()),
        }
        rows.append({"id": row_id, "text": text, "inserted": inserted or None})
        rows[-1] |= byte_offsets if start < len(text) else {}
        expected[row_id] = brute.pack_token_ids(
            brute.encode_with_tiktoken(text[:start] + inserted + text[end:])
        )
    edits_df = make_df(
        spark, "id int, text string, inserted string, start int, end int", rows
    )
    assert (
        column(apply_edits(encode_texts(edits_df, RANKS), RANKS), "id", "ids")
        == expected
    )


def test_null_ids_decode_to_empty_bytes(spark):
    assert decode_ids(make_df(spark, "ids binary", [{}]), RANKS).collect() == [(b"",)]


@pytest.mark.parametrize("spare_short", [True, False])
@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force_optimum(spare_short, length_counts, capacity):
    subsets = product(*[range(count + 1) for count in length_counts.values()])
    sums = (np.dot(list(length_counts), counts) for counts in subsets)
    selected = packing.solve_subset_sum(length_counts, capacity, spare_short)
    assert selected <= Counter(length_counts)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


def test_minimum_slack_finds_packing_missed_by_best_fit_decreasing():
    plan = packing.plan_sequences(Counter([5, 4, 3, 3, 3, 2]), 10)
    assert [sorted(pattern.elements()) for pattern, _ in plan] == [[2, 3, 5], [3, 3, 4]]


@pytest.mark.parametrize("seed", range(3))
def test_small_corpus_uses_no_more_sequences_than_best_fit_decreasing(seed):
    lengths = (
        np.random.default_rng(seed).lognormal(6.2, 0.8, 600).astype(int) % 1024 + 1
    ).tolist()
    free_space = []
    for length in sorted(lengths, reverse=True):
        if max(free_space, default=0) < length:
            free_space.append(1024)
        free_space[
            free_space.index(min(free for free in free_space if free >= length))
        ] -= length
    plan = packing.plan_sequences(Counter(lengths), 1024)
    assert sum(repeats for _, repeats in plan) <= len(free_space)


def test_plan_for_trillion_chunks_is_compact_with_negligible_padding():
    counts = {
        length: int(10**12 * np.exp(-length / 400) / 400) for length in range(1, 1025)
    }
    plan = list(packing.plan_sequences(counts, 1024))
    packed_counts = Counter()
    for pattern, repeats in plan:
        packed_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert packed_counts == counts and len(plan) < 5000
    assert 1024 * sum(repeats for _, repeats in plan) < 1.0001 * np.dot(
        *zip(*counts.items())
    )


def test_pack_chunks_rejects_null_and_oversized_lengths(spark):
    chunks_df = make_df(
        spark, "doc_id int, piece int, length long", [{}, {"length": 9}]
    )
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_chunks(chunks_df, 8)
