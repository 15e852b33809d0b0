"""Test byte- and word-level substring deduplication against brute force, using synthetic texts."""

import random
from itertools import compress

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm.parcels import batch_messages, pack, unbatch_messages
from carelake.llm.suffix_dedup import compute_bucket_pointers
from tests.llm import brute_force as brute
from tests.support import column

# Results must be identical with tiny blocks and whether all, some or no anchors are hot keys.
PARTITIONING_OPTIONS = [
    {},
    {"block_bytes": 2000, "hot_occurrences": 6},
    {"hot_occurrences": 1},
]

# Use blocks small enough that block groups contain several blocks and some blocks are empty.
BLOCK_GROUP_OPTIONS = {"block_bytes": 250, "hot_occurrences": 9, "depot_blocks": 5}


def drop_masked_units(units, mask):
    return compress(units, [not is_masked for is_masked in mask])


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 20), st.binary(max_size=5))), st.integers(1, 8)
)
def test_message_batching_round_trips_with_one_row_per_block_group(entries, group_size):
    receivers = np.array([receiver for receiver, _ in entries], np.int64)
    records = np.arange(len(entries))
    texts = pa.array([text for _, text in entries], pa.binary())
    messages = pa.concat_tables(
        [pack(0, receivers, records, texts), pack(1, receivers, records)]
    )
    batches = batch_messages(messages, group_size)
    assert batches["depot"].to_pylist() == sorted(set(receivers // group_size))
    assert unbatch_messages(batches) == messages.sort_by("receiver")


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 2), max_size=120).map(bytes), st.integers(1, 50))
def test_bucket_pointers_rank_suffixes_by_prefix(text, depth):
    pointers = compute_bucket_pointers(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[i : i + depth] for i in range(len(text))]
    assert pointers.tolist() == [
        sorted(prefixes).index(prefix) + 1 for prefix in prefixes
    ]
