"""Batch many small records into few rows for shuffling between numbered senders and receivers.

Per-row overhead would be several times the size of a 4-20 byte record, so all records from one
sender to one receiver are packed into a *message*. Messages shrink as the number of receivers
grows, so consecutive ids are grouped into a *shard* (the ``depot`` column), and all messages from
one shard to another are shuffled as a single row, an *envelope*.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from carelake.llm.arrays import (
    to_binary_column,
    flatten_binary_column,
    is_run_start,
    concat_parts,
    lengths_to_offsets,
)

ENVELOPE_SCHEMA = "depot int, labels binary, records binary, texts binary"

# Message header: sender, receiver, and the byte lengths of its records and texts in the envelope.
_HEADER_DTYPE = np.dtype(
    [("sender", "<i4"), ("receiver", "<i4"), ("records", "<i4"), ("texts", "<i4")]
)


def _run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    return np.append(np.flatnonzero(is_run_start(sorted_values)), len(sorted_values))


def pack(
    sender: int,
    receivers: np.ndarray,
    records: np.ndarray,
    texts: pa.Array | None = None,
) -> pa.Table:
    """Pack ``records`` and their optional ``texts`` into one message per receiver."""
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), stable=True
    )
    receivers = receivers[order]
    offsets = _run_offsets(receivers)
    count = len(offsets) - 1
    return pa.table(
        {
            "sender": np.full(count, sender, np.int32),
            "receiver": receivers[offsets[:-1]].astype(np.int32),
            "records": to_binary_column(records[order], offsets),
            "texts": (
                pa.repeat(b"", count)
                if texts is None
                else concat_parts(texts, order, offsets)
            ),
        }
    )


def unpack(messages: pa.Table, record_dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return all records in ``messages`` and the sender of each record."""
    data, offsets = flatten_binary_column(messages["records"])
    counts = np.diff(offsets) // record_dtype.itemsize
    return data.view(record_dtype), np.repeat(messages["sender"].to_numpy(), counts)


def batch_messages(messages: pa.Table, shard_size: int) -> pa.Table:
    """Build one envelope per shard of ``shard_size`` receivers, compressing its texts together."""
    messages = messages.sort_by("receiver")
    senders = messages["sender"].to_numpy()
    receivers = messages["receiver"].to_numpy()
    records, record_offsets = flatten_binary_column(messages["records"])
    texts, text_offsets = flatten_binary_column(messages["texts"])
    headers = [senders, receivers, np.diff(record_offsets), np.diff(text_offsets)]
    shard_offsets = _run_offsets(receivers // shard_size)
    compress = zstandard.ZstdCompressor().compress
    spans = pairwise(text_offsets[shard_offsets].tolist())
    compressed = [
        compress(texts[start:end]) if start < end else None for start, end in spans
    ]
    return pa.table(
        {
            "depot": receivers[shard_offsets[:-1]] // shard_size,
            "labels": to_binary_column(
                np.rec.fromarrays(headers, _HEADER_DTYPE), shard_offsets
            ),
            "records": to_binary_column(records, record_offsets[shard_offsets]),
            "texts": pa.array(compressed, pa.binary()),
        }
    )


def unbatch_messages(envelopes: pa.Table) -> pa.Table:
    """Split ``envelopes`` back into individual messages, decompressing their texts."""
    headers = flatten_binary_column(envelopes["labels"])[0].view(_HEADER_DTYPE)
    records = flatten_binary_column(envelopes["records"])[0]
    texts = map(
        zstandard.ZstdDecompressor().decompress,
        envelopes["texts"].drop_null().to_numpy(),
    )
    text_bytes = np.frombuffer(b"".join(texts), np.uint8)
    return pa.table(
        {
            "sender": headers["sender"],
            "receiver": headers["receiver"],
            "records": to_binary_column(
                records, lengths_to_offsets(headers["records"])
            ),
            "texts": to_binary_column(text_bytes, lengths_to_offsets(headers["texts"])),
        }
    )
