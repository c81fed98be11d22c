"""Corpus-wide duplicate detection for hashed keys, shuffling only a few bytes per key.

Document buckets send their keys to shards, which respond with the positions of duplicates. Records with the same
sender, receiver and kind are packed into a single row of 32-bit integers. Each bucket deduplicates its keys before
sending them, so a hot key adds only one entry per bucket to its shard.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyhouse.llm.texts import run_starts

PACKET_SCHEMA = "receiver int, sender int, kind int, payload binary"

# Packet kinds: a lookup request (key and position), a key that needs no response, and the position of a duplicate.
_QUESTION, _PROBE, _REPEATED = range(3)

_RECORD_DTYPE = np.dtype("<u4")


def build_lookup_requests(
    bucket: int,
    n_shards: int,
    hashes: list[np.ndarray],
    positions: np.ndarray,
    needs_response: np.ndarray,
) -> pa.Table:
    """Build a bucket's packets for the keys at ``positions``, requesting a lookup where ``needs_response`` is set.

    Each key consists of one or more 64-bit ``hashes``. The upper 32 bits of the first hash select the shard and are
    not sent.
    """
    order = np.argsort(hashes[0])
    keys = np.column_stack(hashes)[order]
    positions = positions[order]
    needs_response = needs_response[order]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = (keys[1:] != keys[:-1]).any(axis=1)
    is_request = needs_response & is_boundary[:-1] & is_boundary[1:]
    is_probe = is_boundary[:-1] & ~is_request
    shard_ids = (keys[:, 0] >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)
    tags = np.delete(keys.view(_RECORD_DTYPE), 1, axis=1)
    # Duplicates within the bucket need no lookup; one shard echoes them back with its other responses.
    local_duplicates = positions[needs_response & ~is_request]
    return pa.concat_tables(
        [
            _encode_packets(
                shard_ids[is_request],
                bucket,
                _QUESTION,
                np.column_stack([tags[is_request], positions[is_request]]),
            ),
            _encode_packets(shard_ids[is_probe], bucket, _PROBE, tags[is_probe]),
            _encode_packets(
                np.full(len(local_duplicates), bucket % n_shards),
                bucket,
                _REPEATED,
                local_duplicates[:, None],
            ),
        ]
    )


def resolve_lookup_requests(packets: DataFrame, hashes_per_key: int) -> DataFrame:
    """Index each shard's requested keys, probe with all its keys, and route duplicate positions to their buckets."""
    width = 2 * hashes_per_key - 1

    def resolve_shard(shard_packets: pa.Table) -> pa.Table:
        requests, request_senders = _decode_packets(shard_packets, _QUESTION, width + 1)
        local_duplicates, duplicate_senders = _decode_packets(
            shard_packets, _REPEATED, 1
        )
        tags = np.concatenate(
            [requests[:, :width], _decode_packets(shard_packets, _PROBE, width)[0]]
        )
        keys = pa.Array.from_buffers(
            pa.binary(width * _RECORD_DTYPE.itemsize),
            len(tags),
            [None, pa.py_buffer(tags)],
        )
        match_indices = pc.index_in(keys, keys[: len(requests)]).drop_null().to_numpy()
        is_duplicate = np.bincount(match_indices)[match_indices[: len(requests)]] > 1
        buckets = np.append(request_senders[is_duplicate], duplicate_senders)
        positions = np.concatenate([requests[is_duplicate, width:], local_duplicates])
        order = np.argsort(buckets, kind="stable")
        return _encode_packets(
            buckets[order],
            shard_packets["receiver"][0].as_py(),
            _REPEATED,
            positions[order],
        )

    return packets.groupBy("receiver").applyInArrow(resolve_shard, PACKET_SCHEMA)


def decode_duplicate_positions(packets: pa.Table) -> np.ndarray:
    """Decode the duplicate positions in a bucket's responses from ``resolve_lookup_requests``."""
    return _decode_packets(packets, _REPEATED, 1)[0].ravel().astype(np.int64)


def _encode_packets(
    sorted_receivers: np.ndarray, sender: int, kind: int, records: np.ndarray
) -> pa.Table:
    group_starts = run_starts(sorted_receivers)
    offsets = (
        np.append(group_starts, len(records))
        * records.shape[1]
        * _RECORD_DTYPE.itemsize
    ).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(records.astype(_RECORD_DTYPE).tobytes()),
    ]
    return pa.table(
        {
            "receiver": sorted_receivers[group_starts].astype(np.int32),
            "sender": np.full(len(group_starts), sender, np.int32),
            "kind": np.full(len(group_starts), kind, np.int32),
            "payload": pa.Array.from_buffers(pa.binary(), len(group_starts), buffers),
        }
    )


def _decode_packets(
    packets: pa.Table, kind: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in packets of the given ``kind``, and the sender of each record."""
    matching = packets.filter(pc.equal(packets["kind"], kind))
    records = np.frombuffer(
        b"".join(matching["payload"].to_pylist()), _RECORD_DTYPE
    ).reshape(-1, width)
    counts = pc.binary_length(matching["payload"]).to_numpy() // (
        width * _RECORD_DTYPE.itemsize
    )
    return records, np.repeat(matching["sender"].to_numpy(), counts)
