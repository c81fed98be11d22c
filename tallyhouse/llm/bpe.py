"""Byte-level BPE encoding and decoding, with long texts encoded in parallel by tree concatenation.

Token ids are stored as ``binary``: little-endian unsigned 32-bit integers, matching the training shard format.
"""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import pairwise, repeat
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import ParameterError
from tallyhouse.llm.corpus import DOCUMENT_KEY, key_columns, map_texts

ID_TYPE = np.dtype("<u4")
LEAF_BYTES = 1 << 15

# The ByteLevel pre-tokenizer's split pattern, applied before any merges. Whitespace is matched in blocks because the
# regex engine stores one backtracking state per step and is limited to a million states.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64})*\s{1,65}(?!\S)|\s+"""

# A split point depends on at most four characters on either side, and this many tokens span at least eight characters.
# A re-encoded window that reproduces this many tokens at its edge has therefore resynchronized with the original.
_MIN_MATCHING_TOKENS = 32


def default_vocabulary_path() -> str:
    """Return the path of the 50,000-token byte-level vocabulary in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ParameterError(
            "give the path of a vocabulary, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Vocabulary(NamedTuple):
    """A BPE vocabulary: ``merges`` encodes short texts, and ``token_bytes`` maps each token id to its bytes."""

    merges: tiktoken.Encoding
    token_bytes: pa.Array

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a plain byte-level BPE from a ``tokenizers`` JSON file. Raise ``ParameterError`` for other types."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ParameterError(
                f"{path} is not a plain byte-level BPE whose ids follow the order of its merges"
            )
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        symbol_to_byte = _bytes_by_symbol()
        vocab = spec["model"]["vocab"]
        ranks = {
            bytes(map(symbol_to_byte.get, token)): token_id
            for token, token_id in vocab.items()
            if token not in special_tokens
        }
        id_to_bytes = {token_id: token for token, token_id in ranks.items()}
        id_to_bytes.update(
            (token_id, token.encode()) for token, token_id in special_tokens.items()
        )
        return cls(
            tiktoken.Encoding(
                path,
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=ranks,
                special_tokens=special_tokens,
            ),
            pa.array(
                [
                    id_to_bytes.get(token_id, b"")
                    for token_id in range(max(id_to_bytes) + 1)
                ],
                pa.large_binary(),
            ),
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a short text as token ids. Special token strings are encoded as special tokens."""
        return self.merges.encode_to_numpy(text, allowed_special="all").astype(
            ID_TYPE, copy=False
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to bytes, skipping out-of-vocabulary ids."""
        return (
            self.token_bytes.take(ids[ids < len(self.token_bytes)])
            .buffers()[2]
            .to_pybytes()
        )

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token ids of two texts into the encoding of their concatenation.

        A window around the boundary is re-encoded, doubling in size until the new tokens match the old ones at both
        edges. The result is exact because a token sequence is a valid BPE encoding if every adjacent pair is.
        """
        ids = np.concatenate([left, right])
        radius = 2 * _MIN_MATCHING_TOKENS
        while True:
            start = self._character_start(ids, max(len(left) - radius, 0), -1)
            end = self._character_start(ids, min(len(left) + radius, len(ids)), 1)
            old_ids = ids[start:end]
            new_ids = self.encode(self.decode(old_ids).decode())
            left_matches = start == 0 or np.array_equal(
                new_ids[:_MIN_MATCHING_TOKENS], old_ids[:_MIN_MATCHING_TOKENS]
            )
            right_matches = end == len(ids) or np.array_equal(
                new_ids[-_MIN_MATCHING_TOKENS:], old_ids[-_MIN_MATCHING_TOKENS:]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new_ids, ids[end:]])
            radius *= 2

    def concatenate(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        """Merge the token ids of consecutive text segments using a balanced binary tree."""
        middle = len(leaves) // 2
        return (
            self.join(
                self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
            )
            if middle
            else leaves[0]
        )

    def _character_start(self, ids: np.ndarray, position: int, step: int) -> int:
        while 0 < position < len(ids) and _is_utf8_continuation(
            self.token_bytes[ids[position]].as_py()[0]
        ):
            position += step
        return position


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary so executors need no access to ``path``. The broadcast is about the size of the file."""
    return spark.sparkContext.broadcast(
        tuple(Vocabulary.from_file(path or default_vocabulary_path()))
    )


def encode(
    docs: DataFrame, vocabulary: Broadcast, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return ``doc_id, ids`` for every row, matching the ``tokenizers`` library's encoding of the full text.

    Texts of up to ``leaf_bytes`` are encoded without a shuffle. Longer texts are split recursively at the midpoint,
    regardless of token boundaries. The leaves are encoded in parallel, then one task merges them and re-encodes the
    boundaries.

    Null text is treated as empty and yields no tokens. Null and duplicate document ids are preserved, other columns
    are dropped, and empty input gives empty output. Duplicate rows are reassembled together only if they come from
    the same input partition, and only one copy is held in memory.
    """
    if leaf_bytes < 8:
        raise ParameterError(
            f"a leaf must have room for two characters, got {leaf_bytes} bytes"
        )

    def encode_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in chunks:
            encoder = Vocabulary(*vocabulary.value)
            yield pa.array(
                [encoder.encode(text).tobytes() for text in texts.to_pylist()],
                pa.binary(),
            )

    def split_into_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, text in enumerate(batch["text"].cast(pa.large_binary())):
                leaves = _split_recursively(text.as_py(), leaf_bytes)
                keys = batch.drop_columns("text").take([row_index] * len(leaves))
                leaf_keys = keys.append_column(
                    "leaf", pa.array(range(len(leaves)), pa.int32())
                )
                yield leaf_keys.append_column("text", pa.array(leaves, pa.string()))

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_by_leaf, n_leaves = {}, 0
        for batch in batches:
            ids_by_leaf.update(zip(batch["leaf"].to_pylist(), batch["ids"].to_pylist()))
            n_leaves += len(batch)
        encoded_leaves = [
            np.frombuffer(ids_by_leaf[leaf_index], ID_TYPE)
            for leaf_index in range(len(ids_by_leaf))
        ]
        ids = Vocabulary(*vocabulary.value).concatenate(encoded_leaves).tobytes()
        row = pa.record_batch(
            {"doc_id": batch["doc_id"][:1], "ids": pa.array([ids], pa.binary())}
        )
        yield from repeat(row, n_leaves // len(encoded_leaves))

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    is_short = F.octet_length("text") <= leaf_bytes
    ids = map_texts(encode_chunks, "binary", F.col("text")).alias("ids")
    encoded_long_texts = (
        texts.filter(~is_short)
        .select(*key_columns(), F.spark_partition_id().alias("part"), "text")
        .mapInArrow(
            split_into_leaves,
            "doc_id bigint, text_hash bigint, part int, leaf int, text string",
        )
        .repartition(*DOCUMENT_KEY, "part", "leaf")
        .select(*DOCUMENT_KEY, "part", "leaf", ids)
        .groupBy(*DOCUMENT_KEY, "part")
        .applyInArrow(merge_leaves, "doc_id bigint, ids binary")
    )
    return texts.filter(is_short).select("doc_id", ids).unionByName(encoded_long_texts)


def token_count(ids: Column) -> Column:
    """Return the number of token ids as a bigint."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("bigint")


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """Decode ``ids`` to text, including special tokens. Invalid UTF-8 becomes U+FFFD, and nulls are preserved."""

    def decode_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def decode_ids(packed: bytes) -> str:
            return (
                Vocabulary(*vocabulary.value)
                .decode(np.frombuffer(packed, ID_TYPE))
                .decode(errors="replace")
            )

        for chunk in chunks:
            yield pa.array(
                [
                    None if packed is None else decode_ids(packed)
                    for packed in chunk.to_pylist()
                ],
                pa.string(),
            )

    return map_texts(decode_chunks, "string", ids)


def _split_recursively(text: bytes, leaf_bytes: int) -> list[bytes]:
    if len(text) <= leaf_bytes:
        return [text]
    middle = len(text) // 2
    while _is_utf8_continuation(text[middle]):
        middle -= 1
    return _split_recursively(text[:middle], leaf_bytes) + _split_recursively(
        text[middle:], leaf_bytes
    )


def _is_utf8_continuation(byte: int) -> bool:
    return byte & 0xC0 == 0x80


def _bytes_by_symbol() -> dict[str, int]:
    """Map symbols to bytes. Visible Latin-1 bytes represent themselves; the rest use code points from U+0100 up."""
    printable = {
        chr(byte): byte
        for byte in range(256)
        if chr(byte).isprintable() and chr(byte) != " "
    }
    non_printable = (byte for byte in range(256) if chr(byte) not in printable)
    return printable | {
        chr(256 + offset): byte for offset, byte in enumerate(non_printable)
    }


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    options = [spec.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    options += [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    options += [
        token.get(name)
        for token in spec["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    if any(options) or any(
        len(token["content"].encode()) > _MIN_MATCHING_TOKENS
        for token in spec["added_tokens"]
    ):
        return False
    merged_ids = (
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    )
    return all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
