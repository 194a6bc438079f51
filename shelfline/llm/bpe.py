"""Byte-level byte-pair encoding (BPE) and decoding with a given vocabulary.

Lookup has two tiers. A minimal perfect hash resolves pre-tokens that are already in the vocabulary. The rest are
merged from single bytes, using a linked list of parts and a min-heap of adjacent pairs ordered by rank.
"""

import base64
import os
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfline.llm.batches import split_bytes, flatten_to_bytes, with_batch_columns
from shelfline.llm.columns import to_utf8_bytes
from shelfline.llm.perfect_hash import PerfectHash
from shelfline.llm.pretokens import SPLIT_PATTERN, Splitter, make_splitter
from shelfline.sources.storage import read_marker

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Per-task merge cache limits: number of entries and bytes per pre-token. Uncached pre-tokens are merged again on reuse.
_REMEMBERED, _REMEMBERED_BYTES = 400_000, 64


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token to rank (also its token id), and the regex that splits text into pre-tokens."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line, by default from the local `TOKENIZER_DIR`."""
        path = path or "file:" + os.path.abspath(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = [
            line.split() for line in read_marker(spark, path).splitlines() if line
        ]
        if not entries:
            raise FileNotFoundError(f"There are no ranks at {path}")
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def merge_bytes(pretoken: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Apply BPE merges in O(n log n), lowest rank first and leftmost on ties, and return the token ids."""
    size, get_rank = len(pretoken), ranks.get
    # Parts are indexed by their start offset. `pair_ranks` holds the rank of each part merged with the next one.
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))
    pair_ranks = [get_rank(pretoken[pos : pos + 2]) for pos in range(size - 1)]
    heap = [
        rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
    ]
    pair_ranks.append(None)
    heapify(heap)
    while heap:
        entry = heappop(heap)
        pos = entry % size
        if pair_ranks[pos] != entry // size:
            continue
        right = next_pos[pos]
        end = next_pos[pos] = next_pos[right]
        prev_pos[end] = pos
        pair_ranks[right] = None
        rank = pair_ranks[pos] = (
            get_rank(pretoken[pos : next_pos[end]]) if end < size else None
        )
        if rank is not None:
            heappush(heap, rank * size + pos)
        if pos:
            left = prev_pos[pos]
            rank = pair_ranks[left] = get_rank(pretoken[left:end])
            if rank is not None:
                heappush(heap, rank * size + left)
    token_ids, pos = [], 0
    while pos < size:
        end = next_pos[pos]
        token_ids.append(ranks[pretoken[pos:end]])
        pos = end
    return tuple(token_ids)


class _Encoder:
    """Encodes batches of texts, looking up each distinct pre-token once per batch."""

    def __init__(self, ranks: dict[bytes, int], splitter: Splitter):
        tokens = list(ranks)
        self.ranks = ranks
        self.split = splitter
        self.table = PerfectHash.of(tokens)
        slot_order = np.argsort(self.table.slots(tokens))
        self.slot_tokens = pa.array(tokens, pa.large_binary()).take(slot_order)
        self.slot_ids = pa.array(
            [[rank] for rank in ranks.values()], pa.list_(pa.int32())
        ).take(slot_order)
        self.remembered: dict[bytes, tuple[int, ...]] = {}

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        pretokens, text_offsets = self.split(texts)
        dict_encoded = pretokens.dictionary_encode()
        token_ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return [
            pa.ListArray.from_arrays(
                token_ids.offsets.take(text_offsets), token_ids.values
            )
        ]

    def _look_up(self, pretokens: pa.Array) -> pa.ListArray:
        keys = pretokens.to_numpy(zero_copy_only=False)
        indices = self.table.slots(keys)
        is_miss = pc.not_equal(self.slot_tokens.take(indices), pretokens).to_numpy(
            zero_copy_only=False
        )
        get_cached = self.remembered.get
        merged_ids = pa.array(
            [get_cached(key) or self._merge(key) for key in keys[is_miss]],
            self.slot_ids.type,
        )
        indices[is_miss] = len(self.slot_ids) + np.arange(len(merged_ids))
        return pa.concat_arrays([self.slot_ids, merged_ids]).take(indices)

    def _merge(self, pretoken: bytes) -> tuple[int, ...]:
        token_ids = merge_bytes(pretoken, self.ranks)
        if len(pretoken) <= _REMEMBERED_BYTES and len(self.remembered) < _REMEMBERED:
            self.remembered[pretoken] = token_ids
        return token_ids


class _Decoder:
    """Decodes batches of token id lists to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.unknown = max(tokens_by_rank) + 1
        self.tokens = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self.unknown + 1)],
            pa.large_binary(),
        )
        self.known = np.array(
            [rank in tokens_by_rank for rank in range(self.unknown + 1)]
        )

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        token_ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        token_ids = np.where(
            (token_ids < 0) | (token_ids > self.unknown), self.unknown, token_ids
        )
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        is_valid = np.array(id_lists.is_valid())
        is_valid[
            np.searchsorted(
                end_offsets, np.flatnonzero(~self.known[token_ids]), side="right"
            )
        ] = False
        data, byte_offsets = flatten_to_bytes(self.tokens.take(token_ids))
        return [
            pc.if_else(
                is_valid,
                split_bytes(data, byte_offsets[np.append(0, end_offsets)]),
                None,
            )
        ]


def encode(
    documents_df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Tokenize each full text into a `token_ids` column, without a shuffle. Special tokens are treated as plain text.

    A null or empty text produces an empty array. Rows are encoded independently, so duplicates are preserved and
    empty input produces empty output.
    """
    encoder = _Encoder(vocabulary.ranks, make_splitter(vocabulary.pattern))
    return with_batch_columns(
        documents_df, "token_ids array<int>", encoder, to_utf8_bytes(text)
    )


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary `decoded` column, which is null if the array is null or has a null or unknown id."""
    return with_batch_columns(
        encoded_df, "decoded binary", _Decoder(vocabulary.ranks), col(ids_col)
    )


def round_trip(
    documents_df: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add `token_ids` (see `encode`) and their `decoded` bytes in one UDF, so each task needs only one Python worker."""
    encoder = _Encoder(vocabulary.ranks, make_splitter(vocabulary.pattern))
    decoder = _Decoder(vocabulary.ranks)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        [token_ids] = encoder(texts)
        return [token_ids, *decoder(token_ids)]

    return with_batch_columns(
        documents_df,
        "token_ids array<int>, decoded binary",
        encode_and_decode,
        to_utf8_bytes(text),
    )
