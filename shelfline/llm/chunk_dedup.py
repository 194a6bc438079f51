"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends wherever the hash is the minimum of `window`
neighbouring positions. Boundaries therefore depend only on nearby bytes: an insertion affects only the surrounding
chunks, and a passage is chunked the same way regardless of its position.

Short chunks often match by chance, so digests are compared across the corpus as *chains*: shingles made of a chunk and
the fewest following chunks needed to reach `min_span` bytes. A matching chain is one contiguous passage from one source.

The first and last chunks of a passage extend beyond it. Wherever the chains indicate a possible duplicate, *phrases*
(n-grams of `min_words` words) are compared as well, which locates the duplicate to the exact word. A phrase too short to
be guaranteed to contain a chain is a *short phrase* and is always compared. A text's *pieces* are its chains followed by
its short phrases, indexed in that order.

Each text is chunked once. After that, a bitmap filter limits the shuffle to texts that have a duplicate piece.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from shelfline.llm.batches import split_bytes, with_batch_columns
from shelfline.llm.columns import null_to_empty, unique_column_name, to_utf8_bytes
from shelfline.llm.occurrences import find_duplicate_occurrences
from shelfline.llm.sieve import BitmapFilter
from shelfline.sources.storage import materialized

# The gear hash is h = (h << 2) + gear[byte] in 32 bits, so it depends on the last 16 bytes.
_GEAR = np.array([xxh32_intdigest(bytes([byte])) for byte in range(256)], np.uint32)
_SHIFT, _HASHED_BYTES = 2, 16
# A chain's digest is a polynomial hash of its chunk digests. The base is odd so that it is invertible modulo 2**64.
_BASE = xxh3_64_intdigest(b"chain") | 1
_BASE_AND_INVERSE = np.array([[_BASE], [pow(_BASE, -1, 2**64)]], np.uint64)
_LAST_ID = 2**63 - 1
_CHUNKED = "lengths array<int>, digests array<long>, within array<struct<piece: int, later: boolean>>"
_SUSPECTS = """runs array<struct<start: int, end: int, later: boolean>>, phrases array<long>,
    unsettled array<struct<digest: long, start: int, end: int>>"""
_SPANS = "array<struct<start: long, end: long>>"
_RESULT = f"clean_text string, removed_spans {_SPANS}, removed_chars long, repeated_chars long"


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters and the minimum size of a duplicate passage.

    Chunks average about `window / 2` bytes, and consecutive duplicate chunks must cover `min_span` bytes to count.
    A duplicate of at least `min_words` words is detected in full, regardless of its length in bytes.
    """

    window: int = 64
    min_span: int = 120
    min_words: int = 51

    @property
    def sure_length(self) -> int:
        """Minimum length in bytes that guarantees a duplicate is detected, regardless of position or word count."""
        return self.min_span + 2 * self.window + _HASHED_BYTES


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the rolling hash at each byte. Each iteration doubles the number of bytes the hash covers."""
    hashes, width = _GEAR.take(data), 1
    while width < _HASHED_BYTES:
        hashes[width:] += hashes[:-width] << np.uint32(_SHIFT * width)
        width *= 2
    return hashes


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered += step
    return values


def chunk_bounds(text: bytes, window: int) -> np.ndarray:
    """Return the start offset of each chunk, followed by the length of the text."""
    if len(text) <= window:
        return np.unique([0, len(text)])
    hashes = gear_hashes(np.frombuffer(text, np.uint8)[:-1])
    padding = np.zeros(window - 1, np.uint32)
    window_minima = np.concatenate(
        [padding, _sliding_extreme(np.minimum, hashes, window), padding]
    )
    cut_points = np.flatnonzero(
        hashes == _sliding_extreme(np.maximum, window_minima, window)
    )
    # Periodic text is split at the same minimum in every period. A run of identical bytes is split only at its ends.
    in_run = (np.diff(cut_points) == 1) & (np.diff(hashes[cut_points]) == 0)
    if in_run.any():
        cut_points = cut_points[~(np.append(False, in_run) & np.append(in_run, False))]
    return np.concatenate([[0], cut_points + 1, [len(text)]])


def chunk_digests(text: bytes, bounds: np.ndarray) -> np.ndarray:
    """Hash each chunk in full. Chunks inside runs of the same byte share a digest, regardless of run length."""
    data = np.frombuffer(text, np.uint8)
    starts = bounds[:-1]
    chunks = split_bytes(data, bounds).to_numpy(zero_copy_only=False)
    digests = np.fromiter(map(xxh3_64_intdigest, chunks), np.uint64, len(chunks))
    for index in np.flatnonzero(
        (starts >= _HASHED_BYTES) & (data[starts] == data[starts - 1])
    ):
        segment = text[starts[index] - _HASHED_BYTES + 1 : bounds[index + 1]]
        if not segment.lstrip(segment[:1]):
            digests[index] = xxh3_64_intdigest(segment[:1], seed=1)
    return digests.view(np.int64)


def chain_bounds(bounds: np.ndarray, min_span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each chain's half-open chunk range, adding a longer chain if none reaches the end of the text."""
    chain_stops = bounds.searchsorted(bounds + min_span)
    chain_stops = chain_stops[chain_stops < len(bounds)]
    chain_starts = np.arange(len(chain_stops))
    if len(chain_stops) and chain_stops[-1] < len(bounds) - 1:
        return np.append(chain_starts, chain_starts[-1]), np.append(
            chain_stops, len(bounds) - 1
        )
    return chain_starts, chain_stops


def chain_digests(
    digests: np.ndarray, chain_starts: np.ndarray, chain_stops: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive, position-independent digest for each chain from its chunk digests."""
    powers, inverses = _BASE_AND_INVERSE.repeat(len(digests), axis=1).cumprod(axis=1)
    prefix_sums = np.zeros(len(digests) + 1, np.uint64)
    np.cumsum(digests.view(np.uint64) * powers, out=prefix_sums[1:])
    return (
        (prefix_sums[chain_stops] - prefix_sums[chain_starts]) * inverses[chain_starts]
    ).view(np.int64)


def _phrase_bounds(text: bytes, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of every n-gram of `num_words` words."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    word_bounds = np.flatnonzero(is_space[1:] != is_space[:-1])
    ends = word_bounds[2 * num_words - 1 :: 2]
    return word_bounds[: 2 * len(ends) : 2], ends


def _phrase_digests(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    phrases = map(text.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, phrases), np.uint64, len(starts)).view(
        np.int64
    )


def _core_chain_ranges(
    window: int,
    bounds: np.ndarray,
    chain_stops: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of chain indices in each phrase's core, the part whose chunking is independent of context."""
    core_starts = starts + window + _HASHED_BYTES
    core_ends = ends - window - 2
    # Exclude a run of identical bytes at the edge of a phrase, because the surrounding text can shift its boundary.
    lower = np.maximum(
        bounds.searchsorted(core_starts, "right") - 1,
        bounds.searchsorted(starts + _HASHED_BYTES, "right"),
    )
    max_stops = np.minimum(
        bounds.searchsorted(core_ends, "right"), bounds.searchsorted(ends - 1) - 1
    )
    upper = np.where(
        core_starts <= core_ends, chain_stops.searchsorted(max_stops, "right"), 0
    )
    return np.minimum(lower, upper), upper


def _find_internal_duplicates(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: digests that occur more than once, and occurrences after the first."""
    order = digests.argsort(kind="stable")
    matches = np.flatnonzero(digests[order[1:]] == digests[order[:-1]])
    is_duplicate, is_later = np.zeros((2, len(digests)), bool)
    is_duplicate[order[matches]] = is_later[order[matches + 1]] = True
    return is_duplicate | is_later, is_later


def _chunk_text(chunking: ChunkingConfig, text: bytes) -> tuple:
    """Return a text's chunk lengths, its piece digests, and the pieces duplicated within it."""
    bounds = chunk_bounds(text, chunking.window)
    chain_starts, chain_stops = chain_bounds(bounds, chunking.min_span)
    starts, ends = _phrase_bounds(text, chunking.min_words)
    is_short = np.equal(
        *_core_chain_ranges(chunking.window, bounds, chain_stops, starts, ends)
    )
    chain_hashes = chain_digests(chunk_digests(text, bounds), chain_starts, chain_stops)
    digests = np.concatenate(
        [chain_hashes, _phrase_digests(text, starts[is_short], ends[is_short])]
    )
    is_duplicate, is_later = _find_internal_duplicates(digests)
    internal_duplicates = list(
        zip(np.flatnonzero(is_duplicate).tolist(), is_later[is_duplicate].tolist())
    )
    return np.diff(bounds).astype(np.int32), digests, internal_duplicates


def _chunk_batch(chunking: ChunkingConfig, texts: pa.Array) -> list[tuple]:
    return list(zip(*(_chunk_text(chunking, text) for text in texts.to_pylist())))


def _snap_to_boundary(text: bytes, offset: int, direction: int, max_shift: int) -> int:
    """Move a span endpoint inward to a whitespace boundary, falling back to a UTF-8 character boundary."""
    for position in range(offset, offset + direction * max_shift, direction):
        if position in (0, len(text)) or text[position - 1 : position].isspace():
            return position
    while offset < len(text) and text[offset] & 0xC0 == 0x80:
        offset += direction
    return offset


def _chains_to_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray, max_shift: int
) -> list[tuple[int, int]]:
    """Merge sorted chains into byte spans, trimming each end by up to `max_shift` to avoid splitting words."""
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    merged = zip(
        np.append(starts[:1], starts[gaps + 1]).tolist(),
        np.append(ends[gaps], ends[-1:]).tolist(),
    )
    spans = (
        (
            _snap_to_boundary(text, start, 1, max_shift),
            _snap_to_boundary(text, end, -1, max_shift),
        )
        for start, end in merged
    )
    return [(start, end) for start, end in spans if start < end]


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort the spans and merge those that overlap or are adjacent."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _candidate_phrase_mask(
    piece_ids: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return a mask of phrases that have at least one core chain and all core chains in the sorted `piece_ids`."""
    return (lower < upper) & (
        piece_ids.searchsorted(upper) - piece_ids.searchsorted(lower) == upper - lower
    )


def _uncovered_phrase_mask(
    runs: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a mask of phrases that are not fully contained in any of the sorted runs."""
    run_starts, run_ends = np.array([(0, 0), *runs]).T
    return ends > run_ends[run_starts.searchsorted(starts, "right") - 1]


def _find_candidates(
    chunking: ChunkingConfig,
    text: bytes,
    lengths: np.ndarray,
    shared: np.ndarray,
    seen: np.ndarray,
) -> tuple:
    """Return a text's duplicate runs, the digests of candidate phrases they resolve, and the unresolved candidates."""
    bounds = np.append(0, lengths.cumsum())
    chain_starts, chain_stops = chain_bounds(bounds, chunking.min_span)
    starts, ends = _phrase_bounds(text, chunking.min_words)
    lower, upper = _core_chain_ranges(
        chunking.window, bounds, chain_stops, starts, ends
    )
    short_phrases = np.flatnonzero(lower == upper)
    candidates = np.flatnonzero(_candidate_phrase_mask(shared, lower, upper))
    digests = _phrase_digests(text, starts[candidates], ends[candidates])
    # Include the trailing whitespace character in each phrase, as runs do.
    padded_ends = np.minimum(ends + 1, len(text))
    runs = []
    is_unresolved = np.zeros(len(starts), bool)
    for is_later, piece_ids, internal_mask in zip(
        (False, True), (shared, seen), _find_internal_duplicates(digests)
    ):
        chain_ids = piece_ids[piece_ids < len(chain_stops)]
        phrase_ids = piece_ids[piece_ids >= len(chain_stops)] - len(chain_stops)
        spans = _chains_to_spans(
            text,
            bounds[chain_starts[chain_ids]],
            bounds[chain_stops[chain_ids]],
            chunking.min_span // 4,
        )
        confirmed = np.append(short_phrases[phrase_ids], candidates[internal_mask])
        confirmed = confirmed[
            _uncovered_phrase_mask(spans, starts[confirmed], ends[confirmed])
        ]
        spans = _merge_spans(
            [*spans, *zip(starts[confirmed].tolist(), padded_ends[confirmed].tolist())]
        )
        runs += [(*span, is_later) for span in spans]
        is_unresolved |= _candidate_phrase_mask(
            piece_ids, lower, upper
        ) & _uncovered_phrase_mask(spans, starts, ends)
    unresolved = zip(
        digests[is_unresolved[candidates]].tolist(),
        starts[is_unresolved].tolist(),
        padded_ends[is_unresolved].tolist(),
    )
    return runs, np.unique(digests[~is_unresolved[candidates]]), list(unresolved)


def _find_candidates_batch(chunking: ChunkingConfig, *columns: pa.Array) -> list[tuple]:
    rows = zip(*(column.to_numpy(zero_copy_only=False) for column in columns))
    return list(zip(*(_find_candidates(chunking, *row) for row in rows)))


def _to_code_point_spans(text: bytes, spans: Iterable[dict]) -> list[tuple[int, int]]:
    """Merge byte spans and convert them to code point offsets."""
    char_spans, byte_offset, char_offset = [], 0, 0
    for start, end in _merge_spans((span["start"], span["end"]) for span in spans):
        char_start = char_offset + len(text[byte_offset:start].decode())
        byte_offset = end
        char_offset = char_start + len(text[start:end].decode())
        char_spans.append((char_start, char_offset))
    return char_spans


def _remove_spans(text: bytes, spans: list[dict] | None) -> tuple:
    if not spans:
        return text, [], 0, 0
    duplicate_spans = _to_code_point_spans(text, spans)
    removed_spans = _to_code_point_spans(
        text, (span for span in spans if span["later"])
    )
    decoded = text.decode()
    offsets = [0, *(offset for span in removed_spans for offset in span), len(decoded)]
    clean_text = "".join(
        decoded[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return (
        clean_text,
        removed_spans,
        len(decoded) - len(clean_text),
        sum(end - start for start, end in duplicate_spans),
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> list[tuple]:
    return list(zip(*map(_remove_spans, texts.to_pylist(), spans.to_pylist())))


def _document_key(doc_id: str, text: str) -> Column:
    """Build the key that orders a row in the corpus. The text hash distinguishes different rows with the same id."""
    sort_id = coalesce(col(doc_id).cast("long"), lit(_LAST_ID))
    return struct(
        sort_id.alias("place"), xxhash64(null_to_empty(text)).alias("variant")
    )


def _texts(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    return documents.select(
        _document_key(doc_id, text).alias("document"), to_utf8_bytes(text).alias("data")
    )


def chunk_documents(
    documents: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Materialize each `document` with its chunk `lengths`, piece `digests` and internal duplicates (`within`)."""
    texts = _texts(documents, doc_id, text)
    chunked = with_batch_columns(
        texts, _CHUNKED, partial(_chunk_batch, chunking), col("data")
    )
    return materialized(chunked.drop("data"))


def find_duplicate_pieces(chunked: DataFrame) -> DataFrame:
    """Return each `document` that has pieces duplicated under other ids or within its own text.

    `shared` lists those pieces and `seen_before` the ones with an earlier occurrence, both as sorted indices.
    Duplicate rows are collapsed, so array size is bounded by the number of pieces in one text.
    """
    cross_document = find_duplicate_occurrences(
        chunked.select("document.*", posexplode("digests").alias("piece", "digest"))
    )
    return (
        chunked.select("document", inline("within"))
        .union(cross_document.select(struct("place", "variant"), "piece", "later"))
        .groupBy("document")
        .agg(
            sort_array(collect_set("piece")).alias("shared"),
            sort_array(collect_set(when(col("later"), col("piece")))).alias(
                "seen_before"
            ),
        )
    )


def _find_duplicate_spans(
    chunking: ChunkingConfig, texts: DataFrame, lengths: DataFrame, pieces: DataFrame
) -> DataFrame:
    """Return duplicate byte `spans` per `document`. Spans may overlap; all but first occurrences are flagged `later`."""
    # Each task deduplicates its rows before the shuffle, which the join then reuses, so there are no hot keys.
    # Joining on the struct would cast the key to its stored type and shuffle the texts again.
    join_keys = ["place", "variant"]
    texts, lengths, pieces = (
        df.select("*", "document.*").drop("document") for df in (texts, lengths, pieces)
    )
    joined = (
        texts.dropDuplicates(join_keys)
        .join(lengths.dropDuplicates(join_keys), join_keys)
        .join(pieces, join_keys)
    )
    input_cols = map(col, ("data", "lengths", "shared", "seen_before"))
    with_candidates = with_batch_columns(
        joined, _SUSPECTS, partial(_find_candidates_batch, chunking), *input_cols
    )
    candidates = materialized(
        with_candidates.select(
            struct(join_keys).alias("document"), "runs", "phrases", "unsettled"
        )
    )
    # A resolved phrase needs no lookup, but may be the first occurrence of a phrase that is unresolved elsewhere.
    resolved = candidates.select("document.place", explode("phrases").alias("digest"))
    phrases = candidates.select("document.*", inline("unsettled")).unionByName(
        resolved, allowMissingColumns=True
    )
    duplicate_phrases = find_duplicate_occurrences(phrases).filter(
        col("start").isNotNull()
    )
    return (
        candidates.select("document", inline("runs"))
        .union(
            duplicate_phrases.select(
                struct("place", "variant"), "start", "end", "later"
            )
        )
        .groupBy("document")
        .agg(collect_set(struct("start", "end", "later")).alias("spans"))
    )


def remove_duplicate_passages(
    documents: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove duplicate passages, keeping the first occurrence by document id and then by position.

    Adds `clean_text`, `removed_spans` (zero-based code point offsets, end exclusive), `removed_chars`, and
    `repeated_chars`, which also counts first occurrences. A passage of at least `min_words` words is removed in full;
    a shorter one may leave a few words at either end. Texts are compared byte for byte using 64-bit digests.
    A long run of one word or line duplicates itself, so even its first occurrence is reduced to about one repetition.
    Removed text is always part of `min_span` bytes or `min_words` words that occur contiguously earlier, ignoring the
    length of runs of identical bytes. Short boilerplate lines are therefore kept when they appear in a new order.

    All rows are preserved, and empty input is allowed. Null text is treated as empty and null ids sort last. Rows with
    the same id are not deduplicated against each other.
    """
    chunked = chunk_documents(documents, chunking, doc_id, text)
    pieces = materialized(find_duplicate_pieces(chunked))
    doc_key = _document_key(doc_id, text)
    bitmap_filter = BitmapFilter(pieces, xxhash64("document"))
    candidates = bitmap_filter.passing(documents, xxhash64(doc_key))
    lengths = bitmap_filter.passing(
        chunked.select("document", "lengths"), xxhash64("document")
    )
    # Materialized spans are a plain scan of known size, so Spark can split join skew from heavily duplicated rows.
    spans = materialized(
        _find_duplicate_spans(
            chunking, _texts(candidates, doc_id, text), lengths, pieces
        )
    )

    match_col = unique_column_name(documents, "_found")
    zero = lit(0).cast("long")
    joined = candidates.join(
        spans.select(struct("*").alias(match_col)),
        doc_key == col(match_col)["document"],
        "left",
    )
    cleaned = with_batch_columns(
        joined,
        _RESULT,
        _remove_spans_batch,
        to_utf8_bytes(text),
        col(match_col)["spans"],
    ).drop(match_col)
    default_cols = {
        "clean_text": to_utf8_bytes(text).cast("string"),
        "removed_spans": array().cast(_SPANS),
        "removed_chars": zero,
        "repeated_chars": zero,
    }
    return cleaned.union(
        bitmap_filter.held_back(documents, xxhash64(doc_key)).withColumns(default_cols)
    )
