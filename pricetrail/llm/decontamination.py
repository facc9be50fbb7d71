"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 pieces. Any match must contain at least one piece
unchanged, so exact piece lookup has no false negatives. The candidate window around each hit is
then verified with Myers's bit-parallel edit distance. Symbols are case-folded words without
punctuation, so reformatting costs nothing, and inserting, deleting or substituting a word costs one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, pmod, xxhash64

from pricetrail.llm.batches import (
    extend_hash,
    sizes_to_offsets,
    tokenize_alphanumeric,
    concat_ranges,
    run_starts,
    text_udf,
)
from pricetrail.operators.lookup import Lookup
from pricetrail.sources.scratch import checkpointed, checkpoint_with_metrics

# Longer pieces, which only occur at low error rates, are indexed by a prefix of this many words.
_ANCHOR_WORDS = 5
_PREFILTER_BITS = 24
_HITS_PER_BATCH = 500_000
_CHUNK_BYTES = 4 * 1024 * 1024
_MATCHES_TYPE = pa.list_(
    pa.struct({"digest": pa.int64(), "distance": pa.int32(), "words": pa.int32()})
)


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    error_rate: float = 0.2,
    min_words: int = 4,
    block_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item that it contains.

    Args:
        docs: The corpus. Null or empty texts never match; duplicate rows yield duplicate matches.
        items: The benchmark's ``item_id`` and ``text``. Rows are deduplicated.
        error_rate: Edits allowed per item word, with the total rounded down. Must be below 1.
        min_words: Shorter items (e.g. "yes", null or empty) are no evidence of leakage and are ignored.
        block_bytes: Approximate size of each broadcast block of the benchmark. The corpus is
            scanned once per block and is never shuffled.

    Returns:
        ``key_col``, ``item_id``, the minimum substring edit ``distance``, and ``item_words``.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    benchmark_df = items.where("text IS NOT NULL").select("item_id", "text").distinct()
    benchmark_df = benchmark_df.withColumn("digest", xxhash64("text"))
    benchmark_df, total_bytes = checkpoint_with_metrics(
        benchmark_df, "sum(octet_length(text))"
    )
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def search_block(block_index: int) -> DataFrame:
        block_df = benchmark_df.where(
            pmod("digest", lit(num_blocks)) == block_index
        ).select("digest", "text")
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            block_df.distinct().toArrow()
        )
        match_udf = text_udf(
            lambda: PieceIndex(broadcast_items.value, error_rate, min_words).matches,
            "array<struct<digest:bigint,distance:int,words:int>>",
            _CHUNK_BYTES,
        )
        doc_matches_df = docs.select(
            col(key_col).alias("key"), match_udf(col(text_col)).alias("matches")
        )
        block_matches_df = checkpointed(doc_matches_df.select("key", inline("matches")))
        broadcast_items.destroy()
        return block_matches_df

    matches_df = reduce(DataFrame.union, map(search_block, range(num_blocks))).join(
        benchmark_df.drop("text"), "digest"
    )
    return matches_df.select("key", "item_id", "distance", "words").toDF(
        key_col, "item_id", "distance", "item_words"
    )


def drop_contaminated(
    docs: DataFrame, matches: DataFrame, key_col: str = "doc_id"
) -> DataFrame:
    """Drop every row whose key appears in ``matches``, using a null-safe anti join."""
    contaminated_df = (
        Lookup.of(matches.select(key_col).distinct()).for_join().alias("leaked")
    )
    join_condition = col(f"docs.{key_col}").eqNullSafe(col(f"leaked.{key_col}"))
    return docs.alias("docs").join(contaminated_df, join_condition, "left_anti")


class PieceIndex:
    """Approximate-match index over the pieces of a block of items (``digest``, ``text``)."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        words = tokenize_alphanumeric(items["text"].combine_chunks())
        rate = Fraction(error_rate).limit_denominator()
        self._digests = items["digest"].to_numpy()
        self._symbols = words.hashes()
        self._offsets = words.offsets
        self._sizes = words.counts
        self._budgets = self._sizes * rate.numerator // rate.denominator
        self._masks = lru_cache(10_000)(self._masks_of)

        piece_counts = np.where(self._sizes >= max(min_words, 1), self._budgets + 1, 0)
        item_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
        piece_numbers = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        starts, ends = (
            (piece_numbers + side) * self._sizes[item_idx] // piece_counts[item_idx]
            for side in (0, 1)
        )
        anchor_lengths = np.minimum(ends - starts, _ANCHOR_WORDS)
        anchors = np.zeros(len(item_idx), np.uint64)
        for length, hashes in _iter_anchor_hashes(self._symbols):
            anchors[anchor_lengths == length] = hashes[
                (self._offsets[item_idx] + starts)[anchor_lengths == length]
            ]

        order = np.argsort(anchors)
        self._anchors = anchors[order]
        self._items = item_idx[order]
        self._starts = starts[order]
        self._lengths = set(anchor_lengths.tolist())
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[_prefilter_indices(anchors)] = True

    def matches(self, texts: pa.Array) -> pa.Array:
        """For each text, return the items that match a substring within their edit budget."""
        words = tokenize_alphanumeric(texts)
        symbols = words.hashes()
        min_distances: list[dict[int, int]] = [{} for _ in range(len(texts))]
        for text_idx, item_idx, start, end in self._stretches(symbols, words.offsets):
            item_length = int(self._sizes[item_idx])
            masks = self._masks(item_idx)
            max_distance = (
                min_distances[text_idx].get(item_idx, self._budgets[item_idx] + 1) - 1
            )
            window = symbols[start:end].tolist()
            if (
                max_distance >= 0
                and sum(map(masks.__contains__, window)) >= item_length - max_distance
            ):
                distance = min_substring_edit_distance(masks, item_length, window)
                if distance <= max_distance:
                    min_distances[text_idx][item_idx] = distance
        results = [
            [
                (self._digests[item_idx], distance, self._sizes[item_idx])
                for item_idx, distance in distances.items()
            ]
            for distances in min_distances
        ]
        return pa.array(results, _MATCHES_TYPE)

    def _stretches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield merged candidate windows around piece hits as (text index, item index, start, end)."""
        for length, hashes in _iter_anchor_hashes(symbols):
            if length not in self._lengths:
                continue
            positions = np.flatnonzero(self._sieve[_prefilter_indices(hashes)])
            first_hits = np.searchsorted(self._anchors, hashes[positions], "left")
            hit_counts = (
                np.searchsorted(self._anchors, hashes[positions], "right") - first_hits
            )
            batch_starts = run_starts(
                sizes_to_offsets(hit_counts)[:-1] // _HITS_PER_BATCH
            )
            for batch in np.split(np.arange(len(positions)), batch_starts[1:]):
                piece_idx = concat_ranges(first_hits[batch], hit_counts[batch])
                yield from self._around(
                    np.repeat(positions[batch], hit_counts[batch]), piece_idx, offsets
                )

    def _around(
        self, positions: np.ndarray, piece_idx: np.ndarray, offsets: np.ndarray
    ) -> list[list[int]]:
        order = np.lexsort(
            (positions - self._starts[piece_idx], self._items[piece_idx])
        )
        positions = positions[order]
        piece_idx = piece_idx[order]
        item_idx = self._items[piece_idx]
        aligned_starts = positions - self._starts[piece_idx]
        text_idx = np.searchsorted(offsets, positions, "right") - 1
        starts = np.maximum(aligned_starts - self._budgets[item_idx], offsets[text_idx])
        ends = np.minimum(
            aligned_starts + self._sizes[item_idx] + self._budgets[item_idx],
            offsets[text_idx + 1],
        )
        is_new_window = (
            (item_idx[1:] != item_idx[:-1])
            | (text_idx[1:] != text_idx[:-1])
            | (starts[1:] > ends[:-1])
        )
        first_hits = np.flatnonzero(
            np.concatenate([[len(positions) > 0], is_new_window])
        )
        merged = [
            text_idx[first_hits],
            item_idx[first_hits],
            starts[first_hits],
            np.maximum.reduceat(ends, first_hits),
        ]
        return np.stack(merged, axis=1).tolist()

    def _masks_of(self, item_idx: int) -> dict[int, int]:
        return build_symbol_masks(
            self._symbols[
                self._offsets[item_idx] : self._offsets[item_idx + 1]
            ].tolist()
        )


def build_symbol_masks(pattern: Sequence[int]) -> dict[int, int]:
    """Map each symbol in a pattern to a bitmask of its positions."""
    masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        masks[symbol] = masks.get(symbol, 0) | 1 << position
    return masks


def min_substring_edit_distance(
    masks: Mapping[int, int], pattern_length: int, text: Iterable[int]
) -> int:
    """Return the minimum edit distance between a pattern and any substring of the text.

    Uses Myers's algorithm (1999). One column of the distance matrix is stored as two bit vectors,
    marking the positive and negative vertical deltas between consecutive rows.
    """
    full_mask = (1 << pattern_length) - 1
    high_bit = 1 << (pattern_length - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = pattern_length
    min_distance = pattern_length
    for symbol in text:
        match_mask = masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance


def _iter_anchor_hashes(symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each anchor length with the hashes of the n-grams starting at each position."""
    hashes = symbols
    for length in range(1, _ANCHOR_WORDS + 1):
        yield length, hashes
        hashes = extend_hash(hashes[:-1], symbols[length:])


def _prefilter_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _PREFILTER_BITS)).view(np.int64)
