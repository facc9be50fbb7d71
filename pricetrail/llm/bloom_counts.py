"""Task-side n-gram counting: key hashing, count aggregation and a log-frequency Bloom filter.

A count c is quantized to its *level*, the bit length of c, and the n-gram is inserted once for each
level up to its own (Talbot and Osborne, 2007). A lookup probes successive levels until the first
miss. It can therefore overestimate, with each extra level less likely, but never underestimates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricetrail.llm.batches import (
    extend_hash,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    tokenize_whitespace,
)

MAX_ORDER = 8

# Number of 64-bit cells per block (one cache line). All probes for an n-gram hit the same block.
BLOCK_CELLS = 8

_BITS_PER_PROBE = 5
_BEGIN, _END = np.uint64(1), np.uint64(2)


def ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of the n-grams ending at each token, and each text's token offsets.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token.
    Column ``n - 1`` holds the n-grams; that index is also stored in each key's three lowest bits.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    offsets = sizes_to_offsets(words.counts + 1)
    tokens = np.full(offsets[-1], _END)
    tokens[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    keys = np.empty((len(tokens), order), np.uint64)
    ngram_hashes = tokens
    padding_hash = np.array([_BEGIN])
    for column in range(order):
        keys[:, column] = mix64(ngram_hashes) >> 3 << 3 | column
        contexts = np.roll(ngram_hashes, 1)
        contexts[offsets[:-1]] = padding_hash
        ngram_hashes = extend_hash(contexts, tokens)
        padding_hash = extend_hash(padding_hash, _BEGIN)
    return keys, offsets


def is_unigram(keys: np.ndarray) -> np.ndarray:
    return keys & (MAX_ORDER - 1) == 0


def aggregate_counts(
    batches: Iterable[tuple[np.ndarray, np.ndarray]], flush_threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum (keys, counts) by key into sorted batches, flushing above ``flush_threshold`` keys."""
    buffer, buffered_size, merged_size = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += len(batch[0])
        if buffered_size > max(2 * merged_size, 1_500_000):
            buffer = [_merge_counts(buffer)]
            buffered_size = merged_size = len(buffer[0][0])
            if buffered_size > flush_threshold:
                yield buffer.pop()
                buffered_size = merged_size = 0
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(
    batches: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*batches))
    sort_indices = np.argsort(keys, kind="stable")
    starts = run_starts(keys[sort_indices])
    return keys[sort_indices[starts]], np.add.reduceat(counts[sort_indices], starts)


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range."""
    return np.append(0, 1.5 * 2.0 ** np.arange(63) - 0.5)[levels]


def get_slice_indices(keys: np.ndarray, slices: int) -> np.ndarray:
    """Return each key's filter slice index. The mapping preserves key order."""
    return ((keys >> 32) * np.uint64(slices) >> 32).view(np.int64)


def get_block_indices(keys: np.ndarray, num_blocks: np.ndarray | int) -> np.ndarray:
    """Return each key's block index within a slice of ``num_blocks`` blocks."""
    return (keys & 0xFFFFFFFF).view(np.int64) * num_blocks >> 32


def build_filter_slice(
    keys: np.ndarray, levels: np.ndarray, bits_per_level: int
) -> np.ndarray:
    """Build the cells of a Bloom filter slice sized to fit the given keys."""
    num_blocks = int(levels.sum()) * bits_per_level // (64 * BLOCK_CELLS) + 1
    cells, block_starts = (
        np.zeros(num_blocks * BLOCK_CELLS, np.uint64),
        get_block_indices(keys, num_blocks) * BLOCK_CELLS,
    )
    for level in range(1, levels.max(initial=0) + 1):
        keys, block_starts, levels = (
            values[levels >= level] for values in (keys, block_starts, levels)
        )
        cell_offsets, masks = _get_probe_masks(keys, level)
        np.bitwise_or.at(cells, block_starts + cell_offsets, masks)
    return cells


def lookup_levels(
    cells: np.ndarray, block_indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level, given the index of its block in ``cells``."""
    levels = np.zeros(len(keys), np.int8)
    active = np.arange(len(keys))
    for level in range(1, 64):
        cell_offsets, masks = _get_probe_masks(keys[active], level)
        active = active[
            cells[block_indices[active] * BLOCK_CELLS + cell_offsets] & masks == masks
        ]
        if not len(active):
            break
        levels[active] = level
    return levels


def _get_probe_masks(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell offset within its block and its bitmask for the given level."""
    hashes = mix64(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return (hashes >> 32).view(np.int64) % BLOCK_CELLS, masks
