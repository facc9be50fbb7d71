"""Task-local operations on word shingle sets: sketches, lossless pair filtering and exact overlap.

Shingles are stored as 64-bit hashes, so results are exact barring a collision within a comparison.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricetrail.llm.batches import (
    chunks,
    extend_hash,
    list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
    tokenize_whitespace,
)

MINHASH_SIGNATURE_SIZE = 128
SKETCH_TYPE = "struct<size:bigint,digest:binary,tokens:array<smallint>,parity:binary>"
CANDIDATE_PAIR_SCHEMA = "tile bigint, id bigint, other bigint, has_more boolean"
LINK_SCHEMA = "id bigint, other bigint"

# Parity bitmap length is a power of two, about four bits per shingle, clamped to these exponents.
_PARITY_LOG2_BOUNDS = (7, 19)

# Shingles in more texts than this threshold are counted by blockwise matrix multiplication.
_RARE_SHINGLE_THRESHOLD = 32
_SHINGLES_PER_BLOCK = 2048


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as a flat array with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words produces one shingle, and a text with no words produces none.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    hashes = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    shingles = hashes[shingle_starts]
    for step in range(1, width):
        positions = shingle_starts + step
        shingles = extend_hash(
            shingles, hashes.take(positions, mode="clip") * (positions < text_ends)
        )
    shingles = mix64(shingles)
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.append(np.diff(shingles, prepend=np.uint64(0)) != 0, True)
    is_new[offsets] = True
    return shingles[is_new[:-1]], sizes_to_offsets(is_new[:-1])[offsets]


def sketches(texts: pa.Array, width: int) -> pa.StructArray:
    """Compute the size, digest, MinHash signature and parity bitmap of each text's shingle set."""
    shingles, offsets = shingle_sets(texts, width)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end]) for start, end in pairwise(offsets)
    ]
    fields = [
        np.diff(offsets),
        pa.array(digests, pa.binary()),
        _minhash_signatures(shingles, offsets),
        _parity_bitmaps(shingles, offsets),
    ]
    return pa.StructArray.from_arrays(fields, ["size", "digest", "tokens", "parity"])


def are_similar(
    left: pa.Array, right: pa.Array, width: int, threshold: Fraction
) -> pa.Array:
    """Return whether each text pair's exact Jaccard similarity is at least ``threshold``."""
    shingles, offsets = shingle_sets(pa.concat_arrays([left, right]), width)
    sets = np.split(shingles, offsets[1:-1])
    results = []
    for left_set, right_set in zip(sets, sets[len(left) :]):
        overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
        results.append(
            overlap > 0
            and overlap >= threshold * (len(left_set) + len(right_set) - overlap)
        )
    return pa.array(results[: len(left)], pa.bool_())


def spanning_links(tile: pa.Table, width: int, threshold: Fraction) -> pa.Table:
    """Return spanning forest edges that connect each ``component`` to those with similar ``text``.

    All pairs are compared on their full shingle sets, but there are fewer edges than components.
    """
    numerator, denominator = threshold.as_integer_ratio()
    sets = [
        shingle_sets(texts, width) for texts in chunks(tile["text"].combine_chunks())
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
    overlaps = _intersection_size_matrix(
        np.concatenate([shingles for shingles, _ in sets]), sizes
    )
    components = tile["component"].to_numpy().copy()
    source_ids = []
    target_ids = []
    for i in np.flatnonzero(sizes):
        remaining = slice(i + 1, None)
        overlap = overlaps[i, remaining].astype(np.int64)
        is_similar = (
            overlap * denominator >= (sizes[i] + sizes[remaining] - overlap) * numerator
        )
        neighbours = np.unique(
            components[remaining][is_similar & (components[remaining] != components[i])]
        )
        if len(neighbours):
            source_ids += [components[i]] * len(neighbours)
            target_ids += neighbours.tolist()
            components[np.isin(components, neighbours)] = components[i]
    return pa.table(
        {
            "id": pa.array(source_ids, pa.int64()),
            "other": pa.array(target_ids, pa.int64()),
        }
    )


def _intersection_size_matrix(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a matrix with the pairwise set intersection sizes above its diagonal."""
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = run_starts(shingles[order])
    doc_freq = np.diff(starts, append=len(order))
    overlaps = np.zeros((len(sizes), len(sizes)), np.int32)
    is_rare = doc_freq <= _RARE_SHINGLE_THRESHOLD

    shared = np.flatnonzero(is_rare)
    for step in range(1, _RARE_SHINGLE_THRESHOLD):
        shared = shared[doc_freq[shared] > step]
        positions = concat_ranges(starts[shared], doc_freq[shared] - step)
        np.add.at(overlaps, (set_ids[positions], set_ids[positions + step]), 1)

    frequent = np.flatnonzero(~is_rare)
    for block_start in range(0, len(frequent), _SHINGLES_PER_BLOCK):
        block = frequent[block_start : block_start + _SHINGLES_PER_BLOCK]
        incidence = np.zeros((len(sizes), len(block)), np.float32)
        columns = np.repeat(np.arange(len(block)), doc_freq[block])
        incidence[set_ids[concat_ranges(starts[block], doc_freq[block])], columns] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def propose_links(
    batches: Iterable[pa.RecordBatch], threshold: Fraction, partners: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs by comparing all ``members`` of a ``tile`` on size and parity bitmap.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference: the filter has no false negatives. Each member emits its
    first ``partners`` candidates from other components, with ``has_more`` marking truncation. Pairs
    that share any of their ``pools`` are skipped because they have already been compared.
    """
    for batch in batches:
        member_lists = batch["members"]
        fields = (
            field.to_numpy(zero_copy_only=False)
            for field in member_lists.flatten().flatten()
        )
        members = [
            (
                key,
                component,
                set(pools),
                size,
                8 * len(parity),
                int.from_bytes(parity, "little"),
            )
            for key, component, pools, size, parity in zip(
                *(field.tolist() for field in fields)
            )
        ]
        tile_bounds = pairwise(
            sizes_to_offsets(member_lists.value_lengths().to_numpy())
        )
        candidates = [
            (tile, *candidate)
            for tile, (start, end) in zip(batch["tile"].to_pylist(), tile_bounds)
            for candidate in _proposals(sorted(members[start:end]), threshold, partners)
        ]
        if candidates:
            yield pa.record_batch(
                list(zip(*candidates)), ["tile", "id", "other", "has_more"]
            )


def _proposals(
    members: list[tuple], threshold: Fraction, partners: int
) -> Iterator[tuple]:
    numerator, denominator = threshold.as_integer_ratio()
    for key, component, pools, size, bits, parity in members:
        min_size, max_size = (
            -(-size * numerator // denominator),
            size * denominator // numerator,
        )
        candidates = (
            other_key
            for other_key, other_component, other_pools, other_size, other_bits, other_parity in members
            if min_size <= other_size <= max_size
            and other_component != component
            and pools.isdisjoint(other_pools)
            and _folded_hamming_distance(parity ^ other_parity, bits, other_bits)
            * (denominator + numerator)
            <= (size + other_size) * (denominator - numerator)
        )
        matches = list(islice(candidates, partners + 1))
        yield from (
            (key, other_key, len(matches) > partners)
            for other_key in matches[:partners]
        )


def _folded_hamming_distance(xor_bitmap: int, bits: int, other_bits: int) -> int:
    """Count the set bits in the XOR of two bitmaps after folding it to the shorter length."""
    if bits < other_bits:
        bits, other_bits = other_bits, bits
    while bits > other_bits:
        bits //= 2
        xor_bitmap = (xor_bitmap >> bits) ^ (xor_bitmap & (1 << bits) - 1)
    return xor_bitmap.bit_count()


def _minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Compute each set's MinHash signature, keeping the low 16 bits of each minimum."""
    is_nonempty = np.diff(offsets) > 0
    values = shingles.astype(np.uint32)
    starts = offsets[:-1][is_nonempty]
    multipliers = (
        mix64(np.arange(1, MINHASH_SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    signatures = np.zeros((len(is_nonempty), MINHASH_SIGNATURE_SIZE), np.int16)
    for i, multiplier in enumerate(multipliers):
        signatures[is_nonempty, i] = np.minimum.reduceat(values * multiplier, starts)
    return list_array(
        np.arange(len(offsets)) * MINHASH_SIGNATURE_SIZE, signatures.ravel()
    )


def _parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    sizes = np.diff(offsets)
    bits = 1 << np.clip(np.ceil(np.log2(3 * sizes + 1)), *_PARITY_LOG2_BOUNDS).astype(
        np.int64
    )
    starts = sizes_to_offsets(bits)
    positions = (shingles >> 32).view(np.int64) % np.repeat(bits, sizes)
    positions += np.repeat(starts[:-1], sizes)
    packed = np.packbits(
        np.bincount(positions, minlength=starts[-1]) & 1, bitorder="little"
    )
    return pa.array(
        [bitmap.tobytes() for bitmap in np.split(packed, starts[1:-1] // 8)],
        pa.binary(),
    )
