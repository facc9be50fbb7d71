"""Task-side text utilities: size-bounded chunking, tokenization and hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

CHUNK_BYTES = 2 * 1024 * 1024

_NON_WORD_PATTERN = regex.compile(r"[^\p{L}\p{M}\p{N}\n]+")
_CJK_CHAR_PATTERN = regex.compile(r"[\u3040-\u30ff\u3400-\u9fff]")


def text_udf(
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF of SQL type ``return_type`` that processes whole texts in chunks.

    ``func_factory`` is called once per task and returns the function to apply to each chunk.
    Null texts are passed as empty strings.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = None
        for texts in batches:
            process_chunk = process_chunk or func_factory()
            yield from map(process_chunk, chunks(texts, chunk_bytes))

    # Marked as nondeterministic only to stop Spark from duplicating the call in a filter.
    return arrow_udf(apply, return_type).asNondeterministic()


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, each at most ``chunk_bytes`` plus one text."""
    texts = texts.cast(pa.string()).fill_null("")
    sizes = pc.binary_length(texts).to_numpy()
    starts = run_starts((np.cumsum(sizes) - sizes) // chunk_bytes)
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word of each text, stable across tasks."""
        distinct_hashes = map(xxhash.xxh3_64_intdigest, map(str.encode, self.distinct))
        return np.fromiter(distinct_hashes, np.uint64, len(self.distinct))[self.codes]


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = (
        tokens if non_empty.all() else tokens.filter(non_empty)
    ).dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return TokenizedTexts(
        distinct,
        encoded.indices.to_numpy(),
        sizes_to_offsets(non_empty)[token_lists.offsets.to_numpy()],
    )


def tokenize_alphanumeric(texts: pa.Array) -> TokenizedTexts:
    """Split texts into case-folded alphanumeric words. Each Chinese or Japanese character is a word."""
    raw_tokens = tokenize_whitespace(texts)
    normalized = unicodedata.normalize(
        "NFKC", "\n".join(raw_tokens.distinct)
    ).casefold()
    normalized = _CJK_CHAR_PATTERN.sub(
        r" \g<0> ", _NON_WORD_PATTERN.sub(" ", normalized)
    )
    subtokens = tokenize_whitespace(
        pc.split_pattern(pa.array([normalized]), "\n").flatten()
    )
    sizes = subtokens.counts[raw_tokens.codes]
    codes = subtokens.codes[concat_ranges(subtokens.offsets[raw_tokens.codes], sizes)]
    return TokenizedTexts(
        subtokens.distinct, codes, sizes_to_offsets(sizes)[raw_tokens.offsets]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hash(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend the hash of each word sequence by one word."""
    return (prefix_hashes ^ (prefix_hashes >> 29)) * np.uint64(
        0x9E3779B97F4A7C15
    ) + word_hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
