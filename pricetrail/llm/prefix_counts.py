"""Compute exact SentencePiece token counts for every prefix of a text using dynamic programming.

A BPE token sequence is the encoding of its text if and only if every adjacent pair is unchanged
when re-encoded on its own. Each prefix therefore has exactly one final token that is compatible
with the final token of the text before it, and its count is that text's count plus one. Once the
counts are stored, truncation and token budget checks are array lookups.
"""

from __future__ import annotations

from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    lit,
    transform,
    when,
)

from pricetrail.llm.batches import list_array, sizes_to_offsets, concat_ranges, text_udf

_SPACE_MARKER = "\u2581"
_CHUNK_BYTES = 4 * 1024 * 1024
_PAIR_CACHE_SIZE = 250_000


def with_prefix_counts(
    docs: DataFrame,
    model: bytes,
    text_col: str = "text",
    output_col: str = "prefix_tokens",
) -> DataFrame:
    """Add an array column whose element n is the token count of the text's first n characters.

    ``model`` is a serialised SentencePiece BPE model; see :class:`PrefixCounter`. BOS and EOS
    tokens are not counted. Null or empty text gives ``[0]``. An existing ``output_col`` is replaced.
    """
    PrefixCounter(model)
    count_udf = text_udf(lambda: PrefixCounter(model).count, "array<int>", _CHUNK_BYTES)
    return docs.withColumn(output_col, count_udf(col(text_col)))


def token_count(prefix_tokens: Column, num_chars: Column | None = None) -> Column:
    """Return the token count of the text, limited to its first ``num_chars`` characters if given."""
    total_tokens = element_at(prefix_tokens, -1)
    if num_chars is None:
        return total_tokens
    return coalesce(get(prefix_tokens, greatest(num_chars, lit(0))), total_tokens)


def max_prefix_length(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Adding a character can lower the count, so this may not be the first prefix to reach the budget.
    """
    valid_lengths = transform(
        prefix_tokens, lambda tokens, length: when(tokens <= budget, length)
    )
    return coalesce(array_max(valid_lengths), lit(0))


def truncate_to_token_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of the text with at most ``budget`` tokens."""
    return F.left(text, max_prefix_length(prefix_tokens, budget))


class PrefixCounter:
    """Counts prefix tokens for a byte-fallback BPE model whose normaliser only prepends a space.

    Models that rewrite the text, or whose pieces span word boundaries, are rejected: a prefix of
    the text would not be a prefix of the encoded input.
    """

    def __init__(self, model: bytes):
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = list(range(tokenizer.get_piece_size()))
        special_mask = map(
            any,
            zip(
                tokenizer.is_control(ids),
                tokenizer.is_unknown(ids),
                tokenizer.is_byte(ids),
            ),
        )
        self._scores = {
            piece.replace(_SPACE_MARKER, " "): score
            for piece, score, is_special in zip(
                tokenizer.id_to_piece(ids), tokenizer.get_score(ids), special_mask
            )
            if not is_special
        }
        probe = " \ufb01  A\t"
        if (
            tokenizer.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER)
            or not tokenizer.is_byte(tokenizer.piece_to_id("<0x00>"))
            or any(" " in piece.lstrip(" ") for piece in self._scores)
        ):
            raise ValueError(
                "prefix counts need a BPE model with byte fallback and no normaliser"
            )
        self._beginnings = {
            piece[:end] for piece in self._scores for end in range(len(piece) + 1)
        }
        self._fits = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._endings = lru_cache(None)(self._pieces_ending)

    def count(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's prefix token counts, from the empty prefix to the full text."""
        words = _words(texts).dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        lengths = pc.utf8_length(words.dictionary).to_numpy()
        starts = np.empty(len(order), np.int64)
        starts[order] = sizes_to_offsets(lengths[order])[:-1]
        counts = self._count_sorted(
            words.dictionary.take(order).to_numpy(zero_copy_only=False)
        )
        deltas = np.diff(counts, prepend=np.int32(0))
        deltas[starts] = counts[starts]

        word_ids = words.indices.to_numpy()
        totals = np.cumsum(
            deltas[concat_ranges(starts[word_ids], lengths[word_ids])], dtype=np.int32
        )
        sizes = pc.utf8_length(texts).to_numpy() + 1
        offsets = sizes_to_offsets(sizes)
        totals -= np.repeat(np.append(np.int32(0), totals[offsets[1:-1] - 1]), sizes)
        # The prepended space occupies the position of the empty prefix, which has no tokens.
        totals[offsets[:-1]] = 0
        return list_array(offsets, totals)

    def _count_sorted(self, words: np.ndarray) -> np.ndarray:
        """Count tokens for all prefixes of the sorted words, reusing state for common prefixes."""
        is_valid_pair = self._fits
        get_suffix_pieces = self._endings
        piece_prefixes = self._beginnings
        all_counts: list[int] = []
        # Per prefix: its token count, its last token, and its longest suffix that can start a piece.
        counts = [0]
        last_tokens = [""]
        suffixes = [""]
        prev_word = ""
        for word in words:
            common_len = len(commonprefix((prev_word, word)))
            del (
                counts[common_len + 1 :],
                last_tokens[common_len + 1 :],
                suffixes[common_len + 1 :],
            )
            suffix = suffixes[-1]
            for character in word[common_len:]:
                suffix += character
                while suffix not in piece_prefixes:
                    suffix = suffix[1:]
                suffixes.append(suffix)
                for piece, offset in get_suffix_pieces(suffix):
                    if is_valid_pair(last_tokens[offset], piece):
                        counts.append(counts[offset] + 1)
                        last_tokens.append(piece)
                        break
                else:
                    counts.append(counts[-1] + len(character.encode()))
                    last_tokens.append("")
            all_counts += counts[1:]
            prev_word = word
        return np.array(all_counts, np.int32)

    def _pieces_ending(self, text: str) -> list[tuple[str, int]]:
        """Return ``(piece, -len(piece))`` for each piece that is a suffix of text, longest first."""
        suffixes = (text[start:] for start in range(len(text)))
        return [(suffix, -len(suffix)) for suffix in suffixes if suffix in self._scores]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether ``left + right`` encodes to exactly those pieces. ``left`` may be empty."""
        parts = list(left + right)
        get_score = self._scores.get
        no_merge_score = -float("inf")
        while len(parts) > 1:
            scores = [
                get_score(a + b, no_merge_score) for a, b in zip(parts, parts[1:])
            ]
            best_score = max(scores)
            if best_score == no_merge_score:
                break
            index = scores.index(best_score)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == ([left, right] if left else [right])


def _words(texts: pa.Array) -> pa.Array:
    """Prepend a space to each text and split into a flat array of words with their leading spaces."""
    prefixed_texts = pc.binary_join_element_wise(
        " ", pc.replace_substring(texts, _SPACE_MARKER, " "), ""
    )
    text_offsets = sizes_to_offsets(pc.binary_length(prefixed_texts).to_numpy())
    data_buffer = prefixed_texts.buffers()[2]
    is_space = np.frombuffer(data_buffer, np.uint8, text_offsets[-1]) == ord(" ")
    is_boundary = np.concatenate([[True], is_space[1:] & ~is_space[:-1], [True]])
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
    )
