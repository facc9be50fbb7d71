"""Byte-level BPE encoding and decoding, implemented with Spark's higher-order functions.

Each word starts as an array of byte ids. A fold repeatedly merges the lowest-ranked adjacent pair
until none is left, looking up ranks in a constant map. The corpus's frequent distinct words are
encoded once into a lookup table; rare words are encoded inline. Only word counts are shuffled,
never texts or tokens.

Both lookup tables enter the plan as subqueries. As literals, they would be reparsed by every action
and included in every plan description that the driver retains.
"""

from __future__ import annotations

import base64
import json
from array import array
from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    array_remove,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    from_json,
    get,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    regexp_extract_all,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from pricetrail.llm.batches import list_array, sizes_to_offsets
from pricetrail.llm.frames import frequent_words, let, text_or_empty, word_counts
from pricetrail.sources.scratch import checkpoint_with_metrics

# GPT-2 pre-tokenization pattern; (?U) makes \s match Unicode whitespace in Java.
WORD_PATTERN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Equivalent but faster: try letter runs first, as they are most common and never start a contraction.
_LETTERS_FIRST_PATTERN = (
    r"(?U) ?\p{L}+|'(?:s|t|re|ve|m|ll|d)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Spark map lookups are linear scans, so a large map is stored as an array of small hash buckets.
_WORDS_PER_BUCKET = 2

# Common tokens have small ids. This odd multiplier spreads their pairs out to avoid bucket skew.
_HASH_MULTIPLIER = 0x9E3779B1

# Delimiters that precede a word and its ids in a packed bucket. Neither byte occurs in UTF-8.
_WORD_MARK, _IDS_MARK = b"\xff", b"\xfe"

# If a pair occurs more often than this in a word, all its occurrences are merged in one step.
_MANY_PAIRS_THRESHOLD = 32


class BytePairCodec:
    """BPE encoder and decoder for a byte-level vocabulary whose token ids are also merge ranks."""

    def __init__(self, ranks: Mapping[bytes, int], word_pattern: str = WORD_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = ranks
        self._word_pattern = (
            _LETTERS_FIRST_PATTERN if word_pattern == WORD_PATTERN else word_pattern
        )
        self._fold = _MergeFold(ranks)

    @classmethod
    def from_rank_file(
        cls, content: bytes, word_pattern: str = WORD_PATTERN
    ) -> BytePairCodec:
        """Parse the ``.tiktoken`` format: one base64-encoded token and its rank per line."""
        lines = (line.split() for line in content.splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, word_pattern
        )

    def encode(
        self,
        docs: DataFrame,
        text_col: str = "text",
        output_col: str = "token_ids",
        cached_words: int = 300_000,
        packed: bool = False,
    ) -> DataFrame:
        """Add the token ids of each row's full text as ``output_col``, replacing it if it exists.

        Null or empty text yields no ids, and special tokens are treated as ordinary text. Rank ties
        go to the leftmost pair. Letters and digits are defined by the JVM's Unicode version.
        ``cached_words`` limits the frequent-word lookup table sent to each task; it affects
        performance only. The driver copies that table several times. If driver memory is limited,
        set ``packed`` to store the table as strings, at the cost of slower lookups in the tasks.
        """
        words = regexp_extract_all(text_or_empty(text_col), lit(self._word_pattern), 0)
        counts_df = word_counts(docs.select(explode(words).alias("word")))
        lookup_df, num_buckets = self._word_table(
            frequent_words(counts_df, cached_words), packed
        )

        # Subqueries are not allowed inside lambdas. Each is bound to a temporary column and used
        # exactly once, so the optimizer inlines it instead of copying the table into every row.
        lookup_col = "_" + max(docs.columns, key=len) + output_col
        ranks_col = lookup_col + "_ranks"
        subqueries = {
            lookup_col: lookup_df.scalar(),
            ranks_col: self._fold.rank_map(docs.sparkSession),
        }

        def encode_uncached(word: Column) -> Column:
            return self._fold.ids_of(word, col(ranks_col))

        def encode_with_maps(buckets: Column) -> Column:
            def encode_word(word: Column) -> Column:
                return coalesce(
                    buckets[_bucket_index(word, num_buckets)][word],
                    encode_uncached(word),
                )

            return flatten(transform(words, encode_word))

        def encode_with_strings(buckets: Column) -> Column:
            def encode_word(word: Column) -> Column:
                cached_ids = _lookup_word_ids(
                    buckets[_bucket_index(word, num_buckets)], word
                )
                return let(
                    cached_ids,
                    lambda x: when(x != "", x).otherwise(
                        _join_ids(encode_uncached(word))
                    ),
                )

            joined_ids = array_join(transform(words, encode_word), ",")
            return concat(lit("["), joined_ids, lit("]"))

        encoded = let(
            col(lookup_col), encode_with_strings if packed else encode_with_maps
        )
        ids = from_json(encoded, "array<int>") if packed else encoded
        return (
            docs.withColumns(subqueries).withColumn(output_col, ids).drop(*subqueries)
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null array returns null; null and unknown ids are skipped."""
        base64_tokens: list[str | None] = [None] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            base64_tokens[rank] = base64.b64encode(token).decode()
        vocab = _large_literal(base64_tokens, "array<binary>")
        # Only strings can be joined in linear time. The casts preserve bytes, even invalid UTF-8.
        tokens = transform(ids, lambda token_id: get(vocab, token_id)).cast(
            "array<string>"
        )
        return array_join(tokens, "").cast("binary")

    def _word_table(self, words_df: DataFrame, packed: bool) -> tuple[DataFrame, int]:
        """Return a single-row word-to-ids lookup table (an array of buckets) and its bucket count.

        Each bucket is a map, or a string if ``packed``. Its most frequent word is placed where
        the scan begins: at the start of a map, or at the end of a string.
        """
        spark, word = words_df.sparkSession, col("word")
        repartitioned_df = words_df.repartition(spark.sparkContext.defaultParallelism)
        with_ranks_df = repartitioned_df.withColumn("ranks", self._fold.rank_map(spark))
        ids = self._fold.ids_of(word, col("ranks")).alias("ids")
        encoded_df, num_words = checkpoint_with_metrics(
            with_ranks_df.select(word, "occurrences", ids), "count(*)"
        )
        num_buckets = num_words // _WORDS_PER_BUCKET + 1
        if packed:
            entry = concat(
                _byte_marker(_WORD_MARK),
                word,
                _byte_marker(_IDS_MARK),
                _join_ids(col("ids")),
            )
        else:
            entry = struct(word, "ids")
        entries_with_counts = collect_list(struct("occurrences", entry.alias("entry")))
        sorted_entries = sort_array(entries_with_counts, asc=packed)["entry"]
        entries = array_join(sorted_entries, "") if packed else sorted_entries
        buckets_df = encoded_df.groupBy(
            _bucket_index(word, num_buckets).alias("id")
        ).agg(entries.alias("entries"))
        all_buckets_df = spark.range(num_buckets).join(buckets_df, "id", "left")
        buckets = sort_array(collect_list(struct("id", "entries")))["entries"]
        return (
            all_buckets_df.agg(
                buckets if packed else transform(buckets, map_from_entries)
            ),
            num_buckets,
        )


class _MergeFold:
    """Builds the fold expression that BPE-encodes a single word.

    The accumulator holds one bit-packed integer, a *cell*, per token. From high bits to low, a cell
    stores the rank of merging with the next token, the token's index, and its id. The minimum cell
    therefore identifies the next merge and its position, and each merge needs only two new ranks.

    Spark interprets lambdas, where array slicing and concatenation are far slower than ``transform``.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        # No token has this id, so it serves as the rank of pairs that cannot be merged.
        sentinel_rank = max(ranks.values()) + 1
        self._id_bits = sentinel_rank.bit_length()
        self._id_mask = (1 << self._id_bits) - 1
        self._rank_shift = 63 - self._id_bits
        self._never = sentinel_rank << self._rank_shift
        self._byte_ids = _large_literal(
            [ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
        )
        self._rank_map = _build_rank_maps(ranks, 1 << self._id_bits)

    def rank_map(self, spark: SparkSession) -> Column:
        """Return the merge rank lookup table as a scalar subquery; see :func:`_build_rank_maps`."""
        return spark.createDataFrame(pa.table({"ranks": self._rank_map})).scalar()

    def ids_of(self, word: Column, ranks: Column) -> Column:
        """Encode a non-empty word as token ids. ``ranks`` references the :meth:`rank_map` column."""
        byte_chars = split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
        ids = transform(byte_chars, lambda byte: self._byte_ids[F.ascii(byte)])

        def apply_merges(rank_map: Column) -> Column:
            return aggregate(
                array_repeat(lit(0), octet_length(word) - 1),
                self._cells(ids, rank_map),
                lambda cells, _: self._merge_best(cells, rank_map),
                lambda cells: transform(cells, lambda cell: self._id(cell).cast("int")),
            )

        return let(ranks, apply_merges)

    def _cells(self, ids: Column, rank_map: Column) -> Column:
        def pack_cells(token_ids: Column) -> Column:
            def pack_cell(token_id: Column, index: Column) -> Column:
                rank = self._rank(token_id, get(token_ids, index + 1), rank_map)
                return _bitwise_or_all(
                    rank, shiftleft(index.cast("bigint"), self._id_bits), token_id
                )

            return transform(token_ids, pack_cell)

        return let(ids, pack_cells)

    def _merge_best(self, cells: Column, rank_map: Column) -> Column:
        """Merge the lowest-ranked pair and return the updated cells.

        A fold cannot exit early. Once no pair can be merged, the cells are made negative so that
        the remaining iterations avoid rescanning a long word.
        """
        index_id_mask = (1 << self._rank_shift) - 1

        def merge_at(min_cell: Column, merge_index: Column) -> Column:
            merged_id = shiftright(min_cell, self._rank_shift)
            rank = self._rank(
                merged_id, self._id(get(cells, merge_index + 2)), rank_map
            )
            merged_cell = _bitwise_or_all(
                rank, min_cell.bitwiseAND(index_id_mask - self._id_mask), merged_id
            )

            def update_cell(cell: Column, index: Column) -> Column:
                new_rank = self._rank(self._id(cell), merged_id, rank_map)
                left_cell = _if(
                    index < merge_index - 1,
                    cell,
                    _bitwise_or_all(new_rank, cell.bitwiseAND(index_id_mask)),
                )
                shifted_cell = cell - (1 << self._id_bits)
                return _if(
                    index > merge_index,
                    shifted_cell,
                    _if(index < merge_index, left_cell, merged_cell),
                )

            single_merge_cells = transform(array_remove(cells, min_cell), update_cell)

            same_rank_cells = F.filter(
                cells, lambda cell: shiftright(cell, self._rank_shift) == merged_id
            )
            use_bulk_merge = (size(cells) > _MANY_PAIRS_THRESHOLD) & (
                size(same_rank_cells) > _MANY_PAIRS_THRESHOLD
            )
            pair = F.array(self._id(min_cell), self._id(cells[merge_index + 1]))
            bulk_merge_ids = _replace_all(
                transform(cells, self._id), pair, F.array(merged_id)
            )
            return _if(
                use_bulk_merge,
                self._cells(bulk_merge_ids, rank_map),
                single_merge_cells,
            )

        def merge_or_finish(min_cell: Column) -> Column:
            index = shiftright(min_cell.bitwiseAND(index_id_mask), self._id_bits).cast(
                "int"
            )
            finished_cells = transform(
                cells, lambda cell: cell.bitwiseOR(~self._id_mask)
            )
            return _if(
                min_cell < self._never,
                let(index, lambda i: merge_at(min_cell, i)),
                finished_cells,
            )

        return _if(cells[0] < 0, cells, let(array_min(cells), merge_or_finish))

    def _rank(self, left: Column, right: Column, rank_map: Column) -> Column:
        """Return an id pair's rank, shifted to a cell's high bits. ``right`` is null at word end."""
        bucket_index = (
            (left * _HASH_MULTIPLIER).bitwiseXOR(right).bitwiseAND(self._id_mask)
        )
        return coalesce(
            shiftleft(rank_map[bucket_index][left], self._rank_shift), lit(self._never)
        )

    def _id(self, cell: Column) -> Column:
        return cell.bitwiseAND(self._id_mask)


def _build_rank_maps(ranks: Mapping[bytes, int], num_buckets: int) -> pa.ListArray:
    """Build one array of merge rank maps. ``num_buckets`` must be a power of two above all ids.

    A pair's rank is stored in map ``(left * _HASH_MULTIPLIER ^ right) % num_buckets``, keyed by ``left``.
    """
    entries = array("q")
    for token, rank in ranks.items():
        for split_index in range(1, len(token)):
            left = ranks.get(token[:split_index])
            right = ranks.get(token[split_index:])
            if left is not None and right is not None:
                entries.extend(
                    ((left * _HASH_MULTIPLIER ^ right) % num_buckets, left, rank)
                )
    triples = np.array(entries, np.int64).reshape(-1, 3)
    bucket_indices, left_ids, merged_ids = triples[
        np.argsort(triples[:, 0], kind="stable")
    ].T
    offsets = pa.array(
        sizes_to_offsets(np.bincount(bucket_indices, minlength=num_buckets)), pa.int32()
    )
    maps = pa.MapArray.from_arrays(offsets, pa.array(left_ids), pa.array(merged_ids))
    return list_array(np.array([0, num_buckets]), maps)


def _if(condition: Column, then: Column, otherwise: Column) -> Column:
    # Inside a lambda this is faster than ``when``.
    return call_function("if", condition, then, otherwise)


def _bitwise_or_all(*fields: Column) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), fields)


def _replace_all(ids: Column, old: Column, new: Column) -> Column:
    """Replace every occurrence of the id sequence ``old`` with ``new``, from left to right."""

    def serialize(values: Column) -> Column:
        return concat(
            lit(" "), array_join(values.cast("array<string>"), "  "), lit(" ")
        )

    replaced = replace(serialize(ids), serialize(old), serialize(new))
    return split(trim(replaced), "  ").cast("array<bigint>")


def _bucket_index(word: Column, num_buckets: int) -> Column:
    return pmod(F.hash(word), lit(num_buckets))


def _lookup_word_ids(bucket: Column, word: Column) -> Column:
    """Return the word's ids in :func:`_join_ids` format; empty or null if it is not in the bucket."""
    suffix = call_function(
        "substring_index",
        bucket,
        concat(_byte_marker(_WORD_MARK), word, _byte_marker(_IDS_MARK)),
        lit(-1),
    )
    return call_function("substring_index", suffix, _byte_marker(_WORD_MARK), lit(1))


def _byte_marker(byte: bytes) -> Column:
    return lit(byte).cast("string")


def _join_ids(ids: Column) -> Column:
    return array_join(ids.cast("array<string>"), ",")


def _large_literal(value: list, data_type: str) -> Column:
    """Pass a large constant as one JSON string that the optimizer constant-folds into a literal."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)
