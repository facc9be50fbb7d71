"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

All n-grams of the training texts are counted. Counts are pre-aggregated map-side, so a common n-gram
is shuffled only once per few megabytes. Each slice of the filter is then built by one task, at about
two bytes per distinct n-gram. A filter within the size limit is broadcast, and texts are scored
without a shuffle. A larger one stays partitioned: each bundle of texts sends each slice one packed
lookup request with its distinct n-grams, and receives one byte per n-gram. Both strategies give the
same scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from pricetrail.llm.batches import chunks, sizes_to_offsets, run_starts, text_udf
from pricetrail.llm.bloom_counts import (
    BLOCK_CELLS,
    MAX_ORDER,
    get_block_indices,
    dequantize_levels,
    build_filter_slice,
    is_unigram,
    quantize_counts,
    ngram_keys,
    lookup_levels,
    get_slice_indices,
    aggregate_counts,
)
from pricetrail.llm.frames import text_or_empty
from pricetrail.sources.scratch import checkpointed, releasing_shuffles

_BLOCK_BYTES = 8 * BLOCK_CELLS
_MAX_BUFFERED_KEYS = 1_000_000
_PARTIAL_COUNTS_SCHEMA = "slice bigint, keys binary, counts binary"
_SLICE_SCHEMA = "slice bigint, cells binary, words bigint, word_mass double"
_LOOKUP_MESSAGE_SCHEMA = "slice bigint, bundle bigint, content binary"

# Bytes of text that a task scores at once. Bundles run in sequential waves to limit disk usage.
_BUNDLE_BYTES = 8 * 1024 * 1024
_TASK_WAVES = 4

# Slice offsets are sent to every task, so very large corpora get larger slices, not more of them.
_TEXT_BYTES_PER_SLICE = 4 * 1024 * 1024
_SLICE_COUNT_BOUNDS = (16, 2**20)


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating n-grams with lower orders, down to add-one smoothed unigrams.

    A context that was seen c times gets the weight ``most_weight * c / (c + half_weight_count)``.
    """

    most_weight: float = 0.5
    half_weight_count: float = 20.0


def fit_language_model(
    docs: DataFrame, text: str = "text", order: int = 2, bits_per_level: int = 12
) -> LanguageModel:
    """Fit a model on every row's n-grams up to ``order``; see :func:`bloom_counts.ngram_keys`.

    Null texts are treated as empty, and rows are not deduplicated. With 12 ``bits_per_level`` the
    false positive rate is about 1 in 60 probes. A model fitted on no rows scores every text as 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    spark = docs.sparkSession
    texts = docs.select(col(text).alias("text"))
    num_rows, text_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    num_slices = math.ceil(
        np.clip(text_bytes * order / 2 / _TEXT_BYTES_PER_SLICE, *_SLICE_COUNT_BOUNDS)
    )

    def build_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_slice_batch(key[0].as_py(), batches, bits_per_level)

    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order=order, slices=num_slices), _PARTIAL_COUNTS_SCHEMA
    )
    empty_slices = spark.range(num_slices).selectExpr("id", "binary('')", "binary('')")
    by_slice = partial_counts.union(empty_slices).groupBy("slice")
    with releasing_shuffles(spark):
        filter_slices = checkpointed(by_slice.applyInArrow(build_slice, _SLICE_SCHEMA))
    stats = (
        filter_slices.withColumn("cells", octet_length("cells"))
        .toArrow()
        .sort_by("slice")
    )
    starts = sizes_to_offsets(stats["cells"].to_numpy() // _BLOCK_BYTES)
    unigram_total = (
        stats["word_mass"].to_numpy().sum() + stats["words"].to_numpy().sum() + 1
    )
    return LanguageModel(
        filter_slices, _ModelMetadata(order, starts, num_rows, float(unigram_total))
    )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the ``cells`` of each Bloom filter ``slice``, plus lookup metadata."""

    slices: DataFrame
    layout: _ModelMetadata

    @property
    def filter_bytes(self) -> int:
        return int(self.layout.starts[-1]) * _BLOCK_BYTES

    def score(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        smoothing: Smoothing = Smoothing(),
        broadcast_bytes: int = 256 * 1024 * 1024,
    ) -> DataFrame:
        """Return each row's ``key`` and ``score``, the log10 probability of its text and end token.

        Null texts are treated as empty. Keys may be null or duplicated; other columns are ignored.
        The filter is broadcast to every Python worker if its size is at most ``broadcast_bytes``.
        """
        texts = docs.select(col(key).alias("key"), text_or_empty(text).alias("text"))
        strategy = (
            self._by_broadcast
            if self.filter_bytes <= broadcast_bytes
            else self._by_join
        )
        return strategy(texts, smoothing).toDF(key, "score")

    def _by_broadcast(self, texts: DataFrame, smoothing: Smoothing) -> DataFrame:
        metadata = self.layout
        buffer = bytearray(self.filter_bytes)
        for slice_id, cells in self.slices.select("slice", "cells").toLocalIterator():
            start = metadata.starts[slice_id] * _BLOCK_BYTES
            buffer[start : start + len(cells)] = cells
        broadcast_filter = texts.sparkSession.sparkContext.broadcast(buffer)

        def score(chunk: pa.Array) -> pa.Array:
            keys, offsets = ngram_keys(chunk, metadata.order)
            encoded = pa.array(keys.ravel()).dictionary_encode()
            distinct_keys = encoded.dictionary.to_numpy()
            cells = np.frombuffer(broadcast_filter.value, np.uint64)
            levels = lookup_levels(cells, metadata.blocks(distinct_keys), distinct_keys)
            return metadata.scores(
                levels[encoded.indices.to_numpy()], offsets, smoothing
            )

        return texts.select("key", text_udf(lambda: score, "double")("text"))

    def _by_join(self, texts: DataFrame, smoothing: Smoothing) -> DataFrame:
        (total_bytes,) = texts.selectExpr(
            "coalesce(sum(octet_length(text) + 16), 0)"
        ).first()
        num_bundles = total_bytes // _BUNDLE_BYTES + 1
        num_waves = min(_TASK_WAVES, num_bundles)
        bundled = texts.withColumn(
            "bundle", pmod(xxhash64("key", "text"), lit(num_bundles))
        )

        def score_wave(wave: int) -> DataFrame:
            wave_texts = bundled.where(col("bundle") % num_waves == wave)
            return checkpointed(
                self._score_bundles(
                    wave_texts, math.ceil(num_bundles / num_waves), smoothing
                )
            )

        with releasing_shuffles(texts.sparkSession):
            return reduce(DataFrame.union, map(score_wave, range(num_waves)))

    def _score_bundles(
        self, texts: DataFrame, num_partitions: int, smoothing: Smoothing
    ) -> DataFrame:
        metadata = self.layout

        def build_requests(bundle: pa.Table) -> pa.Table:
            return _build_lookup_requests(bundle, metadata)

        def score(bundle: pa.Table, responses: pa.Table) -> pa.Table:
            scores = _score_from_responses(bundle, responses, metadata, smoothing)
            return bundle.select(["key", "count"]).append_column("score", scores)

        distinct_texts = (
            texts.repartition(num_partitions, "bundle")
            .groupBy("bundle", "key", "text")
            .count()
        )
        cells = self.slices.selectExpr(
            "slice", "bigint(NULL) AS bundle", "cells AS content"
        )
        responses = (
            cells.union(
                distinct_texts.groupBy("bundle").applyInArrow(
                    build_requests, _LOOKUP_MESSAGE_SCHEMA
                )
            )
            .repartition(num_partitions, "slice")
            .sortWithinPartitions("slice", asc_nulls_first("bundle"))
            .mapInArrow(_serve_lookup_requests, _LOOKUP_MESSAGE_SCHEMA)
        )
        result_schema = (
            StructType([texts.schema["key"]])
            .add("count", "long")
            .add("score", "double")
        )
        cogrouped = distinct_texts.groupBy("bundle").cogroup(
            responses.groupBy("bundle")
        )
        restore_duplicates_expr = "explode(array_repeat(score, int(count))) AS score"
        return cogrouped.applyInArrow(score, result_schema).selectExpr(
            "key", restore_duplicates_expr
        )


@dataclass(frozen=True)
class _ModelMetadata:
    """Model metadata that tasks need in addition to the filter cells.

    Attributes:
        starts: The block offset of each slice, followed by the end offset of the last.
        texts: The number of training texts, used as the count of the start-of-text context.
        unigram_total: The sum of all quantised unigram counts, plus one per unigram and one for
            the unknown token.
    """

    order: int
    starts: np.ndarray
    texts: int
    unigram_total: float

    def blocks(self, keys: np.ndarray) -> np.ndarray:
        slice_ids = get_slice_indices(keys, len(self.starts) - 1)
        return self.starts[slice_ids] + get_block_indices(
            keys, self.starts[slice_ids + 1] - self.starts[slice_ids]
        )

    def scores(
        self, levels: np.ndarray, offsets: np.ndarray, smoothing: Smoothing
    ) -> pa.Array:
        """Compute each text's log10 probability from the n-gram levels at each of its tokens."""
        counts, *higher_order_counts = dequantize_levels(
            levels.reshape(-1, self.order).T
        )
        probs = (counts + 1) / self.unigram_total
        for ngram_counts in higher_order_counts:
            context_counts = np.roll(counts, 1)
            context_counts[offsets[:-1]] = self.texts
            # An n-gram is never more frequent than its parts; capping corrects many false positives.
            counts = np.minimum(ngram_counts, np.minimum(counts, context_counts))
            scale = smoothing.most_weight / (
                context_counts + smoothing.half_weight_count
            )
            probs += scale * (counts - context_counts * probs)
        return pa.array(np.add.reduceat(np.log10(np.minimum(probs, 1)), offsets[:-1]))


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int, slices: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial n-gram counts, packed into one row per slice on each flush."""
    texts = (chunk for batch in batches for chunk in chunks(batch["text"]))
    chunk_counts = (
        np.unique(ngram_keys(chunk, order)[0], return_counts=True) for chunk in texts
    )
    for keys, counts in aggregate_counts(chunk_counts, _MAX_BUFFERED_KEYS):
        slice_ids = get_slice_indices(keys, slices)
        starts = run_starts(slice_ids)
        packed = (
            [x.tobytes() for x in np.split(values, starts[1:])]
            for values in (keys, counts)
        )
        yield pa.record_batch([slice_ids[starts], *packed], ["slice", "keys", "counts"])


def _build_slice_batch(
    slice_id: int, rows: Iterable[pa.RecordBatch], bits_per_level: int
) -> pa.RecordBatch:
    def unpack(column: pa.Array, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), dtype)

    partial_counts = (
        (unpack(x["keys"], np.uint64), unpack(x["counts"], np.int64)) for x in rows
    )
    ((keys, counts),) = aggregate_counts(partial_counts, math.inf)
    levels = quantize_counts(counts)
    word_counts = dequantize_levels(levels[is_unigram(keys)])
    cells = build_filter_slice(keys, levels, bits_per_level).tobytes()
    record = {
        "slice": slice_id,
        "cells": cells,
        "words": len(word_counts),
        "word_mass": word_counts.sum(),
    }
    return pa.RecordBatch.from_pylist([record])


def _bundle_ngram_keys(
    bundle: pa.Table, order: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        ngram_keys(chunk, order)
        for texts in bundle["text"].chunks
        for chunk in chunks(texts)
    ]


def _build_lookup_requests(bundle: pa.Table, metadata: _ModelMetadata) -> pa.Table:
    """Pack a bundle's distinct n-gram keys, in ascending order, into one request row per slice."""
    keys = np.sort(
        np.concatenate(
            [keys.ravel() for keys, _ in _bundle_ngram_keys(bundle, metadata.order)]
        )
    )
    keys = keys[run_starts(keys)]
    slice_ids = get_slice_indices(keys, len(metadata.starts) - 1)
    starts = run_starts(slice_ids)
    packed = [part.tobytes() for part in np.split(keys, starts[1:])]
    bundle_ids = pa.repeat(bundle["bundle"][0], len(starts))
    return pa.table(
        {"slice": slice_ids[starts], "bundle": bundle_ids, "content": packed}
    )


def _serve_lookup_requests(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Look up the levels for each row from :func:`_build_lookup_requests`.

    The input must be sorted so that each slice's cells precede its requests.
    """
    cells = None
    for batch in batches:
        for start, end in pairwise(
            [*run_starts(batch["slice"].to_numpy()), len(batch)]
        ):
            rows = batch[start:end]
            if not rows["bundle"][0].is_valid:
                cells = np.frombuffer(rows["content"][0].as_py(), np.uint64)
                rows = rows[1:]
            if requests := rows["content"].to_pylist():
                keys = np.frombuffer(b"".join(requests), np.uint64)
                levels = lookup_levels(
                    cells, get_block_indices(keys, len(cells) // BLOCK_CELLS), keys
                )
                ends = np.cumsum(
                    [len(request) // keys.itemsize for request in requests]
                )
                packed = pa.array(
                    [part.tobytes() for part in np.split(levels, ends[:-1])]
                )
                yield pa.record_batch(
                    [rows["slice"], rows["bundle"], packed], rows.schema.names
                )


def _score_from_responses(
    bundle: pa.Table,
    responses: pa.Table,
    metadata: _ModelMetadata,
    smoothing: Smoothing,
) -> pa.Array:
    """Score each text in a bundle using the responses from :func:`_serve_lookup_requests`."""
    chunk_ngrams = _bundle_ngram_keys(bundle, metadata.order)
    encoded = pa.array(
        np.concatenate([keys.ravel() for keys, _ in chunk_ngrams])
    ).dictionary_encode()
    response_levels = np.frombuffer(
        b"".join(responses.sort_by("slice")["content"].to_pylist()), np.int8
    )
    levels = np.empty_like(response_levels)
    levels[np.argsort(encoded.dictionary.to_numpy())] = response_levels
    ends = np.cumsum([keys.size for keys, _ in chunk_ngrams])
    chunk_levels = zip(
        np.split(levels[encoded.indices.to_numpy()], ends[:-1]), chunk_ngrams
    )
    return pa.concat_arrays(
        [metadata.scores(x, offsets, smoothing) for x, (_, offsets) in chunk_levels]
    )
