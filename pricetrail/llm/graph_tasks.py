"""NumPy kernels for the nearest-neighbour graph, each run on one bounded group of rows.

A node is identified by its ``shard`` and its ``slot``, a zero-based index within the shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pricetrail.llm.batches import (
    list_array,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)

LINKS_SCHEMA = "shard bigint, slot int, links array<int>, cosines array<float>"
SEARCH_RESULT_SCHEMA = "query_id bigint, shard bigint, digest bigint, score double"

_CANDIDATES_PER_MEMBER = 6
_QUERY_BATCH_SIZE = 128
_EXPANSION_BATCH_SIZE = 8
_MIN_BEAM_WIDTH = 16


def compact_codes(vectors: pa.Array) -> pa.Array:
    """Quantise each vector's direction to int8, which is precise enough to build the graph."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    offsets = sizes_to_offsets(sizes)
    max_abs = np.repeat(np.maximum.reduceat(np.abs(values), offsets[:-1]), sizes)
    codes = np.rint(values / max_abs * 127).astype(np.int8)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(codes)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def local_join(rows: pa.Table, width: int) -> pa.Table:
    """Compare the neighbours of each ``hub`` pairwise, in blocks of ``width``.

    Each row holds a neighbour's ``slot``, its ``code`` and the cosine similarity of its ``worst``
    link. Its nearest few block members are returned as candidates if they improve on that link.
    """
    rows = rows.sort_by([("hub", "ascending"), ("slot", "ascending")])
    slots = rows["slot"].to_numpy()
    worst_cosines = rows["worst"].to_numpy()
    codes = np.frombuffer(b"".join(rows["code"].to_numpy()), np.int8).reshape(
        len(rows), -1
    )
    unit_vectors = _units(codes.astype(np.float32))

    starts = run_starts(rows["hub"].to_numpy())
    positions = (
        concat_ranges(np.zeros_like(starts), np.diff(starts, append=len(rows))) % width
    )
    block_ids = np.cumsum(positions == 0) - 1
    blocks = np.full(
        (block_ids[-1] + 1, max(positions.max() + 1, _CANDIDATES_PER_MEMBER)), -1
    )
    blocks[block_ids, positions] = np.arange(len(rows))
    cosines = (unit_vectors[blocks] @ unit_vectors[blocks].mT)[block_ids, positions]
    candidates = blocks[block_ids]
    cosines[(candidates < 0) | (slots[candidates] == slots[:, None])] = -np.inf

    top_k = np.argpartition(cosines, -_CANDIDATES_PER_MEMBER)[
        :, -_CANDIDATES_PER_MEMBER:
    ]
    cosines, candidates = (
        np.take_along_axis(values, top_k, 1) for values in (cosines, candidates)
    )
    row, col = np.nonzero(cosines > worst_cosines[:, None])
    return _select_nearest_links(
        rows, slots[row], slots[candidates[row, col]], cosines[row, col], width
    )


def merge_nearest_links(candidates: pa.Table, degree: int) -> pa.Table:
    """Merge candidate links into one row per slot with its top ``degree`` links, nearest first."""
    links, cosines = (
        candidates[name].combine_chunks() for name in ("links", "cosines")
    )
    slots = np.repeat(candidates["slot"].to_numpy(), links.value_lengths().to_numpy())
    links = links.flatten().to_numpy()
    cosines = cosines.flatten().to_numpy()
    return _select_nearest_links(candidates, slots, links, cosines, degree)


def search_shard(nodes: pa.Table, queries: pa.Table, k: int, recall: float) -> pa.Table:
    """Find each query's approximate ``k`` nearest nodes by beam search, scored by exact cosine."""
    if not len(nodes) or not len(queries):
        return pa.table({})
    nodes = nodes.sort_by("slot")
    queries = queries.sort_by("query_id")
    vectors = _to_scaled_matrix(nodes["vector"])
    query_vectors = _to_scaled_matrix(queries["vector"])
    graph = _ShardGraph(vectors, nodes["links"].combine_chunks())
    k = min(k, len(nodes))
    sample_queries = query_vectors[:: max(len(query_vectors) // _QUERY_BATCH_SIZE, 1)]
    beam_width = graph.narrowest_beam(sample_queries, k, recall)

    hit_slots, scores = [], []
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        batch = query_vectors[start : start + _QUERY_BATCH_SIZE]
        for query, slots in zip(batch, graph.search(batch, beam_width)):
            exact_scores = _cosine_similarities(query, vectors[slots])
            top_k = np.lexsort((slots, -exact_scores))[:k]
            hit_slots.append(slots[top_k])
            scores.append(exact_scores[top_k])
    hits = nodes.select(["shard", "digest"]).take(np.concatenate(hit_slots))
    ids = np.repeat(queries["query_id"].to_numpy(), k)
    return hits.add_column(0, "query_id", [ids]).append_column(
        "score", [np.concatenate(scores)]
    )


class _ShardGraph:
    """The search graph of one shard.

    Each node has its outgoing links, reverse edges capped at the maximum out-degree, and an edge to
    the next slot. The last keeps the graph connected even if a tight cluster links only to itself.
    """

    def __init__(self, vectors: np.ndarray, links: pa.ListArray):
        self._units = _units(vectors).astype(np.float32)
        size = len(vectors)
        degrees = links.value_lengths().to_numpy()
        source = np.repeat(np.arange(size), degrees)
        target = links.flatten().to_numpy()
        out_rank = concat_ranges(np.zeros_like(degrees), degrees)
        max_degree = degrees.max()
        self._leads = np.tile(
            (np.arange(size, dtype=np.int32)[:, None] + 1) % size, 2 * max_degree + 1
        )
        self._leads[source, out_rank] = target

        order = np.lexsort((out_rank, target))
        in_rank = concat_ranges(
            np.zeros(size, int), np.bincount(target, minlength=size)
        )
        in_edges = order[in_rank < max_degree]
        self._leads[target[in_edges], max_degree + in_rank[in_rank < max_degree]] = (
            source[in_edges]
        )

    def narrowest_beam(self, sample_queries: np.ndarray, k: int, recall: float) -> int:
        """Return a beam width at which the sample queries reach ``recall`` against brute force."""
        unit_queries = _units(sample_queries).astype(np.float32)
        kth_cosines = np.array(
            [np.partition(self._units @ query, -k)[-k] for query in unit_queries]
        )
        beam_width = max(_MIN_BEAM_WIDTH, 2 * k)
        while beam_width < len(self._units):
            neighbours = self._units[self.search(sample_queries, beam_width)[:, :k]]
            if (
                np.mean(
                    np.matvec(neighbours, unit_queries) >= kth_cosines[:, None] - 1e-6
                )
                >= recall
            ):
                break
            beam_width *= 2
        return min(beam_width, len(self._units))

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Search until convergence; return each query's top ``beam_width`` slots, nearest first."""
        unit_queries = _units(queries).astype(np.float32)
        size = len(self._units)
        entries = np.arange(beam_width) * size // beam_width
        slots, cosines = (
            np.tile(entries, (len(unit_queries), 1)),
            unit_queries @ self._units[entries].T,
        )
        frontier = np.ones(slots.shape, bool)
        visited = np.zeros((len(unit_queries), size), bool)
        visited[:, entries] = True
        while True:
            order = np.argsort(-cosines, kind="stable")[:, :beam_width]
            slots, cosines, frontier = (
                np.take_along_axis(values, order, 1)
                for values in (slots, cosines, frontier)
            )
            if not frontier.any():
                return slots
            expanded = frontier & (np.cumsum(frontier, axis=1) <= _EXPANSION_BATCH_SIZE)
            frontier ^= expanded
            candidates = (
                np.nonzero(expanded)[0][:, None] * size + self._leads[slots[expanded]]
            )
            candidates = np.sort(candidates[~visited.ravel()[candidates]])
            query, slot = np.divmod(candidates[run_starts(candidates)], size)
            visited[query, slot] = True

            counts = np.bincount(query, minlength=len(unit_queries))
            padding = ((0, 0), (0, counts.max()))
            column = concat_ranges(np.full(len(unit_queries), beam_width), counts)
            slots, frontier = np.pad(slots, padding), np.pad(frontier, padding)
            cosines = np.pad(cosines, padding, constant_values=-np.inf)
            slots[query, column], frontier[query, column] = slot, True
            cosines[query, column] = np.vecdot(self._units[slot], unit_queries[query])


def _select_nearest_links(
    group: pa.Table,
    slots: np.ndarray,
    links: np.ndarray,
    cosines: np.ndarray,
    degree: int,
) -> pa.Table:
    _, unique_indices = np.unique(
        slots.astype(np.int64) << 32 | links, return_index=True
    )
    order = unique_indices[
        np.lexsort((-cosines[unique_indices], slots[unique_indices]))
    ]
    starts = run_starts(slots[order])
    sizes = np.minimum(np.diff(starts, append=len(order)), degree)
    selected = order[concat_ranges(starts, sizes)]
    offsets = sizes_to_offsets(sizes)
    return pa.table(
        {
            "shard": pa.repeat(group["shard"][0], len(starts)),
            "slot": slots[order[starts]],
            "links": list_array(offsets, links[selected]),
            "cosines": list_array(offsets, cosines[selected]),
        }
    )


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares can't overflow."""
    values = vectors.combine_chunks().flatten().to_numpy().astype(np.float64)
    values = values.reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1) * np.linalg.norm(query)
    return (vectors * query).sum(axis=1) / norms
