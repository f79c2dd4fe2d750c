"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from gridpanel.llm.common.arrays import (
    TopK,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_bounded_slices,
)

# Queries are batched until a batch could access this many postings or scores.
CELLS_PER_BATCH = 1 << 20
ROUNDING_TOLERANCE = 1e-9


class SparseRows(NamedTuple):
    """Sparse vectors in CSR format: row offsets, term IDs and positive weights."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, row_slice: slice) -> SparseRows:
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            offsets - offsets[0], self.terms[entries], self.weights[entries]
        )


class BlockMaxIndex:
    """An inverted index that splits posting lists by row block and stores each part's max weight."""

    def __init__(self, rows: SparseRows, term_count: int, block_size: int = 64) -> None:
        self._block_size = block_size
        self._blocks = (len(rows.offsets) - 1) // block_size + 1
        term_order = np.argsort(rows.terms, kind="stable")
        block_ids, row_in_block = np.divmod(
            offsets_to_segment_ids(rows.offsets)[term_order], block_size
        )
        self._place = row_in_block.astype(np.min_scalar_type(block_size))
        self._weights = rows.weights[term_order]
        part_keys, starts = np.unique(
            rows.terms[term_order] * self._blocks + block_ids, return_index=True
        )
        self._part_offsets = np.append(starts, len(term_order))
        self._part_block = part_keys % self._blocks
        self._part_max = np.maximum.reduceat(self._weights, starts)
        self._first_part = np.searchsorted(
            part_keys, np.arange(term_count + 1) * self._blocks
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` rows by dot product for each query.

        Ties go to the lower row index. If fewer than ``k`` rows share a term with the query,
        the remaining slots have a score of 0.
        """
        top_k = TopK(len(queries.offsets) - 1, k)
        part_counts = (
            self._first_part[queries.terms + 1] - self._first_part[queries.terms]
        )
        cell_offsets = (
            lengths_to_offsets(part_counts)[queries.offsets] * self._block_size
        )
        query_ids = offsets_to_segment_ids(queries.offsets)
        for batch in iter_bounded_slices(cell_offsets, CELLS_PER_BATCH):
            entries = np.arange(
                queries.offsets[batch.start], queries.offsets[batch.stop]
            )
            part_ids = concat_ranges(
                self._first_part[queries.terms[entries]], part_counts[entries]
            )
            entries = np.repeat(entries, part_counts[entries])
            self._search_parts(
                query_ids[entries], queries.weights[entries], part_ids, top_k
            )
        return top_k.items, np.maximum(-top_k.costs, 0)

    def _search_parts(
        self,
        query_ids: np.ndarray,
        weights: np.ndarray,
        part_ids: np.ndarray,
        top_k: TopK,
    ) -> None:
        """Score (query, block) pairs by descending upper bound, in rounds that double in size.

        A block is pruned if its upper bound is below the query's current k-th best score.
        """
        keys = query_ids * self._blocks + self._part_block[part_ids]
        pairs, part_to_pair = np.unique(keys, return_inverse=True)
        query, block = np.divmod(pairs, self._blocks)
        bounds = np.bincount(part_to_pair, weights * self._part_max[part_ids]) * (
            1 + ROUNDING_TOLERANCE
        )
        ranks = np.empty(len(pairs), np.int64)
        ranks[np.lexsort((-bounds, query))] = np.arange(len(pairs)) - np.searchsorted(
            query, query
        )
        rounds = np.frexp(ranks + 1)[1]
        for round_number in range(1, rounds.max(initial=0) + 1):
            is_active = (rounds == round_number) & (bounds >= -top_k.worst[query])
            active_pairs = np.flatnonzero(is_active)
            active_parts = np.flatnonzero(is_active[part_to_pair])
            starts = self._part_offsets[part_ids[active_parts]]
            lengths = self._part_offsets[part_ids[active_parts] + 1] - starts
            postings = concat_ranges(starts, lengths)
            score_offsets = (
                np.searchsorted(active_pairs, part_to_pair[active_parts])
                * self._block_size
            )
            scores = np.bincount(
                np.repeat(score_offsets, lengths) + self._place[postings],
                np.repeat(weights[active_parts], lengths) * self._weights[postings],
            )
            hits = np.flatnonzero(scores)
            pair_ids = active_pairs[hits // self._block_size]
            row_in_block = hits % self._block_size
            top_k.offer(
                query[pair_ids],
                block[pair_ids] * self._block_size + row_in_block,
                -scores[hits],
            )


class SegmentedIndex:
    """A block-max index split into segments of at most ``max_postings`` postings, or a single row.

    Building and searching use several times the memory of the index itself, so both process
    one segment of consecutive rows at a time.
    """

    def __init__(self, rows: SparseRows, term_count: int, max_postings: int) -> None:
        self._segments = [
            (row_slice.start, BlockMaxIndex(rows.take(row_slice), term_count))
            for row_slice in iter_bounded_slices(rows.offsets, max_postings)
        ]

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Run ``BlockMaxIndex.search`` on each segment and merge into a global top ``k``."""
        top_k = TopK(len(queries.offsets) - 1, k)
        for first_row, segment in self._segments:
            rows, scores = segment.search(queries, k)
            hits = np.nonzero(scores)
            top_k.offer(hits[0], first_row + rows[hits], -scores[hits])
        return top_k.items, np.maximum(-top_k.costs, 0)
