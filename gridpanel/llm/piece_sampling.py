"""SentencePiece segmentation sampling for subword regularisation, and the matching decoder.

A segmentation is sampled with probability proportional to the product of its piece probabilities
raised to the power ``alpha`` (Kudo, 2018), using forward filtering and backward sampling.
Pieces never cross word boundaries, so a text's lattice factorises into per-word lattices: the
forward pass runs once per distinct word in a batch, and each occurrence is sampled independently.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from gridpanel.llm.common.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    hash_spans,
    to_list_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    iter_bounded_slices,
    find_spans,
    to_utf8_buffer,
)
from gridpanel.llm.common.frames import sanitise_text
from gridpanel.llm.common.tasks import SLICE_BYTES, Shared, make_text_udf

SPACE_MARK = "▁"
# Longer runs without a space are split at roughly this interval, forcing a piece boundary.
MAX_WORD_BYTES = 4096
# Input bytes per lattice. A lattice uses about 200 bytes of memory per input byte.
LATTICE_BYTES = 1 << 17
# Log-weight penalty that ranks byte pieces below any other encoding of a character.
BYTE_FALLBACK_PENALTY = 100.0


class Vocabulary(NamedTuple):
    """Surface bytes and log probability per piece id, plus the ids of text and byte pieces."""

    surfaces: list[bytes]
    log_probs: np.ndarray
    text_ids: list[int]
    byte_ids: np.ndarray
    prefix: str

    @classmethod
    def load(cls, model_path: str) -> Vocabulary:
        """Load a model with byte fallback. Unigram scores are already log probabilities; BPE
        scores are merge ranks, so BPE pieces are assigned a Zipf distribution in id order.
        """
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(len(model))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(model.is_byte(byte_ids)):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text"
            )
        reserved_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        text_ids = [
            piece for piece in ids if not any(check(piece) for check in reserved_checks)
        ]
        id_to_bytes = {piece: bytes([byte]) for byte, piece in enumerate(byte_ids)}
        id_to_bytes |= {
            i: model.id_to_piece(i).replace(SPACE_MARK, " ").encode() for i in text_ids
        }
        if any(b" " in surface.lstrip(b" ") for surface in id_to_bytes.values()):
            raise ValueError(f"{model_path} has pieces that span several words")
        scores = np.array(model.get_score(list(ids)))
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(ids) + 1)
            scores = np.log(zipf / zipf.sum())
        prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(SPACE_MARK) else ""
        )
        surfaces = [id_to_bytes.get(piece, b"") for piece in ids]
        return cls(surfaces, scores, text_ids, np.array(byte_ids), prefix)


def sample_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.2,
    seed: int = 0,
    key_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a ``piece_ids`` column with a sampled segmentation of each full text.

    Sampling depends only on the row's key, its text and ``seed``, so it is deterministic across
    retries and repartitioning; pass the epoch as the seed to resample. An ``alpha`` of 0 samples
    uniformly, while a large value picks the most probable segmentation. Encoding is lossless:
    texts are not normalised, and out-of-vocabulary characters fall back to bytes.

    Null or empty texts produce no pieces, null keys are valid, and duplicate rows get the same
    pieces. All rows and columns are preserved, except that an existing ``piece_ids`` is replaced.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    sampler = Shared(
        docs.sparkSession, PieceSampler(Vocabulary.load(model_path), alpha)
    )

    def sample_batch(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        return sampler.value.sample(texts, seeds.to_numpy().view(np.uint64))

    sample_udf = make_text_udf(sample_batch, "array<int>")
    row_seed = xxhash64(lit(seed).cast("long"), col(key_column).cast("string"))
    return docs.withColumn(
        "piece_ids", sample_udf(sanitise_text(text_column), row_seed)
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_column: str = "piece_ids"
) -> DataFrame:
    """Decode each list of piece ids into a ``decoded`` column, replacing any existing one.

    A null list decodes to an empty string. Null, control and unknown ids are skipped, and invalid
    UTF-8 sequences are replaced with U+FFFD.
    """
    vocabulary = Vocabulary.load(model_path)
    surfaces = pa.array([*vocabulary.surfaces, b""])
    prefix = vocabulary.prefix

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        empty_id = len(surfaces) - 1
        for id_lists in batches:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            for chunk in iter_bounded_slices(offsets, SLICE_BYTES):
                ids = id_lists[chunk].flatten().fill_null(empty_id).to_numpy()
                pieces = surfaces.take(
                    np.where((ids < 0) | (ids > empty_id), empty_id, ids)
                )
                bounds = offsets[chunk.start : chunk.stop + 1] - offsets[chunk.start]
                texts = pc.binary_join(to_list_array(bounds, pieces), b"")
                trimmed = pc.binary_replace_slice(texts, 0, len(prefix), b"")
                yield pc.if_else(pc.starts_with(texts, prefix), trimmed, texts)

    decode_udf = arrow_udf(decode_batches, "binary")
    return df.withColumn(
        "decoded", make_valid_utf8(decode_udf(ids_column).cast("string"))
    )


class _Lattice(NamedTuple):
    """Segmentation lattice for a batch of words. Edges are pieces, grouped by end node.

    Words are sorted by descending length. Node ``columns[t] + w`` is the position after byte ``t``
    of word ``w``, and node -1 is the start of every word.
    """

    columns: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray


class PieceSampler:
    """Samples segmentations for a batch of texts, vectorised across words."""

    def __init__(self, vocabulary: Vocabulary, alpha: float) -> None:
        self._prefix = vocabulary.prefix
        self._sizes = np.array([len(surface) for surface in vocabulary.surfaces])
        self._weights = alpha * vocabulary.log_probs
        min_weight = self._weights[vocabulary.text_ids].min()
        self._weights[vocabulary.byte_ids] = min_weight - BYTE_FALLBACK_PENALTY

        # Build a byte-level trie of the pieces. The first 256 states are the single bytes.
        trie: dict[int, int] = {}
        pieces = dict(enumerate(vocabulary.byte_ids))
        for piece in vocabulary.text_ids:
            state, *rest = vocabulary.surfaces[piece]
            for byte in rest:
                state = trie.setdefault(state << 8 | byte, 256 + len(trie))
            pieces[state] = piece
        self._steps = HashIndex.of(mix64(np.array(list(trie), np.uint64)))
        self._piece_of_state = np.array(
            [pieces.get(i, -1) for i in range(256 + len(trie))]
        )

    def sample(self, texts: pa.Array, seeds: np.ndarray) -> pa.ListArray:
        """Sample piece ids for each text, using a random stream derived from its seed."""
        texts = texts.cast(pa.string())
        prefixed = pc.binary_join_element_wise(self._prefix, texts, "")
        data, bounds = to_utf8_buffer(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        starts, lengths = _split_words(data, bounds)
        _, unique_idx, word_ids, _ = np.unique_all(hash_spans(data, starts, lengths))
        longest_first = np.argsort(-lengths[unique_idx])
        unique_idx = unique_idx[longest_first]
        word_ids = np.argsort(longest_first)[word_ids]

        # Each byte's random number depends only on the seed and the byte's offset within its text.
        streams = mix64(seeds) - bounds[:-1].astype(np.uint64) * GOLDEN_GAMMA
        streams = streams[offsets_to_segment_ids(np.searchsorted(starts, bounds))]
        piece_by_end = np.full(len(data), -1, np.int32)
        for chunk in iter_bounded_slices(
            lengths_to_offsets(lengths[unique_idx]), LATTICE_BYTES
        ):
            lattice = self._lattice(
                data, starts[unique_idx[chunk]], lengths[unique_idx[chunk]]
            )
            idx = np.flatnonzero((word_ids >= chunk.start) & (word_ids < chunk.stop))
            nodes = lattice.columns[lengths[idx] - 1] + word_ids[idx] - chunk.start
            last_bytes = starts[idx] + lengths[idx] - 1
            for offsets, pieces in self._sample_backward(
                lattice, nodes, last_bytes, streams[idx]
            ):
                piece_by_end[offsets] = pieces
        ends = np.flatnonzero(piece_by_end >= 0)
        return to_list_array(np.searchsorted(ends, bounds), piece_by_end[ends])

    def _sample_backward(
        self,
        lattice: _Lattice,
        nodes: np.ndarray,
        last_bytes: np.ndarray,
        streams: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sample pieces backward from each word's end, yielding last-byte offsets and piece ids."""
        edge_probs = self._filter_forward(lattice)
        while len(nodes):
            uniform = (
                mix64(streams + last_bytes.view(np.uint64) * GOLDEN_GAMMA) >> 32
            ) / 2.0**32
            edges = _sample_edges(lattice.first_edge[nodes], edge_probs, uniform)
            pieces = lattice.piece[edges]
            yield last_bytes, pieces
            nodes = lattice.source[edges]
            last_bytes = last_bytes - self._sizes[pieces]
            active = np.flatnonzero(nodes >= 0)
            nodes = nodes[active]
            last_bytes = last_bytes[active]
            streams = streams[active]

    def _lattice(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> _Lattice:
        """Build the lattice with a vectorised trie traversal from every byte of every word."""
        columns = lengths_to_offsets(
            np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        )
        column = offsets_to_segment_ids(columns)
        word = np.arange(len(column)) - columns[column]
        byte = data[starts[word] + column].astype(np.int64)
        next_node = np.where(column + 1 < lengths[word], columns[column + 1] + word, -1)
        source = np.where(column > 0, columns[column - 1] + word, -1)

        matches = []
        in_degrees = np.zeros(len(column), np.int64)
        node, state = np.arange(len(column)), byte
        while len(node):
            piece = self._piece_of_state[state]
            hits = np.flatnonzero(piece >= 0)
            matches.append((node[hits], source[hits], piece[hits]))
            in_degrees[node[hits]] += 1
            node = next_node[node]
            transition = self._steps.find(
                mix64((state << 8 | byte[node]).view(np.uint64))
            )
            active = np.flatnonzero((node >= 0) & (transition >= 0))
            node = node[active]
            source = source[active]
            state = 256 + transition[active]

        # Fill each node's edges in reverse order so that the longest piece comes first.
        first_edge = lengths_to_offsets(in_degrees)
        lattice = _Lattice(
            columns, first_edge, *np.empty((2, first_edge[-1]), np.int64)
        )
        write_pos = first_edge[1:].copy()
        for node, source, piece in matches:
            write_pos[node] = edges = write_pos[node] - 1
            lattice.source[edges], lattice.piece[edges] = source, piece
        return lattice

    def _filter_forward(self, lattice: _Lattice) -> np.ndarray:
        """Return each edge's probability, given that a segmentation ends at the edge's end node."""
        log_totals = np.zeros(len(lattice.first_edge))
        edge_probs = np.empty(len(lattice.piece))
        for start, stop in pairwise(lattice.columns.tolist()):
            bounds = lattice.first_edge[start : stop + 1]
            edges = slice(bounds[0], bounds[-1])
            group_starts = bounds[:-1] - bounds[0]
            node = offsets_to_segment_ids(bounds)
            logits = (
                log_totals[lattice.source[edges]] + self._weights[lattice.piece[edges]]
            )
            max_logits = np.maximum.reduceat(logits, group_starts)
            scaled = np.exp(logits - max_logits[node])
            totals = np.bincount(node, scaled)
            edge_probs[edges] = scaled / totals[node]
            log_totals[start:stop] = max_logits + np.log(totals)
        return edge_probs


def _split_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word spans with leading spaces, splitting overlong words at character boundaries."""
    is_space = data == 0x20
    all_true = np.ones(len(data), bool)
    starts, lengths = find_spans(
        all_true, bounds, np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    )
    n_splits = (lengths - 1) // MAX_WORD_BYTES
    if not n_splits.any():
        return starts, lengths
    splits = np.repeat(starts, n_splits) + MAX_WORD_BYTES * concat_ranges(
        np.ones_like(n_splits), n_splits
    )
    while (is_continuation_byte := data[splits] & 0xC0 == 0x80).any():
        splits -= is_continuation_byte
    return find_spans(all_true, starts, splits)


def _sample_edges(
    edges: np.ndarray, edge_probs: np.ndarray, uniform: np.ndarray
) -> np.ndarray:
    """Sample one edge per node by inverse CDF, scanning from each node's first edge."""
    remaining = uniform - edge_probs[edges]
    active = np.flatnonzero(remaining >= 0)
    while len(active):
        edges[active] += 1
        remaining[active] -= edge_probs[edges[active]]
        active = active[remaining[active] >= 0]
    return edges
