"""Order-preserving packing of documents into fixed-length training sequences.

Documents are range-partitioned by id into runs, one per task. Each task tokenises its run in
chunks and uses dynamic programming to choose the minimum-cost cuts in each chunk. The texts are
shuffled once and tokenised once.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    rpad,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gridpanel.llm.common.arrays import (
    build_byte_lookup,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_buffer,
)
from gridpanel.llm.common.frames import sanitise_text
from gridpanel.llm.common.tasks import release_memory
from gridpanel.llm.pretokens import TokenCacheConfig, PreTokenEncoder, broadcast_encoder

PIECE_SCHEMA = """
    id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary
"""
IS_SENTENCE_END = build_byte_lookup(b".!?")
IS_LINE_END = build_byte_lookup(b"\r\n")
# Candidate cut positions per window length inside a long sentence.
CUTS_PER_WINDOW = 128
# Cap on the number of runs; larger inputs get longer runs instead.
MAX_RUNS = 50_000
SAMPLES_PER_RUN = 16
SEQUENCES_PER_RUN = 1 << 32


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    A cut between documents is free, one between sentences costs ``split_penalty``, and one inside
    a sentence costs ``truncation_penalty``. Mid-sentence cuts are considered only in sentences
    longer than that penalty or the window. Cuts are optimal within each chunk of
    ``stretch_bytes`` of text, and each task processes about ``run_bytes``.
    """

    window: int = 2048
    end_id: int = 1
    split_penalty: int = 24
    truncation_penalty: int = 96
    stretch_bytes: int = 2 << 20
    run_bytes: int = 12 << 20

    def __post_init__(self) -> None:
        if min(self.window, self.stretch_bytes, self.run_bytes) < 1:
            raise ValueError("the window, stretches and runs need a positive size")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece of a document in a sequence.

    Each document is tokenised in full and terminated with ``end_id``. A piece holds the document
    id, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian 32-bit
    integers. Sequence ids increase with the integer document ids, with a gap after each run. The
    result does not depend on how the input is partitioned.

    A null or empty text yields only ``end_id``, and a long text spans multiple sequences. Rows with
    a null id come first; rows with duplicate ids are all packed, ordered by text. Other columns
    are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        sanitise_text(text_column).alias("text"),
    )
    encoder = broadcast_encoder(
        docs, text_column, tokenizer_path, TokenCacheConfig(), keep_ids=True
    )
    run_starts = _sample_run_boundaries(texts, config.run_bytes)

    def assign_runs(ids: pa.Array) -> pa.Array:
        filled_ids = ids.fill_null(np.iinfo(np.int64).min).to_numpy()
        return pa.array(np.searchsorted(run_starts, filled_ids, "right"), pa.int32())

    def pack_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_id = 0
        for chunk in _rebatch_by_bytes(batches, config.stretch_bytes):
            sequence_id = max(sequence_id, chunk["run"][0].as_py() * SEQUENCES_PER_RUN)
            pieces = _pack_batch(chunk, encoder.value, config, sequence_id)
            sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces
        release_memory()

    return (
        texts.withColumn("run", arrow_udf(assign_runs, "int")("id"))
        .repartitionById(len(run_starts) + 1, "run")
        .sortWithinPartitions("id", "text")
        .mapInArrow(pack_run, PIECE_SCHEMA)
        .withColumnRenamed("id", id_column)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into ``ids`` padded to the window, with ``n_tokens`` and ``piece_offsets``.

    Sequences whose length is a power of two can be batched as is, so they are not padded.
    """
    length = F.sum("length")
    padded_length = when(bit_count(length) == 1, length).otherwise(window).cast("int")
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return pieces.groupBy("sequence_id").agg(
        length.alias("n_tokens"),
        sorted_pieces["offset"].alias("piece_offsets"),
        rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], window: int
) -> list[int]:
    """Return the cut positions, including both endpoints, that minimise padding plus penalties.

    Padding is the total window capacity minus the fixed token count, so each window simply costs
    its size. The best predecessor of a cut is then the cheapest one at most a window earlier,
    tracked with a monotonic queue. Adjacent positions must be at most ``window`` apart.
    """
    costs = [0] * len(positions)
    predecessors = [0] * len(positions)
    queue = deque([0])
    for cut in range(1, len(positions)):
        min_position = positions[cut] - window
        while positions[queue[0]] < min_position:
            queue.popleft()
        predecessors[cut] = queue[0]
        costs[cut] = cost = costs[queue[0]] + window + penalties[cut]
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(cut)
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[cut] for cut in reversed(path)]


def _sample_run_boundaries(texts: DataFrame, run_bytes: int) -> np.ndarray:
    """Return deterministic boundary ids that split the documents into runs of similar byte size.

    Documents are sampled by a hash of their id, with probability proportional to their size.
    """
    uniform = shiftrightunsigned(xxhash64("id"), 11) / float(1 << 53)
    sample = (
        texts.select("id", (uniform / (octet_length("text") + 1)).alias("priority"))
        .filter(col("id").isNotNull() & (col("priority") < SAMPLES_PER_RUN / run_bytes))
        .orderBy("priority", "id")
        .limit(MAX_RUNS * SAMPLES_PER_RUN)
    )
    return np.unique(
        np.sort(sample.toArrow()["id"].to_numpy())[SAMPLES_PER_RUN::SAMPLES_PER_RUN]
    )


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group a run's rows into chunks by cumulative byte offset, regardless of input batching."""

    def iter_chunk_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        base_offset = 0
        for batch in batches:
            offsets = (
                base_offset
                + to_utf8_buffer(batch["text"])[1]
                + np.arange(len(batch) + 1)
            )
            chunk_ids, starts = np.unique(
                offsets[:-1] // chunk_bytes, return_index=True
            )
            for chunk_id, (start, stop) in zip(
                chunk_ids, pairwise([*starts, len(batch)])
            ):
                yield chunk_id, batch[start:stop]
            base_offset = offsets[-1]

    for _, slices in groupby(iter_chunk_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


def _pack_batch(
    docs: pa.RecordBatch,
    encoder: PreTokenEncoder,
    config: PackingConfig,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_ids, doc_bounds, sentence_ends = _build_token_stream(
        docs["text"], encoder, config.end_id
    )
    positions, penalties = _find_candidate_cuts(doc_bounds, sentence_ends, config)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.window)
    )
    piece_bounds = _sorted_union(cuts, doc_bounds)
    starts = piece_bounds[:-1]
    doc_idx = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_idx = np.searchsorted(cuts, starts, "right") - 1
    buffers = [
        None,
        pa.py_buffer((4 * piece_bounds).astype(np.int32)),
        pa.py_buffer(token_ids.astype("<u4")),
    ]
    return pa.record_batch(
        {
            "id": docs["id"].take(doc_idx),
            "start": starts - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": starts - cuts[sequence_idx],
            "ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )


def _build_token_stream(
    texts: pa.Array, encoder: PreTokenEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return concatenated token ids, document boundaries, and sentence ends within documents."""
    data, _ = to_utf8_buffer(texts)
    text_starts, byte_ends, token_counts, token_ids = encoder.encode(texts)
    token_offsets = lengths_to_offsets(token_counts)
    text_bounds = token_offsets[text_starts]
    is_sentence_start = np.zeros(len(token_offsets), bool)
    is_sentence_start[1:-1] = (
        IS_SENTENCE_END[data[byte_ends[:-1] - 1]] | IS_LINE_END[data[byte_ends[:-1]]]
    )
    is_sentence_start[text_starts] = False
    sentence_starts = np.flatnonzero(is_sentence_start)
    end_ids_before = np.searchsorted(text_starts, sentence_starts, "right") - 1
    return (
        np.insert(token_ids, text_bounds[1:], end_id),
        text_bounds + np.arange(len(text_bounds)),
        token_offsets[sentence_starts] + end_ids_before,
    )


def _find_candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions where a sequence may end, and the penalty for each."""
    boundaries = _sorted_union(doc_bounds, sentence_ends)
    lengths = np.diff(boundaries)
    step = max(1, config.window // CUTS_PER_WINDOW)
    is_long = lengths > min(config.window, config.truncation_penalty)
    inner_cut_counts = np.where(is_long, (lengths - 1) // step, 0)
    inner_cuts = np.repeat(boundaries[:-1], inner_cut_counts) + step * concat_ranges(
        np.ones_like(lengths), inner_cut_counts
    )
    positions = np.sort(np.concatenate([boundaries, inner_cuts]))
    penalties = np.full(len(positions), config.truncation_penalty)
    penalties[np.searchsorted(positions, sentence_ends)] = config.split_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions, penalties


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sorted arrays of positions into one sorted, deduplicated array."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return merged[np.diff(merged, prepend=-1) > 0]
