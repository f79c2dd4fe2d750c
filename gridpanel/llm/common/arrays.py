"""NumPy routines for the ragged arrays of bytes, words and scores that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Spans up to this long are hashed all at once, eight bytes at a time; longer ones one by one.
SHORT_SPAN_BYTES = 64


def build_byte_lookup(members: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is one of ``members``."""
    return np.isin(np.arange(256), list(members))


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings end to end, and the offsets at which they start and end."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs starts when they are laid end to end, and where the last ends."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of runs laid end to end, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Runs that are laid end to end as one Arrow list each."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_bounded_slices(offsets: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive runs in slices of at most ``budget`` elements; a longer run stands alone."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_spans(
    inside: np.ndarray, *breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of true values, which also end at all ``breaks``."""
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    for positions in breaks:
        joined[positions] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    return starts, np.flatnonzero(inside & ~joined[1:]) + 1 - starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    mixed = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of all bytes of each span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    octets = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    head = octets[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(head + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, SHORT_SPAN_BYTES, 8):
        rest = lengths[longer] - done
        part = octets[starts[longer] + done] & LOW_BYTE_MASKS[np.minimum(rest, 8)]
        hashes[longer] = mix64(hashes[longer] ^ part)
        longer = longer[rest > 8]
    for span in longer:
        hashes[span] = xxhash.xxh3_64_intdigest(padded[starts[span] :][: lengths[span]])
    return hashes


class HashIndex:
    """An open-addressing table that numbers well-mixed 64-bit keys in the order they are added."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.size = capacity, 0
        self._keys = np.zeros(capacity + 1, np.uint64)
        self._slots = np.full(2 << capacity.bit_length(), -1, np.int32)

    @classmethod
    def of(cls, keys: np.ndarray) -> HashIndex:
        index = cls(len(keys))
        index.add(keys)
        return index

    def add(self, keys: np.ndarray) -> None:
        """Add keys that are distinct and not yet there."""
        numbers = np.arange(self.size, self.size + len(keys))
        self._keys[numbers] = keys
        self.size += len(keys)
        slots = self._wrap(keys.view(np.int64))
        while len(numbers):
            free = self._slots[slots] < 0
            self._slots[slots[free]] = numbers[free]
            lost = self._slots[slots] != numbers
            numbers = numbers[lost]
            slots = self._wrap(slots[lost] + 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1."""
        slots = self._wrap(keys.view(np.int64))
        found = self._slots[slots].astype(np.int64)
        probing = np.flatnonzero((found >= 0) & (self._keys[found] != keys))
        slots = slots[probing]
        while len(probing):
            slots = self._wrap(slots + 1)
            found[probing] = numbers = self._slots[slots]
            again = (numbers >= 0) & (self._keys[numbers] != keys[probing])
            probing, slots = probing[again], slots[again]
        return found

    def _wrap(self, slots: np.ndarray) -> np.ndarray:
        return slots & (len(self._slots) - 1)


class TopK:
    """For each of several queries the ``k`` items of lowest cost so far, ties to the lower item.

    Places that are still empty have an infinite cost.
    """

    def __init__(self, queries: int, k: int) -> None:
        self.costs = np.full((queries, k), np.inf)
        self.items = np.zeros((queries, k), np.int64)

    @property
    def worst(self) -> np.ndarray:
        """The cost that a newcomer has to match, for each query."""
        return self.costs[:, -1]

    def offer(self, queries: np.ndarray, items: np.ndarray, costs: np.ndarray) -> None:
        """Take note of the cost of an item for a query; no pair may be offered twice."""
        good = costs <= self.worst[queries]
        touched = np.unique(queries[good])
        k = self.costs.shape[1]
        queries = np.concatenate([np.repeat(touched, k), queries[good]])
        items = np.concatenate([self.items[touched].ravel(), items[good]])
        costs = np.concatenate([self.costs[touched].ravel(), costs[good]])
        order = np.lexsort((items, costs, queries))
        best = order[np.searchsorted(queries[order], touched)[:, None] + np.arange(k)]
        self.costs[touched], self.items[touched] = costs[best], items[best]
