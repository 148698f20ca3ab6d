"""Prefix-free parsing (Boucher et al. 2019), with suffixes sorted to a fixed depth.

A *trigger* is a fixed-width string whose minimum rolling hash is at its first or last position.
This depends only on the string itself, yet every *window* (a suffix truncated to the depth) is
guaranteed to contain a trigger. A *phrase* runs from one trigger through the next. No phrase suffix
that includes the closing trigger is a prefix of another, so two corpus suffixes can be compared by
their phrase suffixes, with ties broken by the parse suffixes that follow.

A *context* is a phrase plus its *lookahead*, the part of the following parse that its windows
cover. Equal windows have equal first triggers, so each trigger's contexts sort independently.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.llm.batches import concat_ranges

MIN_DEPTH = 16

_WORD_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HALF_WORD_BITS = np.uint64(32)
# Small enough for a batch's hashes to fit in the CPU cache.
_BYTES_PER_BATCH = 1 << 15


class Phrases(NamedTuple):
    """Phrase occurrences, as start offsets of the closing trigger, first window and last window."""

    trigger: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def take(self, selector) -> "Phrases":
        """Select occurrences by index array or boolean mask."""
        return Phrases(
            self.trigger[selector], self.first[selector], self.last[selector]
        )

    def one_per_window(self) -> "Phrases":
        """Explode the occurrences into one entry per window."""
        counts = self.last - self.first + 1
        starts = concat_ranges(self.first, counts)
        return Phrases(np.repeat(self.trigger, counts), starts, starts)


def _sliding_words(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(len(data) - _WORD_BYTES + 1, 0), "<u8", data, strides=(1,))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def hash_strings(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``width`` bytes at each start offset."""
    words = _sliding_words(data)
    state = np.zeros(len(starts), np.uint64)
    for offset in [*range(0, width - _WORD_BYTES, _WORD_BYTES), width - _WORD_BYTES]:
        state ^= words[starts + offset]
        state *= _HASH_MULTIPLIER
        state ^= state >> _HALF_WORD_BITS
    return state.view(np.int64)


def _dense_rank_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a byte matrix and the dense rank of each input row."""
    strings = np.ascontiguousarray(rows).view(f"V{rows.shape[1]}").ravel()
    distinct, ranks = np.unique(strings, return_inverse=True)
    return distinct.view(np.uint8).reshape(len(distinct), -1), ranks


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits text into phrases and sorts their suffixes by the first ``depth`` bytes."""

    depth: int

    def __post_init__(self):
        if self.depth < MIN_DEPTH:
            raise ValueError(
                f"strings of under {MIN_DEPTH} bytes are too short to be matched"
            )

    @property
    def trigger_width(self) -> int:
        """The maximum width that guarantees every window contains a trigger."""
        return (self.depth + _WORD_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        """The number of bytes in a window outside its trigger."""
        return self.depth - self.trigger_width

    @property
    def mean_step(self) -> int:
        """The approximate distance in bytes between consecutive trigger starts."""
        return (self.trigger_width - _WORD_BYTES + 1) // 2

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of all triggers."""
        span = self.trigger_width - _WORD_BYTES
        words = _sliding_words(data)
        matches = [np.zeros(0, np.int64)]
        for start in range(0, len(words) - span, _BYTES_PER_BATCH):
            batch = words[start : start + _BYTES_PER_BATCH + span]
            hashes = (batch * _HASH_MULTIPLIER >> _HALF_WORD_BITS).astype(np.uint32)
            edge_min = np.minimum(hashes[:-span], hashes[span:])
            matches.append(
                start + np.flatnonzero(edge_min == _sliding_minimum(hashes, span + 1))
            )
        return np.concatenate(matches)

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Phrases:
        """Parse the texts delimited by ``offsets``, assigning each window of a text to one phrase."""
        trigger = self.triggers(data)
        triggers_per_text = np.diff(np.searchsorted(trigger, offsets))
        min_starts = np.concatenate([[0], trigger + 1])[:-1]
        first = np.maximum(min_starts, np.repeat(offsets[:-1], triggers_per_text))
        last = np.minimum(
            trigger, np.repeat(offsets[1:], triggers_per_text) - self.depth
        )
        return Phrases(trigger, first, last).take(first <= last)

    def hash_contexts(self, data: np.ndarray, phrases: Phrases) -> np.ndarray:
        """Hash each phrase's context using its first and last windows, which together cover it."""
        first, last = (
            hash_strings(data, pos, self.depth) for pos in (phrases.first, phrases.last)
        )
        return 3 * first + last

    def _sorted_sequels(self, lookaheads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the parse suffixes; return lookahead ranks and the longest common prefix (LCP) array."""
        distinct, ranks = _dense_rank_rows(lookaheads)
        return ranks, np.concatenate(
            [[0], (distinct[1:] != distinct[:-1]).argmax(axis=1)]
        )

    def first_windows(
        self, data: np.ndarray, offsets: np.ndarray, leads: np.ndarray
    ) -> np.ndarray:
        """Return a mask of each window's first occurrence, given contexts in corpus order.

        ``leads`` is the number of bytes before each context's trigger. Entry ``[i, j]`` of the
        result corresponds to the window of context ``i`` that starts ``j`` bytes before the trigger.
        """
        reach, width = self.reach, self.trigger_width
        padded = sliding_window_view(np.pad(data, reach), width + 2 * reach)
        aligned = padded[offsets[:-1] + leads]
        lookahead_sizes = np.diff(offsets) - leads - width
        lookaheads = aligned[:, reach + width :] * (
            np.arange(reach) < lookahead_sizes[:, None]
        )
        lookahead_ranks, lcp = self._sorted_sequels(lookaheads)

        is_first = np.zeros((len(leads), reach + 1), bool)
        rows = np.arange(len(leads))
        phrase_ranks = _dense_rank_rows(aligned[:, reach : reach + width])[1]
        for lead in range(leads.max() + 1):
            if lead:
                # Rank dictionary suffixes by their first byte, then by the rank of the remainder.
                has_lead = leads[rows] >= lead
                rows = rows[has_lead]
                first_byte = aligned[rows, reach - lead].astype(np.int64)
                phrase_ranks = np.unique(
                    first_byte << 32 | phrase_ranks[has_lead], return_inverse=True
                )[1]
            is_full = lookahead_sizes[rows] >= reach - lead
            lookahead_classes = np.cumsum(lcp < reach - lead)
            corpus_ranks = (
                phrase_ranks[is_full] << 32
                | lookahead_classes[lookahead_ranks[rows[is_full]]]
            )
            is_first[
                rows[is_full][np.unique(corpus_ranks, return_index=True)[1]], lead
            ] = True
        return is_first
