"""Suffix sorting based on prefix-free parsing (Boucher et al., 2019).

Triggers are content-defined windows of a text. A phrase runs from one trigger to the end of the
next, the dictionary holds the distinct phrases, and the parse is the text encoded as a sequence of
dictionary ranks. No phrase suffix longer than a trigger is a proper prefix of another. Text
suffixes can therefore be sorted by the rest of their phrase, then by the parse suffix that follows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kerbwatch.llm import arrays

_SCAN_BYTES = 1 << 18
_KEY_BYTES = 7


class Parse(NamedTuple):
    """Sorted distinct phrases, the texts encoded as phrase ranks, and each text's start index."""

    dictionary: list[bytes]
    symbols: np.ndarray
    firsts: np.ndarray


class SuffixOrder(NamedTuple):
    """Suffixes in byte order, with the longest common prefix (LCP) of each and its predecessor.

    ``shared`` is the exact LCP length if it reaches the end of the suffix's first phrase, and 0
    otherwise.
    """

    text: np.ndarray
    offset: np.ndarray
    shared: np.ndarray


@dataclass(frozen=True)
class Parser:
    """Prefix-free parser that splits texts at trigger windows of ``width`` bytes.

    A window is a trigger if its minimum rolling hash occurs at either end. Unlike the usual
    hash-modulo test, this bounds the phrase length.
    """

    width: int

    @property
    def max_step(self) -> int:
        """Maximum distance in bytes from any position to the next trigger."""
        return self.width - self._hashed_bytes

    @property
    def _hashed_bytes(self) -> int:
        return min(8, self.width // 2)

    def phrase_starts(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's text index and offset. Phrases start at offset 0 and at triggers."""
        data = b"".join(texts)
        bounds = arrays.sizes_to_offsets([len(text) for text in texts])
        triggers = [
            chunk_start
            + self._triggers(
                data[chunk_start : chunk_start + _SCAN_BYTES + self.width - 1]
            )
            for chunk_start in range(0, len(data) - self.width + 1, _SCAN_BYTES)
        ]
        starts = np.sort(np.concatenate([bounds[bounds < len(data)], *triggers]))
        starts = starts[arrays.is_run_start(starts)]
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = (starts == bounds[text_idx]) | (
            starts + self.width <= bounds[text_idx + 1]
        )
        return text_idx[in_bounds], (starts - bounds[text_idx])[in_bounds]

    def parse(self, texts: Sequence[bytes]) -> Parse:
        """Build the dictionary and parse for non-empty ``texts``."""
        text_idx, starts = self.phrase_starts(texts)
        ends = [
            end + self.width if end else None for end in np.roll(starts, -1).tolist()
        ]
        phrases = [
            texts[i][start:end]
            for i, start, end in zip(text_idx.tolist(), starts.tolist(), ends)
        ]
        dictionary = sorted(set(phrases))
        rank_by_phrase = {phrase: index for index, phrase in enumerate(dictionary)}
        return Parse(
            dictionary,
            np.array([rank_by_phrase[p] for p in phrases]),
            arrays.run_starts(text_idx),
        )

    def suffix_order(self, texts: Sequence[bytes], min_length: int) -> SuffixOrder:
        """Sort the suffixes of at least ``min_length`` bytes that start in a text's first phrase.

        Every text must have at least two phrases. Duplicate phrases are suffix-sorted only once,
        so repetitive input is cheaper to process.
        """
        dictionary, symbols, text_starts = self.parse(texts)
        leading_symbols, phrase_by_text = np.unique(
            symbols[text_starts], return_inverse=True
        )
        phrase_ranks, phrase_bounds = _dictionary_suffixes(
            [dictionary[i] for i in leading_symbols]
        )
        parse_ranks = suffix_ranks(symbols, np.diff(text_starts, append=len(symbols)))

        steps = np.diff(phrase_bounds)[phrase_by_text] - self.width
        parse_order = np.argsort(parse_ranks[text_starts + 1], kind="stable")
        tail_lcp = _LcpIndex([texts[i][steps[i] :] for i in parse_order.tolist()])
        suffix_counts = np.clip(
            np.array([len(text) for text in texts]) - min_length + 1, 0, steps
        )
        tail_idx, offset = arrays.segment_indices(suffix_counts[parse_order])
        rank = phrase_ranks[
            phrase_bounds[phrase_by_text[parse_order[tail_idx]]] + offset
        ]

        order = np.argsort(rank * len(texts) + tail_idx)
        rank = rank[order]
        tail_idx = tail_idx[order]
        offset = offset[order]
        text_idx = parse_order[tail_idx]
        lcp = np.zeros(len(order), np.int64)
        tied = np.flatnonzero(~arrays.is_run_start(rank))
        trigger_distance = steps[text_idx[tied]] - offset[tied]
        lcp[tied] = trigger_distance + tail_lcp.between(
            tail_idx[tied - 1], tail_idx[tied]
        )
        return SuffixOrder(text_idx, offset, lcp)

    def _triggers(self, data: bytes) -> np.ndarray:
        ngrams = arrays.byte_ngrams(data, self._hashed_bytes)[
            : len(data) - self._hashed_bytes + 1
        ]
        hashes = (ngrams * arrays.ODD_MULTIPLIER >> np.uint64(32)).astype(np.uint32)
        window_min, span = hashes, 0
        while span < self.max_step:
            shift = min(span + 1, self.max_step - span)
            window_min = np.minimum(window_min[:-shift], window_min[shift:])
            span = span + shift
        return np.flatnonzero(np.minimum(hashes[:-span], hashes[span:]) == window_min)


def suffix_ranks(keys: np.ndarray, sizes: np.ndarray, span: int = 1) -> np.ndarray:
    """Compute the inverse suffix array of concatenated sequences with the given ``sizes``.

    ``keys`` orders the first ``span`` symbols of each suffix. Ties are broken by prefix doubling,
    and equal suffixes share a rank.
    """
    sequence_idx, offset = arrays.segment_indices(sizes)
    suffix_lengths = sizes[sequence_idx] - offset
    ranks = np.zeros(len(keys), np.int64)
    tied = np.arange(len(keys))
    while len(tied):
        order = np.argsort(keys)
        tied = tied[order]
        is_group_start = arrays.is_run_start(keys[order])
        positions = np.arange(len(tied))
        old_group_starts = np.maximum.accumulate(
            positions * arrays.is_run_start(ranks[tied])
        )
        ranks[tied] += (
            np.maximum.accumulate(positions * is_group_start) - old_group_starts
        )
        tied = tied[
            ~(is_group_start & np.roll(is_group_start, -1))
            & (suffix_lengths[tied] >= span)
        ]
        next_ranks = np.where(
            suffix_lengths[tied] > span, ranks.take(tied + span, mode="clip") + 1, 0
        )
        keys = ranks[tied] * (len(ranks) + 1) + next_ranks
        span = 2 * span
    return ranks


def _dictionary_suffixes(phrases: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks of all phrase suffixes and each phrase's offset into that array."""
    sizes = np.array([len(phrase) for phrase in phrases])
    phrase_idx, offset = arrays.segment_indices(sizes)
    prefix_lengths = np.minimum(sizes[phrase_idx] - offset, _KEY_BYTES)
    prefixes = arrays.truncate_ngrams(
        arrays.byte_ngrams(b"".join(phrases)), prefix_lengths
    ).byteswap()
    keys = prefixes | prefix_lengths.astype(np.uint64)
    return suffix_ranks(keys, sizes, _KEY_BYTES), arrays.sizes_to_offsets(sizes)


def longest_common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's maximum LCP length with any other. Requires at least one string."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    adjacent_lcp = np.pad(_adjacent_prefix_lengths([strings[i] for i in order]), 1)
    max_lcp = np.empty(len(strings), np.int64)
    max_lcp[order] = np.maximum(adjacent_lcp[:-1], adjacent_lcp[1:])
    return max_lcp


def _adjacent_prefix_lengths(strings: list[bytes]) -> np.ndarray:
    """Return the LCP length of each pair of adjacent strings."""
    sizes = np.array([len(string) for string in strings])
    matrix = (
        np.array(strings, f"S{sizes.max() + 1}")
        .view(np.uint8)
        .reshape(len(strings), -1)
    )
    mismatches = matrix[1:] != matrix[:-1]
    mismatches[:, -1] = True
    return np.minimum.reduce([mismatches.argmax(axis=1), sizes[1:], sizes[:-1]])


class _LcpIndex:
    """Sparse table that answers LCP queries on sorted strings as range minima of adjacent LCPs."""

    def __init__(self, strings: list[bytes]):
        levels = [_adjacent_prefix_lengths(strings)]
        for level in range(len(strings).bit_length()):
            levels.append(np.minimum(levels[-1], np.roll(levels[-1], -(1 << level))))
        self._minima = np.stack(levels)

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        level = np.log2(right - left).astype(int)
        return np.minimum(
            self._minima[level, left], self._minima[level, right - (1 << level)]
        )
