"""Shingle containment checks and MinHash sketches for detecting benchmark leaks in documents."""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from kerbwatch.llm import arrays
from kerbwatch.llm.rows import ROW_KEY

LEAKS_SCHEMA = (
    f"key {ROW_KEY}, item_id bigint, shared_shingles bigint, item_shingles bigint"
)
# A shingle is rare if it appears in at most this many items.
RARE_SHINGLE_ITEM_THRESHOLD = 4

# Scripts that don't separate words (Thai, Lao, Myanmar, Khmer, kana and Han), and their full-width
# punctuation. In UTF-8, each of these characters has a lead byte outside _NARROW_BYTES.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]"
)
_WIDE_PUNCTUATION_PATTERN = re.compile(r"[\u3000-\u303f\uff01-\uff0f\uff1a-\uff20]")
_NARROW_BYTES = bytes(range(0xE0))

# A benchmark item's id and its normalised text.
Item = tuple[int | None, bytes]


class Sketch(NamedTuple):
    """An item's rarest ``shingles``, their size bucket and the number of ``hashes`` required."""

    shingles: np.ndarray
    stretch: int
    hashes: int


@dataclass(frozen=True)
class Containment:
    """Settings and checks for detecting leaked benchmark items by shingle containment.

    An item has leaked if a document contains at least ``threshold`` of its distinct shingles.
    Shingles are n-grams of ``shingle_words`` lower-cased words, and any non-alphanumeric ASCII
    character separates words. In scripts without spaces, each character is a word. An item shorter
    than ``shingle_words`` is treated as a single shingle.

    The index misses a leak at the threshold with probability at most ``miss_probability``.
    ``block_bytes`` caps the broadcast size: the whole index is broadcast if it fits, and otherwise
    a filter of its keys.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6
    block_bytes: int = 64 << 20

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or not 0 < self.miss_probability < 1:
            raise ValueError("threshold and miss_probability must lie between 0 and 1")
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be positive")

    def spare(self, num_shingles: int) -> int:
        """Return how many of an item's shingles can be missing while it still counts as leaked."""
        return num_shingles - math.ceil(self.threshold * num_shingles - 1e-9)

    def width(self, item_text: bytes) -> int:
        """Return the words per shingle for an item's ``normalise_text`` output, or 0 if blank."""
        return min(len(item_text.split(None, self.shingle_words)), self.shingle_words)

    def sketch(self, shingles: np.ndarray, item_counts: np.ndarray) -> Sketch:
        """Build an item's sketch, given the number of items containing each of its ``shingles``.

        A hash function detects a leak if the sketched shingle with the minimum hash appears in the
        document and is also the minimum of its window there.
        """
        max_missing = self.spare(len(shingles))
        size = min(
            max(
                int((item_counts <= RARE_SHINGLE_ITEM_THRESHOLD).sum()),
                max_missing + max_missing // 4 + 1,
            ),
            len(shingles),
        )
        window_size = 1 << (size - 1).bit_length()
        jaccard = (size - max_missing) / (size + window_size - 1)
        num_perm = (
            math.ceil(math.log(self.miss_probability, 1 - jaccard))
            if jaccard < 1
            else 1
        )
        return Sketch(
            shingles[np.argsort(item_counts, kind="stable")[:size]],
            window_size,
            num_perm,
        )

    def holds(self, doc_shingles: np.ndarray, item_shingles: np.ndarray) -> bool:
        """Return whether the sorted ``doc_shingles`` contain ``threshold`` of ``item_shingles``."""
        return len(item_shingles) - _count_matches(
            doc_shingles, item_shingles
        ) <= self.spare(len(item_shingles))

    def confirmed(
        self, text: bytes, items: Sequence[Item], width: int
    ) -> Iterator[tuple]:
        """Verify candidate ``items`` against ``text`` using exact shingle matching.

        Yields (item id, shared shingle count, item shingle count) for each leak.
        """
        doc_shingles, *shingle_sets = arrays.exact_shingles(
            [text, *(item for _, item in items)], width
        )
        for (item_id, _), item_shingles in zip(items, shingle_sets):
            if self.holds(doc_shingles, item_shingles):
                yield item_id, _count_matches(doc_shingles, item_shingles), len(
                    item_shingles
                )


def normalise_text(text: bytes) -> bytes:
    """Convert ``text`` to lower-cased words separated only by spaces."""
    lower = text.decode(errors="replace").lower()
    if text.translate(None, _NARROW_BYTES):
        lower = _UNSPACED_SCRIPT_PATTERN.sub(
            r" \g<0> ", _WIDE_PUNCTUATION_PATTERN.sub(" ", lower)
        )
    return lower.encode().translate(arrays.SPLIT_AT_PUNCTUATION)


def hash_text_shingles(
    words: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of all texts in order, and the shingle count per text."""
    shingle_counts = np.maximum(np.diff(bounds) - width + 1, 0)
    text_idx, offset = arrays.segment_indices(shingle_counts)
    return (
        arrays.shingle_hashes(words, width)[bounds[text_idx] + offset],
        shingle_counts,
    )


def shingle_windows(
    shingle_counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of each non-overlapping window of shingles."""
    text_idx, window_idx = arrays.segment_indices(-(-shingle_counts // window_size))
    return (
        text_idx,
        arrays.sizes_to_offsets(shingle_counts)[text_idx] + window_idx * window_size,
    )


def _count_matches(doc_shingles: np.ndarray, item_shingles: np.ndarray) -> int:
    if not len(doc_shingles):
        return 0
    return np.count_nonzero(
        doc_shingles.take(np.searchsorted(doc_shingles, item_shingles), mode="clip")
        == item_shingles
    )
