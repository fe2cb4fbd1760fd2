"""NumPy helpers with which tasks hash many texts at once."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Tables for bytes.translate. Both lower-case A-Z and turn what separates words into spaces.
SPLIT_AT_WHITESPACE = bytes(
    32 if bytes([c]).isspace() else c for c in range(256)
).lower()
SPLIT_AT_PUNCTUATION = bytes(
    c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
).lower()

_SLICE_BYTES = 1 << 20
_LONG_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches to about a megabyte of ``text``, which bounds the memory of the work on them."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        firsts = run_starts((np.cumsum(sizes) - sizes) // _SLICE_BYTES).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(batch)]):
            yield batch.slice(first, end - first)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(is_run_start(values))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these sizes begin when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of pieces with these sizes, its piece and its index within the piece."""
    piece = np.repeat(np.arange(len(sizes)), sizes)
    return piece, np.arange(len(piece)) - sizes_to_offsets(sizes)[piece]


def byte_ngrams(data: bytes, width: int = 8) -> np.ndarray:
    """The ``width`` bytes (8 at most) at each position as a little-endian number, zero-padded."""
    grams = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    return grams if width == 8 else grams & _LOW_BYTE_MASKS[width]


def truncate_ngrams(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``byte_grams`` values cut to their first ``counts`` bytes."""
    return grams & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * ODD_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each space-separated word, and the bounds of each text among the words."""
    data = b" ".join([b"", *texts, b""])
    edges = run_starts(np.frombuffer(data, np.uint8) == 32)[1:]
    starts = edges[::2]
    sizes = edges[1::2] - edges[::2]
    grams = byte_ngrams(data)
    hashes = mix64(truncate_ngrams(grams[starts], sizes)) + sizes.astype(np.uint64)
    for done in range(8, _LONG_WORD_BYTES, 8):
        rest = np.flatnonzero(sizes > done)
        piece = truncate_ngrams(grams[starts[rest] + done], sizes[rest] - done)
        hashes[rest] = mix64(hashes[rest] ^ piece)
    for word in np.flatnonzero(sizes > _LONG_WORD_BYTES):
        hashes[word] = xxhash.xxh3_64_intdigest(
            data[starts[word] : starts[word] + sizes[word]]
        )
    return hashes, np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )


def exact_shingles(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``width`` space-separated words, as sorted numbers.

    Unlike hashes, two numbers of one call are equal only if their words are.
    """
    pieces = pc.split_pattern(pa.array(texts, pa.large_binary()), b" ")
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    bounds = sizes_to_offsets(is_word)[pieces.offsets.to_numpy()].tolist()
    coded = pieces.values.dictionary_encode()
    words = coded.indices.to_numpy()[is_word]
    base = len(coded.dictionary)
    numbers, limit = words[: max(len(words) - width + 1, 0)].astype(np.int64), base
    for offset in range(1, width):
        if limit * base >= 1 << 63:
            numbers, limit = np.unique(numbers, return_inverse=True)[1], len(numbers)
        numbers, limit = (
            numbers * base + words[offset : offset + len(numbers)],
            limit * base,
        )
    runs = (
        np.sort(numbers[first : max(end - width + 1, 0)])
        for first, end in pairwise(bounds)
    )
    return [own[is_run_start(own)] for own in runs]


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive word hashes."""
    count = max(len(words) - width + 1, 0)
    hashes = words[:count]
    for offset in range(1, width):
        hashes = hashes * ODD_MULTIPLIER + words[offset : offset + count]
    return mix64(hashes)


def permute_hashes(shingles: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """The values of the ``shingles`` under each of ``count`` hash functions."""
    values = shingles.astype(np.uint32)
    multipliers = mix64(np.arange(1, count + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    return (values * multiplier for multiplier in multipliers)


def min_hashes(
    shingles: np.ndarray, starts: np.ndarray, count: int
) -> Iterator[np.ndarray]:
    """For each of ``count`` hash functions, its least value in each run that ``starts`` marks."""
    return (
        np.minimum.reduceat(values, starts)
        for values in permute_hashes(shingles, count)
    )
