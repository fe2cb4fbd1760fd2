"""The default embedder: feature hashing of words (Weinberger et al., 2009).

It runs offline and is deterministic, but it measures word overlap, not semantic similarity.
Each task tokenizes and counts a whole batch of texts in Arrow and NumPy, and hashes each distinct
word once. That is several times faster than hashing every occurrence in a column expression.
"""

import hashlib
import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, replace

from kerbwatch.functions.matrices import normalise
from kerbwatch.functions.vectors import DIMENSIONS
from kerbwatch.models.calls import Embedder, Outcome, UnusableText

_WORD = re.compile(r"[^\W_]+")
_MAX_CACHE_BYTES = 16 << 20
# Approximate memory footprint of one int or dict entry.
_SLOT_BYTES = 40
_TEXTS_PER_BATCH = 512


def tokenize(text: str) -> list[str]:
    """Split ``text`` into lower-case alphanumeric words."""
    return _WORD.findall(text.lower())


class _WordIndexCache(dict):
    """Cache that maps each whitespace-delimited token to the vector indices of its words.

    A word's index is the first four bytes of its MD5 digest, modulo ``dimensions``.
    """

    def __init__(self, dimensions: int) -> None:
        self.dimensions, self._bytes = dimensions, 0

    def __missing__(self, token: str) -> list[int]:
        if self._bytes >= _MAX_CACHE_BYTES:
            self.clear()
            self._bytes = 0
        hashes = (
            hashlib.md5(word.encode(), usedforsecurity=False)
            for word in tokenize(token)
        )
        indices = [
            int.from_bytes(md5.digest()[:4], "big") % self.dimensions for md5 in hashes
        ]
        self._bytes += (
            sys.getsizeof(token)
            + sys.getsizeof(indices)
            + _SLOT_BYTES * (len(indices) + 1)
        )
        return self.setdefault(token, indices)

    def vectors(self, texts: Sequence[str | None]) -> np.ndarray:
        """Return one normalised count vector per text; all zero for a text without words."""
        tokens = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        encoded = tokens.flatten().dictionary_encode()
        index_lookup = [
            self[token] for token in encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        feature_indices = pa.array(index_lookup, pa.list_(pa.int64())).take(
            encoded.indices
        )
        row_indices = (
            pc.list_parent_indices(tokens)
            .take(pc.list_parent_indices(feature_indices))
            .to_numpy()
        )
        flat_indices = (
            row_indices * self.dimensions + feature_indices.flatten().to_numpy()
        )
        counts = np.bincount(flat_indices, minlength=len(texts) * self.dimensions)
        return normalise(counts.reshape(len(texts), self.dimensions))

    def __call__(self, text: str) -> np.ndarray:
        (vector,) = self.vectors([text])
        if not vector.any():
            raise UnusableText("the text has no letter or digit")
        return vector


@dataclass(frozen=True)
class _WordHashingEmbedder(Embedder):
    def outcomes(self, inputs: Sequence[tuple]) -> list[Outcome]:
        results = []
        for batch in batched(inputs, _TEXTS_PER_BATCH):
            vectors = self.call.vectors([text for (text,) in batch]).astype(np.float32)
            results += (
                (vector, None) if has_words else self._attempt(arguments)
                for arguments, vector, has_words in zip(
                    batch, vectors, vectors.any(axis=1)
                )
            )
        return results


def word_hashing(dimensions: int = DIMENSIONS) -> Embedder:
    """Create an embedder that produces L2-normalised vectors of hashed word counts."""
    return _WordHashingEmbedder(_WordIndexCache(dimensions), dimensions=dimensions)


WORD_HASHING = word_hashing()


def word_count(text: str) -> Column:
    """Count the words in the column ``text`` as the embedder tokenizes them; 0 for null."""
    # Lower-casing is costly and only changes the count for U+0130, whose combining dot ends a word.
    normalised_text = replace(text, lit("İ"), lit("İ".lower()))
    num_words = regexp_count(normalised_text, lit(r"[\p{L}\p{N}]+"))
    return coalesce(num_words, lit(0)).cast("bigint")
