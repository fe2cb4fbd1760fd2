"""A common interface over tokenizer formats that reports where an encoding can be safely split."""

import codecs
import os
import re
import string
from array import array
from collections.abc import Iterator, Sequence
from functools import cached_property, reduce
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers

from kerbwatch.llm import arrays

_CACHE_BITS = 21
_KEY_BYTES = 32
_POOL_IDS = 1 << 24
_PART_LENGTH = 1 << 20
_WORD_END = re.compile(r" (?<=\S )")
_UP_TO_LAST_WORD_END = re.compile(r"(?s:.*) (?<=\S )")

# Latin letters, classified the same in every Unicode version, and common word-ending punctuation.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
_PUNCTUATION = ".,;:!?\n"
_FIRST_BYTES_OF_LETTERS = [*string.ascii_letters.encode(), *range(0xC3, 0xCA)]
_PLAIN_WORD = re.compile(rf" ?[{_LETTERS}]+")
_STARTS_PRE_TOKEN = re.compile(rf"\S[ \n]|[{_LETTERS}][{_PUNCTUATION}]")


class EncodedText(NamedTuple):
    """Token ids, and the stable boundaries as (code point offset, number of preceding tokens)."""

    ids: list[int]
    boundaries: list[tuple[int, int]]


class Encoder:
    """A tokenizer without BOS/EOS tokens, truncation or padding.

    It stores the tokenizer file's contents, so executors don't need access to the file.
    """

    def __init__(self, definition: bytes):
        self.definition = definition

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def encode(self, text: str) -> EncodedText:
        """Tokenize ``text`` and return its token ids and the boundaries that no merge can cross.

        Boundaries near either end are excluded: splitting the text there may have broken a special
        token or removed context that a regex lookahead needs.
        """
        ids, boundaries, margin = self._with_boundaries(text)
        interior = [
            boundary
            for boundary in boundaries
            if margin <= boundary[0] <= len(text) - margin
        ]
        return EncodedText(ids, interior[2:-2])

    def abridge(self, chunks: Sequence[tuple[str, int, int]]) -> list[tuple[str, int]]:
        """Remove words from the middle of texts where counting tokens is faster than encoding.

        For each (text, head, tail), return the remaining text, which keeps at least the first
        ``head`` and last ``tail`` code points, and the number of tokens removed.
        """
        return [(text, 0) for text, _, _ in chunks]

    def ids_of(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each full text."""
        return [np.array(self._with_boundaries(text)[0], np.uint32) for text in texts]

    def _with_boundaries(
        self, text: str
    ) -> tuple[list[int], list[tuple[int, int]], int]:
        raise NotImplementedError


def load_encoder(path: str, folder: str | None = None) -> Encoder:
    """Load an encoder from a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

    Relative paths are resolved against ``folder``, which defaults to the TOKENIZER_DIR environment
    variable.
    """
    file = Path(folder or os.environ.get("TOKENIZER_DIR", ""), path)
    encoder_classes = {".json": JsonEncoder, ".model": PieceEncoder}
    if file.suffix not in encoder_classes:
        raise ValueError(f"{path} is neither a .json nor a .model file")
    return encoder_classes[file.suffix](file.read_bytes())


class JsonEncoder(Encoder):
    """Hugging Face encoder. Pre-tokens are encoded independently, so their starts are stable."""

    def abridge(self, chunks: Sequence[tuple[str, int, int]]) -> list[tuple[str, int]]:
        """Remove the middle of each text and count its tokens using a cache.

        The byte-level regex always starts a pre-token at a space that follows a word, so the tokens
        between two such spaces don't depend on the surrounding text.
        """
        if not chunks or not self._splits_at_spaces:
            return super().abridge(chunks)
        remainders, middles = zip(*(_split_ends_and_middle(*chunk) for chunk in chunks))
        return list(zip(remainders, self._counts.totals(middles)))

    def ids_of(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return token ids using a per-word cache. Long texts are chunked to bound memory use."""
        if not self._splits_at_spaces:
            return super().ids_of(texts)

        def encode_in_chunks(text: str) -> np.ndarray:
            return np.concatenate(
                [self._ids.of([chunk])[0] for chunk in _split_at_word_ends(text)]
            )

        short_text_ids = iter(
            self._ids.of([text for text in texts if len(text) <= _PART_LENGTH])
        )
        return [
            (
                next(short_text_ids)
                if len(text) <= _PART_LENGTH
                else encode_in_chunks(text)
            )
            for text in texts
        ]

    def _with_boundaries(self, text: str):
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        boundaries = [
            (offsets[i][0], i)
            for i in range(1, len(word_ids))
            if word_ids[i] != word_ids[i - 1] and offsets[i][0] >= offsets[i - 1][1]
        ]
        return encoding.ids, boundaries, self._longest_special

    @cached_property
    def _tokenizer(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _longest_special(self) -> int:
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return max((len(token.content) for token in special_tokens), default=0)

    @cached_property
    def _splits_at_spaces(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                " " in token.content or token.rstrip for token in special_tokens
            )
        )

    @cached_property
    def _counts(self) -> "_TokenCounts":
        return _TokenCounts(self._tokenizer, np.uint8)

    @cached_property
    def _ids(self) -> "_TokenIds":
        return _TokenIds(self._tokenizer)


def _split_at_word_ends(text: str) -> Iterator[str]:
    start = 0
    while space := _WORD_END.search(text, start + _PART_LENGTH):
        yield text[start : space.start()]
        start = space.start()
    yield text[start:]


def _split_ends_and_middle(text: str, head: int, tail: int) -> tuple[str, str]:
    """Return the joined ends of ``text`` and the whole words between, with their leading spaces."""
    first = _WORD_END.search(text, head)
    last = first and _UP_TO_LAST_WORD_END.match(
        text, first.start(), max(len(text) - tail, 0)
    )
    start, end = (first.start(), last.end() - 1) if last else (0, 0)
    return text[:start] + text[end:], text[start:end]


class _PieceCache:
    """Splits texts into pieces of whole pre-tokens (mostly words) and caches an integer for each.

    The cache is a fixed-size, direct-mapped hash table. Each key is the piece itself, padded with a
    byte that never occurs in UTF-8, so a hash collision can't return another piece's value.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer, value_dtype: type):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        special_tokens = tokenizer.get_added_tokens_decoder().values()
        self._has_plain_special = any(
            _PLAIN_WORD.fullmatch(token.content) for token in special_tokens
        )
        # Never split inside a special token or inside the whitespace that it strips.
        delimiters = set(f" {_PUNCTUATION}").difference(
            *(token.content + "\n" * token.lstrip for token in special_tokens)
        )
        self._is_stop = bytes(chr(byte) in delimiters for byte in range(256))
        self._padding = np.triu(
            np.full((_KEY_BYTES + 1, _KEY_BYTES), 255, np.uint8)
        ).view("<u8")
        self._keys = np.tile(self._padding[0], (1 << _CACHE_BITS, 1))
        self._numbers = np.zeros(1 << _CACHE_BITS, value_dtype)
        # Byte-level vocabularies map bytes with no visible Latin-1 character to U+0100 and above.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        self._alphabet = "".join(
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        )

    def numbers(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each piece of ``texts``, and each text's offsets into that array."""
        encoded = [text.encode() for text in texts]
        data = b"".join(encoded)
        offsets = arrays.sizes_to_offsets([len(text) for text in encoded])
        split_points = np.sort(
            np.concatenate([offsets, *self._cuts(data)]), kind="stable"
        )
        return self._piece_numbers(data, split_points), np.searchsorted(
            split_points, offsets
        )

    def _cuts(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return offsets of delimiters that start a pre-token and of letters after a lone newline."""
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(data.translate(self._is_stop), bool)
        )
        # Three bytes of context cover any whitespace or Latin letter just before a delimiter.
        ngrams, codes = _factorize(
            pa.array(arrays.byte_ngrams(b"   " + data)[delimiter_offsets].astype("<u4"))
        )
        pairs = (
            ngram.to_bytes(4, "little").decode(errors="replace")[-2:]
            for ngram in ngrams
        )
        split_points = delimiter_offsets[
            np.fromiter(map(bool, map(_STARTS_PRE_TOKEN.match, pairs)), bool)[codes]
        ]
        raw = np.frombuffer(data + b" ", np.uint8)
        line_starts = split_points[raw[split_points] == ord("\n")] + 1
        return (
            split_points,
            line_starts[np.isin(raw[line_starts], _FIRST_BYTES_OF_LETTERS)],
        )

    def _piece_numbers(self, data: bytes, split_points: np.ndarray) -> np.ndarray:
        sizes = np.diff(split_points)
        windows = np.ndarray(
            len(data) + 1, f"V{_KEY_BYTES}", data + bytes(_KEY_BYTES), strides=[1]
        )
        keys = windows[split_points[:-1], None].view("<u8") | self._padding.take(
            sizes, 0, mode="clip"
        )
        hashes = reduce(
            lambda acc, word: (acc ^ word) * arrays.ODD_MULTIPLIER, keys.T, 0
        )
        slots = (hashes >> (64 - _CACHE_BITS)).view(np.int64)
        values = self._numbers[slots].astype(np.int64)
        cacheable = sizes <= _KEY_BYTES
        misses = np.flatnonzero(
            ~reduce(np.logical_and, (self._keys.take(slots, 0) == keys).T, cacheable)
        )

        pieces = pa.LargeStringArray.from_buffers(
            len(sizes), *map(pa.py_buffer, (split_points, data))
        )
        distinct, codes = _factorize(pieces.take(misses))
        values[misses] = np.fromiter(map(self._number, distinct), np.int64)[codes]
        misses = misses[cacheable[misses]]
        target_slots, first_indices = np.unique(slots[misses], return_index=True)
        self._keys[target_slots], self._numbers[target_slots] = (
            keys[misses[first_indices]],
            values[misses[first_indices]],
        )
        return values

    def _encode(self, piece: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(piece) and not self._has_plain_special:
            byte_level_text = codecs.charmap_decode(
                piece.encode(), None, self._alphabet
            )[0]
            return [token.id for token in self._merge(byte_level_text)]
        return self._tokenizer.encode(piece, add_special_tokens=False).ids

    def _number(self, piece: str) -> int:
        raise NotImplementedError


class _TokenCounts(_PieceCache):
    """Caches the token count of each piece."""

    def totals(self, texts: Sequence[str]) -> list[int]:
        """Return the number of tokens in each text."""
        counts, piece_offsets = self.numbers(texts)
        return np.diff(arrays.sizes_to_offsets(counts)[piece_offsets]).tolist()

    def _number(self, piece: str) -> int:
        return len(self._encode(piece))


class _TokenIds(_PieceCache):
    """Caches each piece's offset into a pool that stores its token count followed by its ids.

    The empty piece is at offset 0. The cache is cleared when the pool is full.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        super().__init__(tokenizer, np.int64)
        self._pool = array("I", [0])

    def of(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if len(self._pool) > _POOL_IDS:
            self._keys[:], self._numbers[:] = self._padding[0], 0
            del self._pool[1:]
        pool_offsets, piece_offsets = self.numbers(texts)
        pool = np.frombuffer(self._pool, np.uint32)
        counts = pool[pool_offsets]
        token_offsets = arrays.sizes_to_offsets(counts)
        ids = pool[
            np.repeat(pool_offsets + 1 - token_offsets[:-1], counts)
            + np.arange(token_offsets[-1])
        ]
        return [
            ids[start:end]
            for start, end in pairwise(token_offsets[piece_offsets].tolist())
        ]

    def _number(self, piece: str) -> int:
        offset, ids = len(self._pool), self._encode(piece)
        self._pool.extend([len(ids), *ids])
        return offset


def _factorize(values: pa.Array) -> tuple[list, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each element's index."""
    encoded = values.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


class PieceEncoder(Encoder):
    """SentencePiece encoder.

    A boundary is stable if no vocabulary piece contains the character bigram that spans it.
    """

    def _with_boundaries(self, text: str):
        encoding = self._processor.encode(text, return_type="offset_mapping")
        tokens = zip(encoding["ids"], (start for start, _ in encoding["offsets"]))
        boundaries = [
            (start, index)
            for index, ((left_id, prev_start), (right_id, start)) in enumerate(
                pairwise(tokens), 1
            )
            if start > prev_start
            and self._spellings[left_id][-1:] + self._spellings[right_id][:1]
            not in self._joined
        ]
        return encoding["ids"], boundaries, self._longest_piece

    @cached_property
    def _processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.definition)

    @cached_property
    def _spellings(self) -> list[str]:
        """The piece string for each id; empty for byte and unknown tokens, which never merge."""
        model = self._processor
        return [
            (
                ""
                if model.is_byte(token_id) or model.is_unknown(token_id)
                else model.id_to_piece(token_id)
            )
            for token_id in range(len(model))
        ]

    @cached_property
    def _joined(self) -> set[str]:
        return {a + b for piece in self._spellings for a, b in pairwise(piece)}

    @cached_property
    def _longest_piece(self) -> int:
        return max(map(len, self._spellings))
