"""Helpers for building small synthetic test corpora."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "score",
    "spans",
    "count",
    "digest",
    "n_tokens",
    "kept",
    "range",
    "number",
]

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n ",
    "\t",
    "\x1c",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{SOFT HYPHEN}",
]
EDGE_CASE_FRAGMENTS += [
    "'s",
    "'",
    "ll",
    "word",
    "Éé",
    "×",
    "ǅ",
    "é",
    "123",
    "...",
    "😀",
    "漢字",
    "<|",
    "|>",
]
EDGE_CASE_FRAGMENTS += [
    "<|endoftext|>",
    ",",
    "?!",
    "\0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
]
EDGE_CASE_TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.just(" ")).map(
    "".join
)


def load_reference_encoder(name: str):
    """Return a function that encodes a whole text with the tokenizer file's native library."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "é",
        "er",
        "ha",
        "ing",
        "ly",
        "on",
        "ou",
        "re",
        "sh",
        "st",
        "th",
        "ü",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_chinese_text(seed: int, length: int) -> str:
    """Generate random Chinese characters, deterministically for a given seed."""
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5E00), k=length))
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"x{seed}y{index}"
    return " ".join(words)


def make_corpus_df(spark, rows, id_col: str = "doc_id") -> DataFrame:
    """Build a DataFrame from (id, text) rows, adding every column in ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({id_col: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS}
    )


def sample(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples sorted by ``repr``, for null-safe, order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row) for row in rows), key=repr)
