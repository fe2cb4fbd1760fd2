"""A text embedding fitted to the documents: TF-IDF over unigrams and bigrams.

Raw term counts are dominated by words common to all notes. Inverse document frequency weighting
(Spärck Jones, 1972) emphasises the zone name, and bigrams distinguish "Harbour Park" from other
harbours and parks. The model is a table of terms, so the vocabulary can be of any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

MODEL = {"term": "bigint", "rarity": "double"}

_WORD = r"[\p{L}\p{N}]+"


def term_counts(df: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Return (key, term, count) for each row's unigrams and bigrams; a term is a 64-bit hash."""
    tokenized = df.selectExpr(
        key_col,
        f"explode(array(regexp_extract_all(lower({text_col}), r'{_WORD}', 0))) AS words",
    )
    word_pairs = tokenized.selectExpr(
        key_col,
        "inline(arrays_zip(words, slice(words, 2, size(words)))) AS (word, following)",
    )
    terms = word_pairs.selectExpr(
        key_col,
        "explode(if(following IS NULL, array(xxhash64(word)),"
        " array(xxhash64(word), xxhash64(word, following)))) AS term",
    )
    return terms.groupBy(key_col, "term").count()


def fit(counts: DataFrame, num_documents: int) -> DataFrame:
    """Compute each term's IDF (``rarity``) from the ``counts`` of ``num_documents`` documents."""
    return counts.groupBy("term").agg(
        expr(f"ln(1 + {num_documents} / count(*)) AS rarity")
    )


def embed(counts: DataFrame, model: DataFrame) -> DataFrame:
    """Return each key's sparse, L2-normalised ``embedding``; empty if no term is in the model."""
    key_col = counts.columns[0]
    weighted_terms = counts.join(model, "term", "left").selectExpr(
        key_col,
        "if(rarity IS NULL, NULL, struct(term, count * rarity AS weight)) AS entry",
    )
    vectors = weighted_terms.groupBy(key_col).agg(
        expr("collect_list(entry) AS entries"),
        expr("sqrt(sum(pow(entry.weight, 2))) AS norm"),
    )
    return vectors.selectExpr(
        key_col,
        "transform(entries, e -> struct(e.term AS term, e.weight / norm AS weight)) embedding",
    )
