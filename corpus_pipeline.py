"""Build training batches from raw documents: filter, deduplicate, decontaminate, redact and pack.

Each stage consumes the output of the previous stage. ``sf_dir`` is the data directory containing
the ``labels`` and ``benchmark`` tables. Every stage treats null text as empty, passes extra columns
through regardless of their names, and returns an empty result for empty input.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession

import kerbwatch
from kerbwatch.llm import (
    credentials,
    decontamination,
    near_duplicates,
    queries,
    toxicity,
)
from kerbwatch.llm.encoders import load_encoder
from kerbwatch.session import build_session, new_scratch_path
from kerbwatch.sources import folders
from kerbwatch.sources.versions import VersionedFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with a toxicity score of 0.5 or more. Scores depend only on text, not on ids."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster by 80% five-word shingle similarity and keep one row for each cluster's lowest id.

    Rows with no words or a null id are never treated as duplicates and are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains 80% of a benchmark item's shingles, regardless of id."""
    return decontamination.drop_leaks(docs, queries.read(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows, updating ``n_chars`` where the text changes."""
    return credentials.redact_secrets(docs, length_column="n_chars")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's sequences to batches and slots; rows without tokens are unassigned."""
    return queries.plan_training_batches(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet.

    Results are written to ``output``, or to the shared scratch space by default. A rerun with the
    same ``output`` resumes after the last completed stage, provided the input files, tokenizer and
    library version are unchanged.
    """
    lineage = _input_fingerprint(spark, sf_dir) if output else ""
    output = output or new_scratch_path(spark, "corpus")
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_output = VersionedFolder(spark, f"{output}/{name}")
        marker = f"_FROM-{hashlib.sha256(lineage.encode()).hexdigest()}"
        if not any(
            folders.exists(spark, f"{folder}/{marker}")
            for folder in stage_output.live()
        ):
            with stage_output.new_version() as folder:
                stage(spark, docs, sf_dir).write.parquet(folder)
                folders.create_marker(spark, f"{folder}/{marker}")
        docs = spark.read.parquet(stage_output.current())
        lineage += stage_output.current().removeprefix(output)
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Fingerprint the library version, tokenizer and input files (by path, size and mtime)."""
    tokenizer = load_encoder(queries.TOKENIZER).definition
    components = [kerbwatch.__version__, hashlib.sha256(tokenizer).hexdigest()]
    for table in ("documents", "labels", "benchmark"):
        files = queries.read(spark, sf_dir, table).select("_metadata.*")
        hashes = files.selectExpr(
            "xxhash64(file_path, file_size, file_modification_time) AS mark"
        )
        components.append(hashes.distinct().selectExpr("bit_xor(mark)").first()[0])
    return repr(components)


def load_token_batches(spark: SparkSession, output: str) -> DataFrame:
    """Return padded token ids for the batch plan that a completed ``run`` wrote to ``output``."""
    docs, plan = (
        spark.read.parquet(VersionedFolder(spark, f"{output}/{name}").current())
        for name, _ in STAGES[-2:]
    )
    return queries.build_training_batches(docs, plan)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for every stage's result")
    parser.add_argument(
        "--token-ids", help="a new folder for the batches as padded token ids"
    )
    args, spark = parser.parse_args(), build_session()
    print(f"{run(spark, args.data_dir, args.output).count()} rows in the batch plan")
    if args.token_ids:
        load_token_batches(spark, args.output).write.parquet(args.token_ids)


if __name__ == "__main__":
    main()
