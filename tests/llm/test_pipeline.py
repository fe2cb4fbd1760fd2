"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

from pyspark.sql.functions import length, lit

import corpus_pipeline
from kerbwatch.llm import queries
from kerbwatch.session import staged
from tests.llm.support import (
    sort_rows,
    make_corpus_df,
    edited,
    make_random_text,
    load_reference_encoder,
)
from tests.llm.test_toxicity import LABEL_SCHEMA, make_toxic_text


def write_tables(spark, base_dir: str, docs, labels, benchmark_items) -> None:
    docs_df = make_corpus_df(spark, docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{base_dir}/documents.parquet")
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{base_dir}/labels.parquet"
    )
    make_corpus_df(spark, benchmark_items, "item_id").write.parquet(
        f"{base_dir}/benchmark.parquet"
    )


def test_each_stage_affects_only_its_target_rows(spark, root):
    benchmark_text = make_random_text(900, 30)
    toxic = [(n, make_toxic_text(n)) for n in range(60)]
    clean = [(n, make_random_text(n, 150)) for n in range(100, 300)]
    labels = [(doc_id, int(doc_id < 100)) for doc_id, _ in toxic + clean]
    clean += [
        (300, None),
        (301, ""),
        (None, make_random_text(302, 50)),
        (303, make_random_text(303, 30_000)),
    ]
    duplicates = [clean[0], (400, clean[1][1]), (401, edited(clean[2][1], 1, 1))]
    contaminated = [(500, f"{make_random_text(500, 900)} {benchmark_text}")]
    # Dummy password, not a real credential.
    secret = (600, "log in with password=hunter22 now")
    redacted = (600, "log in with password=[REDACTED] now")
    write_tables(
        spark,
        root,
        [*toxic, *duplicates, *contaminated, secret, *clean],
        labels,
        [(1, benchmark_text)],
    )

    docs = spark.read.parquet(f"{root}/documents.parquet")
    input_dtypes = docs.dtypes
    remaining_by_stage = [
        [*duplicates, *contaminated, secret],
        [*contaminated, secret],
        [secret],
        [redacted],
    ]
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        docs = staged(stage(spark, docs, root))
        assert docs.dtypes == input_dtypes
        assert sort_rows(docs.drop("n_chars")) == sort_rows(
            make_corpus_df(spark, [*remaining, *clean])
        )
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()
    batches = corpus_pipeline.STAGES[-1][1](spark, docs, root).collect()
    assert {row.doc_id for row in batches} == {
        doc_id for doc_id, _ in [redacted, *clean]
    }
    assert {row.doc_id for row in batches if row.batch_id is None} == {300, 301}


def test_handles_empty_tables_and_skips_completed_stages_on_resume(
    spark, root, monkeypatch
):
    write_tables(spark, root, [], [], [])
    assert corpus_pipeline.run(spark, root, f"{root}/out").count() == 0
    completed_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", completed_stages)
    assert "batch_id" in corpus_pipeline.run(spark, root, f"{root}/out").columns


def test_new_documents_invalidate_previous_results(spark, root, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    write_tables(spark, root, [(1, "The first.")], [], [])
    assert corpus_pipeline.run(spark, root, f"{root}/out").count() == 1
    new_docs = make_corpus_df(spark, [(2, "One more text.")]).withColumn(
        "n_chars", lit(14).cast("bigint")
    )
    new_docs.write.parquet(f"{root}/documents.parquet", "append")
    assert corpus_pipeline.run(spark, root, f"{root}/out").count() == 2

    batches = corpus_pipeline.load_token_batches(spark, f"{root}/out").collect()
    actual = {
        doc_id: ids
        for row in batches
        for doc_id, ids in zip(row.doc_ids, row.input_ids)
    }
    encode = load_reference_encoder(queries.TOKENIZER)
    assert actual == {1: encode("The first."), 2: encode("One more text.")}
