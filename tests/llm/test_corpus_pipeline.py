"""Test that each pipeline stage's output feeds the next stage. The toxic term and card number are synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from tendermill.llm import queries
from tendermill.workspace import stage
from tests.llm.made_up import (
    documents,
    sort_rows,
    make_edge_case_documents,
    make_text,
    collect_sorted_tuples,
)


@pytest.fixture
def side_tables(spark, tmp_path):
    labels = spark.createDataFrame(
        [(n, n % 2) for n in range(100, 130)], "doc_id long, toxic int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame(
        [(1, make_text("item", 30))], "item_id long, text string"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_filters_or_transforms_only_its_target_rows(
    spark, side_tables, library_ids
):
    labelled_rows = [
        (n, make_text(n, 80) + " grolx" * 4 * (n % 2)) for n in range(100, 130)
    ]
    target_rows = [
        (20, make_text("unlabelled", 80) + " grolx" * 4),
        (21, make_text("unlabelled", 80)),
        (22, make_text("unlabelled", 79)),
        (23, f"{make_text(23, 50)} {make_text('item', 30)}"),
        (24, f"{make_text(24, 50)} 4111111111111111 on 3 September 2001"),
    ]
    docs = make_edge_case_documents(spark, labelled_rows + target_rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    schema = docs.dtypes
    ids = collect_sorted_tuples(docs, "doc_id")
    removed_by_stage = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, side_tables), name)
        assert docs.dtypes == schema
        removed_by_stage[name], ids = ids, collect_sorted_tuples(docs, "doc_id")
        for retained_id in ids:
            removed_by_stage[name].remove(retained_id)
    assert removed_by_stage == {
        "toxicity": sort_rows((doc_id,) for doc_id in (20, *range(101, 130, 2))),
        "near_duplicates": [(22,), (7,)],
        "decontamination": [(23,)],
        "personal_data": [],
    }
    assert docs.where(
        "text LIKE '%4111111111111111%' OR NOT n_chars <=> length(text)"
    ).isEmpty()
    packed_df = corpus_pipeline.pack(spark, docs, side_tables)
    assert packed_df.agg(F.sum("length")).first()[0] == sum(
        len(library_ids(text)) + 1 for (text,) in collect_sorted_tuples(docs, "text")
    )


@pytest.mark.parametrize(
    ("rows", "packed"), [([], []), ([(1, "Some text"), (2, "some  text")], [(1, 3)])]
)
def test_pipeline_runs_end_to_end_from_parquet(spark, side_tables, rows, packed):
    documents(spark, rows).write.parquet(f"{side_tables}/documents.parquet")
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, side_tables), "doc_id", "length"
        )
        == packed
    )


def test_cli_requires_pseudonym_key_and_writes_token_ids(
    spark, side_tables, monkeypatch, library_ids
):
    documents(spark, [(1, "Some text")]).write.parquet(
        f"{side_tables}/documents.parquet"
    )
    session = spark.newSession()
    argv = ["--input", side_tables, "--output", f"{side_tables}/out", "--sequences"]
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: session)
    with pytest.raises(SystemExit, match=queries.PSEUDONYM_KEY_SETTING):
        corpus_pipeline.main(argv)
    session.conf.set(queries.PSEUDONYM_KEY_SETTING, "a key made up for the test")
    corpus_pipeline.main(argv)
    output_df = spark.read.parquet(f"{side_tables}/out/sequences.parquet")
    assert collect_sorted_tuples(output_df, "input_ids") == [
        ([*library_ids("Some text"), queries.END_OF_DOCUMENT_ID],)
    ]
