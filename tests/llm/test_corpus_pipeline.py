import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error

import corpus_pipeline
from larder.llm.secret_scan import REDACTION
from larder.workspace import materialize
from tests.compare import assert_same_rows
from tests.llm.corpora import random_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def stage_outputs(spark, docs_df) -> list:
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(docs_df := materialize(stage(spark, docs_df, "unused"), name))
    return outputs


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(13)
    clean_rows = [
        (n, random_text(rng, 120, ["abcdefg", "nopqrst"][n % 2]), ["aa", "bb"][n % 2])
        for n in range(40)
    ]
    # The password is a dummy test value.
    text_with_secret = random_text(rng, 80, "abcdefg") + " password=0f1e2d3c4b5a6978"
    dirty_rows = [
        clean_rows[2],
        (50, None, "aa"),
        (51, "123 456", None),
        (52, clean_rows[0][1].upper(), "aa"),
    ]
    dirty_rows += [(53, clean_rows[1][1] + " stop", None), (54, text_with_secret, "aa")]
    rows = [
        (*row, f"source{row[0] % 3}" if row[0] % 7 else None, None)
        for row in clean_rows + dirty_rows
    ]
    docs_df = table(spark, rows, SCHEMA)

    *filtered_dfs, pieces_df = stage_outputs(spark, docs_df)
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    retained_ids = [*range(1, 40), 52, 54]
    assert [sorted(row.doc_id for row in df.collect()) for df in filtered_dfs] == [
        sorted([0, 2, 53, *retained_ids]),
        sorted([53, *retained_ids]),
        retained_ids,
        retained_ids,
    ]
    [redacted] = filtered_dfs[3].exceptAll(filtered_dfs[2]).collect()
    assert redacted.text == text_with_secret[
        :-16
    ] + REDACTION and redacted.n_chars == len(redacted.text)
    coverage_df = pieces_df.groupBy("doc_id").agg(
        (F.sum("length") == F.max("doc_tokens")).alias("whole")
    )
    assert sorted(coverage_df.collect()) == [(doc_id, True) for doc_id in retained_ids]


def test_empty_table_passes_through_every_stage(spark):
    assert all(df.isEmpty() for df in stage_outputs(spark, table(spark, [], SCHEMA)))


def test_run_packs_distinct_documents_into_full_windows(
    spark, data_root, tmp_path, monkeypatch
):
    pieces_df = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    docs_df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = [
        row.text.lower()
        for row in docs_df.join(pieces_df, "doc_id", "left_semi").collect()
    ]
    assert 0.8 * docs_df.count() < len(texts) == len(set(texts))

    monkeypatch.setattr(corpus_pipeline, "run", lambda *_: pieces_df)
    corpus_pipeline.main([f"{data_root}/sf0.001", str(tmp_path / "windows")])
    windows = sorted(spark.read.parquet(str(tmp_path / "windows")).collect())
    assert (
        {row.n_tokens for row in windows[:-1]}
        == {len(row.ids) // 4 for row in windows}
        == {4096}
    )


def test_failed_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    started_stages, failing_stages = [], {"second"}

    def make_suffix_stage(name: str):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            suffix = (
                raise_error("stopped") if name in failing_stages else lit(f" {name}")
            )
            return materialize(docs_df, name).withColumn("text", concat("text", suffix))

        return name, stage

    def append_document(doc_id: int, text: str):
        docs_df = table(spark, [(doc_id, text)]).select("doc_id", "text")
        docs_df.write.mode("append").parquet(str(tmp_path / "documents.parquet"))

    def run():
        return corpus_pipeline.run_resumable(
            spark, str(tmp_path), str(tmp_path / "work")
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_suffix_stage("first"), make_suffix_stage("second")],
    )
    append_document(1, "a")
    with pytest.raises(Exception, match="stopped"):
        run()
    failing_stages.clear()
    for _ in range(2):
        assert_same_rows(run(), [(1, "a first second")])
    assert started_stages == ["first", "second", "second"]
    append_document(2, "b")
    assert_same_rows(run(), [(1, "a first second"), (2, "b first second")])
