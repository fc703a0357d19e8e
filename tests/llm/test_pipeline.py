"""Test the corpus pipeline on a corpus with one injected case per stage. Toxic texts are synthetic."""

import os
from collections import Counter

import pytest
from pyspark.sql.functions import lit, raise_error, reverse, upper

import corpus_pipeline
from meterlab.llm import bpe
from tests.llm.corpora import DOCUMENTS_SCHEMA, replace_random_words, generate_prose

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, kept int, other int"


def write_tables(spark, directory, texts, toxic_ids, benchmark):
    docs = [
        (doc_id, text, None, "web", text and len(text) or None, 1, 2, 3)
        for doc_id, text in texts
    ]
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id, _ in texts[::2]]
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{directory}/documents.parquet")
    spark.createDataFrame(
        labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{directory}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    passage = generate_prose(500, 70)
    question = generate_prose(501, 30)
    clean = [(seed, generate_prose(seed, 120)) for seed in range(60)] + [
        (60, generate_prose(60, 20_000)),
        (61, None),
        (62, ""),
    ]
    clean += [
        (None, generate_prose(63, 40)),
        (64, f"{generate_prose(64, 100)}:{passage}"),
    ]
    toxic = [
        (seed, f"{generate_prose(seed, 80)} pathetic loser") for seed in range(100, 112)
    ]
    duplicates = [
        (200, clean[0][1]),
        (201, replace_random_words(clean[1][1], 1, 0)),
        clean[2],
    ]
    repeats = [(300, f"{generate_prose(300, 100)};{passage}"), (301, passage)]
    texts = (
        clean
        + toxic
        + duplicates
        + repeats
        + [(400, f"{generate_prose(400, 100)} {question}")]
    )
    write_tables(spark, tmp_path, texts, dict(toxic), [(1, question)])

    result_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    remaining_ids = [doc_id for doc_id, _ in texts]
    for stage_number, dropped_ids in enumerate(
        [dict(toxic), [200, 201, 2], [301], [400]], 1
    ):
        stage_df = spark.read.parquet(
            f"{tmp_path}/out/{stage_number}_{corpus_pipeline.STAGES[stage_number - 1][0]}/*"
        )
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert (
            stage_df.schema
            == spark.read.parquet(f"{tmp_path}/documents.parquet").schema
        )
        assert sorted((row.doc_id for row in stage_df.collect()), key=str) == sorted(
            remaining_ids, key=str
        )
        assert all(
            row[4:] == (row.text and len(row.text) or None, 1, 2, 3)
            for row in stage_df.collect()
        )

    vocabulary = bpe.ByteVocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    )
    rows = bpe.decode(result_df, vocabulary).collect()
    expected = {doc_id: text or "" for doc_id, text in clean} | {
        300: f"{generate_prose(300, 100)};"
    }
    assert {row.doc_id: row.decoded.decode() for row in rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)


def test_handles_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect() == []


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    calls = []
    text_exprs = [upper("text"), raise_error("stopped").cast("string"), reverse("text")]

    def stub_stage(spark, docs, sf_dir):
        calls.append(docs.first().text)
        return docs.withColumn("text", text_exprs[len(calls) - 1])

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stub_stage), ("second", stub_stage)]
    )
    write_tables(spark, tmp_path, [(1, "ab")], {}, [])
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    for _ in range(2):
        assert (
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").first().text
            == "BA"
        )
    assert calls == ["ab", "AB", "AB"]

    spark.createDataFrame([(2, "new")], DOCUMENTS_SCHEMA).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_column_name_conflicts(
    spark, tmp_path, name, stage
):
    """The duplicate row is the only input that any stage should remove."""
    rows = [
        (1, None),
        (2, ""),
        (None, generate_prose(3, 40)),
        (4, generate_prose(4, 30_000)),
        (5, generate_prose(5, 50)),
        (5, generate_prose(6, 50)),
    ]
    rows += [(7, generate_prose(7, 60))] * 2
    write_tables(spark, tmp_path, rows, {}, [(None, None), (1, generate_prose(8, 20))])
    conflicting_columns = [
        "spans",
        "contaminated",
        "token_ids",
        "round_trip",
        "kept",
        "score",
        "other",
        "row",
        "pieces",
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        {column: lit(column) for column in conflicting_columns}
    )
    result = stage(
        spark, docs_df.withColumn("source", lit(None).cast("string")), str(tmp_path)
    ).collect()
    if name == "bpe":
        assert Counter((row.doc_id, bool(row.token_ids)) for row in result) == Counter(
            (doc_id, bool(text)) for doc_id, text in rows
        )
        assert all(row.round_trip is True and row.spans == "spans" for row in result)
    else:
        expected = rows[:-1] if name == "near_dedup" else rows
        assert Counter(map(tuple, result)) == Counter(
            (*row, *conflicting_columns, None) for row in expected
        )
