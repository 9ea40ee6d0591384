"""The corpus pipeline from end to end, on small tables made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(n: int) -> str:
    return " ".join(f"w{n}x{k}" for k in range(40))


@pytest.mark.parametrize("schema", [SCHEMA, "doc_id long, text string, lang string, source string, row int"])
def test_every_stage_of_an_empty_table_is_empty(spark, tmp_path, schema):
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_stages_keep_clean_documents_and_their_columns(spark):
    rows = [(n, f"Menu\n{words(n)}", "en", "site", 7) for n in range(30)]
    rows += [(30, f"Menu\n{words(3)}", "en", "site", 7), (31, None, None, "site", None), (32, "1 2 3", None, None, 5)]
    docs, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
        assert sorted(docs.columns) == sorted(SCHEMA.replace(",", "").split()[::2])
        kept[name] = {r.doc_id: r for r in docs.collect()}
    assert set(kept["language ID"]) == set(range(31))
    assert {r.text for r in kept["line dedup"].values()} == {words(n) for n in range(30)}
    assert all(r.n_chars == len(r.text) for r in kept["line dedup"].values())
    assert set(kept["SimHash near-dedup"]) == set(range(30))


def test_the_line_stage_adds_no_column(spark):
    docs = spark.createDataFrame([(1, "a text", "site")], "doc_id long, text string, source string")
    assert corpus_pipeline.line_stage(spark, docs, "").columns == docs.columns
