"""Tables that a stage of the corpus pipeline needs only for itself."""

from pathlib import Path

import corpus_pipeline
from tabsight import session


def test_a_stages_own_tables_are_removed_after_it(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: str(tmp_path))
    monkeypatch.setattr(corpus_pipeline, "read_table", lambda spark, sf_dir, name: spark.range(5))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [
        ("first stage", lambda spark, docs, sf_dir: session.materialize(docs.filter("id > 1"), "scratch")),
        ("last stage", lambda spark, docs, sf_dir: docs)])
    assert sorted(r.id for r in corpus_pipeline.run(spark, "").collect()) == [2, 3, 4]
    assert [p.name.split("-")[0] for p in Path(tmp_path).iterdir()] == ["first_stage"]


def test_mixing_languages_stores_no_texts(spark, monkeypatch, tmp_path):
    from tabsight.llm.queries import mixed_documents
    monkeypatch.setattr(session, "checkpoint_root", lambda spark: str(tmp_path))
    words = {"en": "the house is old", "de": "das haus ist alt", "fr": "la maison est vieille", "es": "la casa es vieja"}
    rows = [(i, f"{words[lang]} {i}", lang) for i, lang in enumerate([*words] * 10 + ["en"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixed_documents(docs, docs.selectExpr("doc_id", "1 AS quality")).collect()
    assert {tuple(r) for r in mixed} == set(rows) and len(mixed) > len(rows)
    stored = [spark.read.parquet(str(p)).columns for p in Path(tmp_path).iterdir()]
    assert stored and not any("text" in columns for columns in stored)
