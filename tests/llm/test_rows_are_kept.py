"""No operator loses rows or columns that share an id or a name, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

pick = random.Random(7)


def prose(n: int) -> str:
    return " ".join("".join(pick.choices("abdeginorst", k=pick.randint(2, 8))) for _ in range(n))


TEXT, OTHER, THIRD = prose(90), prose(90), prose(90)


def test_one_row_of_each_group_of_copies_stays(spark):
    from tabsight.llm.ngram_join import one_per_group
    rows = [(1, TEXT), (2, OTHER), (2, TEXT + " end"), (3, THIRD), (3, THIRD), (None, OTHER + " end"), (4, None), (4, None)]
    kept = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len([r for r in kept if r.text is None]) == 2
    texts = sorted(r.text.removesuffix(" end") for r in kept if r.text)
    assert texts == sorted([TEXT, OTHER, THIRD])


def test_lines_are_only_taken_from_the_repeating_row(spark):
    from tabsight.llm.fuzzy_lines import without_repeats
    lines = [prose(20) for _ in range(4)]
    rows = [(1, f"{lines[0]}\n{lines[1]}"), (2, f"{lines[2]}\n{lines[0]}"), (2, f"{lines[1]}\n{lines[3]}"), (None, None)]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in got} == {(1, rows[0][1]), (2, lines[2]), (2, lines[3]), (None, None)}
    # A NULL id comes first, so the other row repeats it.
    rows = [(None, f"{lines[0]}\n{lines[1]}"), (5, f"{lines[0]}\n{lines[2]}")]
    got = without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text) for r in got} == {rows[0], (5, lines[2])}


def test_columns_with_the_operators_names_stay(spark):
    from tabsight.llm.decontaminate import without_benchmark
    from tabsight.llm.quality_votes import keep_good
    from tabsight.llm.queries import mixed_documents
    rows = [(i, "P" + prose(80) + ".", "en", 1, 2, 3) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, passages int, measures int, membership int")
    benchmark = spark.createDataFrame([(1, rows[0][1])], "item_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, without_benchmark(docs, benchmark).collect())) == rows[1:]
    assert sorted(map(tuple, keep_good(docs).collect())) == rows
    assert set(map(tuple, mixed_documents(docs, labels).collect())) == set(rows)


def test_toxicity_without_labelled_documents(spark):
    from tabsight.llm.toxicity import fit_chain, score_toxicity
    docs = spark.createDataFrame([(1, TEXT), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic boolean")
    scores = score_toxicity(docs, fit_chain(docs, labels, ["toxic"])).select("toxicity.toxic").collect()
    assert [r.toxic for r in scores] == pytest.approx([0.5, 0.5])
