"""From raw documents to token files, in five stages.

Each stage takes what the one before it kept, as a table of documents, and is
written before the next one starts.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabsight.llm import queries, token_files
from tabsight.llm.decontaminate import without_benchmark
from tabsight.llm.ngram_join import one_per_group
from tabsight.llm.quality_votes import keep_good
from tabsight.session import materialize_alone, work_dir
from tabsight.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weighted quality rules find bad."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with benchmark passages."""
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until all have their shares."""
    return queries.mixed_documents(docs, read_table(spark, sf_dir, "labels"))


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents' token ids to ORC files and return their rows."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(docs, path, queries.tokenizer_file())
    return token_files.read_token_files(spark, path).select("doc_id", "n_tokens", "tokens")


STAGES = [("quality rules", quality_rules), ("near copies", near_copies),
          ("decontamination", decontamination), ("source mix", source_mix),
          ("token output", token_output)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize_alone(spark, partial(stage, spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
