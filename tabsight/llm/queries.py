"""Corpus reports: each applies one operator to a whole stored table.

All take ``(spark, sf_dir)``, the folder of the tables ``documents``,
``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsight.llm import (decontaminate, fuzzy_lines, main_text, mixing, ngram_join, pair_merging,
                          quality_votes, shards, surrogates, token_files, toxicity)
from tabsight.session import materialize, work_dir
from tabsight.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids and tell from the files, per document,
    where its ids start, how many there are and their checksum."""
    path = work_dir(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file())
    files = token_files.read_token_files(spark, path).select(
        "doc_id", "part", "before", "n_tokens",
        token_files.ids_crc32("tokens").alias("ids_crc32"))
    return token_files.token_starts(files).select("doc_id", "start", "n_tokens", "ids_crc32")


def word_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with the vocabulary of lower-cased words, decode
    its ids, and return checksums of both."""
    path = tokenizer_file("word_bpe_49k.json")
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", pair_merging.encode_text("text", path).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(pair_merging.decode_tokens("ids", path), 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document occurs in the benchmark, and in which items."""
    found = decontaminate.find_passages(read_table(spark, sf_dir, "documents"),
                                        read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "passages.n_words", "passages.n_hit",
        F.size("passages.items").cast("long").alias("n_items"),
        decontaminate.items_digest().alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"), "passages.spans")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents out to 24 shards in a reproducible random order."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return shards.assign_shards(docs, ["doc_id", "text_crc32", "size"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    pages = main_text.extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure every document and keep those that the weighted rules find good."""
    measured = materialize(
        quality_votes.measure_texts(read_table(spark, sf_dir, "documents"))
        .select("doc_id", "measures"), "measures")
    model = quality_votes.fit_votes(measured.select(quality_votes.votes().alias("votes")))
    return measured.select(
        "doc_id", *(f"measures.{m}" for m in quality_votes.MEASURES[:5]),
        quality_votes.base_failed().alias("base_failed"),
        quality_votes.verdict(model).alias("kept"),
        model.posterior(quality_votes.votes()).alias("good_probability"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's set size and component of near copies."""
    return ngram_join.link_documents(read_table(spark, sf_dir, "documents"))


LANGUAGES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is toxic and severely so, learnt from the
    labelled documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = (read_table(spark, sf_dir, "labels").filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .select("doc_id", (F.col("toxic") == 1).alias("toxic")))
    chain = toxicity.fit_chain(docs, labels, ["toxic"], severe="severe")
    return toxicity.score_toxicity(docs, chain).select(
        "doc_id", (F.col("toxicity.toxic") >= 0.5).alias("is_toxic"), "toxicity.*")


def _domain_members(docs: DataFrame, labels: DataFrame, into: str = "membership") -> DataFrame:
    """Documents with their languages' probabilities, learnt from well-written
    labelled documents."""
    known = (docs.join(labels.filter("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
             .filter(F.col("lang").isin(list(LANGUAGES)))
             .select("doc_id", F.col("lang").alias("domain")))
    return mixing.add_domains(docs, known, list(LANGUAGES), into=into)


def language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to use each document so that languages get their shares."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    members = materialize(_domain_members(docs, read_table(spark, sf_dir, "labels"))
                          .select("doc_id", "membership"), "members")
    rate, _ = mixing.fit_rates(members, list(LANGUAGES.values()))
    return members.select("doc_id", F.col("membership.tokens").alias("n_tokens"), rate.alias("rate"),
                          *(F.col("membership.domains")[i].alias(f"p_{name}")
                            for i, name in enumerate(LANGUAGES)))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with scarce languages repeated; none is dropped.  Only the
    languages' probabilities are stored for the fit, not the texts: the result
    finds them again."""
    members = _domain_members(docs, labels, "_membership")
    rate, _ = mixing.fit_rates(materialize(members.select("_membership"), "members"),
                               list(LANGUAGES.values()), least=1.0, membership="_membership")
    return mixing.mix(docs, members, rate)


def fuzzy_line_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's lines that repeat an earlier line of the corpus."""
    return fuzzy_lines.repeated_lines(read_table(spark, sf_dir, "documents"))


def private_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with surrogates for personal data and secrets."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key="corpus")
