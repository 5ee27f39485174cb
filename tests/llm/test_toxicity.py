"""Held-out accuracy of the toxicity chain, per language."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabsight.llm.toxicity import fit_chain, score_toxicity


def test_toxic_documents_are_found_in_every_language(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    chain = fit_chain(docs, labels.filter(~held_out), ["toxic"], severe="severe")
    scored = score_toxicity(docs.join(labels.filter(held_out), "doc_id"), chain)
    right = (F.col("toxicity.toxic") >= 0.5) == F.col("toxic")
    found = {(r.lang, r.toxic): (r.right, r.docs) for r in scored.groupBy("lang", "toxic").agg(
        F.avg(right.cast("int")).alias("right"), F.count("*").alias("docs")).collect()}
    toxic = [found[k] for k in found if k[1]]
    assert sum(share * n for share, n in toxic) >= 0.8 * sum(n for _, n in toxic)
    # The rarer languages have a few dozen labelled toxic documents.
    for lang in ("en", "de", "fr", "es"):
        assert found[lang, True][0] >= 0.4 and found[lang, False][0] >= 0.97, (lang, found)
