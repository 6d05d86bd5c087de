"""Toxicity found in documents that the lexicon was not learned from."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from salesmart.llm.toxicity import document_toxicity


def test_most_held_out_toxic_documents_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IN (0, 1)")
    scored = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    found = scored.groupBy("toxic").agg(F.avg("predicted").alias("part"))
    part = {r.toxic: r.part for r in found.collect()}
    assert part[1] >= 0.9 and part[0] <= 0.02, part
