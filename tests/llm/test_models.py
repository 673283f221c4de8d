"""Trained models: accuracy on documents they have not seen, and odd rows."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cityair.llm.language import fit_languages, identify_languages
from cityair.llm.quality import PAIR_TERMS, fit_votes, score_quality


@pytest.fixture(scope="module")
def docs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").repartition(16)
    return docs.withColumn("unseen", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)


ODD = [(1, None, "x"), (2, "", "x"), (3, "12 -- !", "x"), (4, "a", "x"), (4, "a", "x"), (None, "the thing", "x")]


def test_few_pairs_of_bytes_share_a_term():
    pairs = Counter(PAIR_TERMS.tolist())
    assert len(pairs) == 4096 and max(pairs.values()) < 24  # 16 on average


def test_quality_of_unseen_documents(spark, docs, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    seen = docs.where("not unseen")
    model = fit_votes(seen, labels)
    scored = score_quality(docs.where("unseen"), model).join(labels, "doc_id")
    right = scored.groupBy("quality").agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int")).alias("share"))
    assert all(r["share"] > 0.95 for r in right.collect())
    odd = spark.createDataFrame(ODD, "doc_id long, text string, score string")
    assert all(0 <= r["score"] <= 1 for r in score_quality(odd, model).collect())
    assert score_quality(odd.limit(0), model).count() == 0
    none = fit_votes(docs.limit(0), labels)
    assert {r["score"] for r in score_quality(odd, none).collect()} == {0.5}


def test_language_of_unseen_documents(spark, docs):
    network = fit_languages(docs.where("not unseen"))
    found = identify_languages(docs.where("unseen"), network).join(docs.select("doc_id", "lang", "n_chars"), "doc_id")
    shares = found.agg(*(F.avg(F.when(F.col("n_chars") >= n, (F.col("language") == F.col("lang")).cast("int"))) for n in (0, 200))).first()
    assert shares[0] > 0.95 and shares[1] > 0.97, shares
    odd = {r["doc_id"]: r["language"] for r in identify_languages(spark.createDataFrame(ODD, "doc_id long, text string, language string"), network).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" and odd[4] != "und" and odd[None] == "en"
    signs = spark.createDataFrame([(1, "10² ½ ①"), (2, "10² é"), (3, "the of and " * 30_000)], "doc_id long, text string")
    assert [r["language"] == "und" for r in identify_languages(signs, network).orderBy("doc_id").collect()] == [True, False, False]
    assert identify_languages(docs.limit(0), fit_languages(docs.limit(0))).count() == 0
