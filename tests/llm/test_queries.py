"""The jobs on whole tables, and the pipeline's stages on rows made for the test."""

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cityair.llm import queries
from cityair.llm.secret_scan import KINDS, secret_spans


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_row_per_document(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    docs = sorted((r[0] is None, r[0]) for r in spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id").collect())
    for job in (queries.benchmark_contamination, queries.document_quality, queries.repeated_passages, queries.document_secrets,
                queries.document_languages, queries.near_duplicate_documents):
        rows = job(spark, data_dir)
        assert sorted((r[0] is None, r[0]) for r in rows.select("doc_id").collect()) == docs, job.__name__


def test_digests(spark, sf01):
    text = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    for r in queries.repeated_passages(spark, sf01).where("n_removed = 0").limit(50).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", text[r["doc_id"]])
        assert (r["n_words"], r["kept_sha256"]) == (len(words), hashlib.sha256(" ".join(words).encode()).hexdigest())
    for r in queries.document_secrets(spark, sf01).where("spans <> ''").collect():
        base, spans = secret_spans(text[r["doc_id"]])
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == kind for _, _, k in base) for kind in range(3)]
        listed = [",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in found) for found in (base, spans)]
        assert (r["base_sha256"], r["spans"]) == (hashlib.sha256(listed[0].encode()).hexdigest(), listed[1])
    piece = queries.packed_documents(spark, sf01).orderBy("doc_id", "start").first()
    assert piece["start"] == 0 and 0 <= piece["ids_crc32"] < 2**32


def test_stages_keep_clean_documents_and_columns(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    extra = spark.createDataFrame([(None, "a b c d", None, None, None), (-1, None, "en", "s", 0), (-1, None, "en", "s", 0)], docs.schema)
    docs = docs.union(extra)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.save_table(stage(spark, docs, sf01), name)
        assert kept.columns == docs.columns
        assert docs.count() >= kept.count() > 0.5 * docs.count(), name
        docs = kept
    assert docs.where(F.col("doc_id") == -1).count() == 1
    name, stage = corpus_pipeline.STAGES[-1]
    assert stage(spark, docs, sf01).agg(F.countDistinct("doc_id")).first()[0] == docs.select("doc_id").dropna().distinct().count()
