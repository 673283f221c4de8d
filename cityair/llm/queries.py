"""Each operator over the whole tables of a data folder, with production settings.

Every job takes (spark, data_dir) and returns one row per document, page, piece or answer.
Texts and lists that would make results as large as their input are given as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cityair.llm.collocations import collocations
from cityair.llm.decontaminate import contamination
from cityair.llm.filter_audit import audit_filters
from cityair.llm.language import fit_languages, identify_languages
from cityair.llm.neighbours import nearest_vectors
from cityair.llm.packing import pack_documents
from cityair.llm.quality import fit_votes, score_quality
from cityair.llm.repeated_lines import drop_repeated_lines
from cityair.llm.secret_scan import KINDS, scan_secrets
from cityair.llm.simhash import near_duplicates
from cityair.llm.substrings import remove_repeated
from cityair.llm.url_filter import judge_urls
from cityair.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages of ten words, and a digest of the items they come from."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_votes(docs, read_table(spark, data_dir, "labels").where(~held_out(3, 1)))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that each document loses to passages of 35 or more words that occur elsewhere, and a digest of the rest."""
    cut = remove_repeated(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document by kind, a digest of those in plain text, and the spans of all."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(read_table(spark, data_dir, "documents")).select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of those that name theirs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs, fit_languages(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep, by their URLs alone."""
    return judge_urls(read_table(spark, data_dir, "pages")).select("page_id", "host", "path", "rule", "verdict")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document's tokens lies in training sequences of 2048, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors for every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).select("query_id", "rank", "vec_id", "score")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints link them, each named by its smallest id."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words in each language whose words keep company most."""
    return collocations(read_table(spark, data_dir, "documents"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses because an earlier one has them, and a digest of the rest."""
    cut = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in every order of applying them, by language."""
    return audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
