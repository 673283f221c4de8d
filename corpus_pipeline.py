"""From raw documents to packed training sequences, in stages that each store their result.

Every stage takes (spark, docs, data_dir) and works on all documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityair.llm.decontaminate import contamination
from cityair.llm.packing import pack_documents
from cityair.llm.quality import fit_votes, quality_score
from cityair.llm.queries import tokenizer_path
from cityair.llm.secret_scan import secrets_in
from cityair.llm.simhash import near_duplicates
from cityair.sinks.scratch import save_table
from cityair.sources.tables import read_table

LEAST_QUALITY = 0.5


def keyed(docs: DataFrame) -> DataFrame:
    """The documents with `row`, which tells them apart also where ids are null or repeated."""
    return docs.withColumn("row", F.struct("doc_id", F.xxhash64("doc_id", "text").alias("hash")))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that their nearest labelled neighbours vote down."""
    model = fit_votes(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    groups = near_duplicates(keyed(docs), "row").where("row = component_id")
    return keyed(docs).join(groups.select("row").distinct(), "row").dropDuplicates(["row"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    hit = contamination(keyed(docs), read_table(spark, data_dir, "benchmark"), "row").where("n_hit > 0")
    return keyed(docs).join(hit.select("row").distinct(), "row", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; all documents stay."""
    clean = docs.withColumn("text", secrets_in(F.col("text"))["redacted"])
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents table, each stored and read again by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, data_dir), name)
    return docs
