"""Locating landed tables.

A data folder holds one Parquet dataset per table, named `<table>.parquet` (a file or a
directory of part files). Jobs take the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityair.sinks.scratch import new_scratch, save_table

#: Files that a stream reads one at a time have row groups of about so many bytes, which are read on many cores.
ROW_GROUP_BYTES = 8 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def dealt_out(table: DataFrame) -> DataFrame:
    """The rows of a table that is a single file, on all cores: for parsing, which costs more than moving them. Others have splits enough."""
    return table.repartition(table.sparkSession.sparkContext.defaultParallelism) if len(table.inputFiles()) == 1 else table


def read_table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table, one file or a folder of part files, as a file stream; part files that land later are picked up in order."""
    schema = spark.read.parquet(table_path(data_dir, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a file as well as a folder of part files.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.[p]arquet")


def land_in_order(backlog: DataFrame, path: str, order: str, rows_per_file: int) -> None:
    """Append a backlog to a folder as files of about `rows_per_file` rows, one after the other by the whole number `order`.

    A file stream takes files by the time they were written. Reading one at a time, it gets the rows in order and never more than
    a file of them, however large the backlog is. A backlog of several files is first stored by ranges of `order`, so that each of them reads
    little more than its own rows.
    """
    files = -(-backlog.count() // rows_per_file)
    if files > 1:
        backlog = save_table(backlog.repartitionByRange(files, order), "backlog-by-range")
    edges = backlog.approxQuantile(order, [i / files for i in range(1, files)], 0.01 / files) if files > 1 else []
    for low, high in zip([None, *edges], [*edges, None]):
        part = backlog if low is None else backlog.where(F.col(order) > int(low))
        part = part if high is None else part.where(F.col(order) <= int(high))
        part.coalesce(1).write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)


def read_backlog_stream(spark: SparkSession, data_dir: str, name: str, order: str, rows_per_batch: int) -> DataFrame:
    """A landed table as a stream in `order`, a whole number or an SQL expression of one, in micro-batches of about `rows_per_batch` rows at most.

    A table of more rows is first dealt out to files in a new scratch folder; a smaller one is read where it lies.
    """
    backlog = read_table(spark, data_dir, name)
    if backlog.count() <= rows_per_batch:
        return read_table_stream(spark, data_dir, name)
    path = new_scratch(spark, f"{name}-in-order")
    land_in_order(backlog.withColumn("landing_order", F.expr(order)), path, "landing_order", rows_per_batch)
    return spark.readStream.schema(backlog.schema).option("maxFilesPerTrigger", 1).parquet(path)
