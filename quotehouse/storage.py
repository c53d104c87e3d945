"""Stored tables: full replacement, partition replacement, read-back.

Plain Parquet on a path (no table format is assumed). A table is replaced in
full with an overwrite, or partition by partition with dynamic partition
overwrite, which rewrites only the partitions present in the written rows.
"""

from __future__ import annotations

import glob
import os
import re
import uuid
from collections.abc import Iterator
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotehouse.session import work_dir

# How a partition's folder is named where its value is NULL.
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Rewrite only the partitions that occur in ``df``; leave the others as they are.

    ``df`` must not read from ``path`` itself (checkpoint it first).
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The plain folder name of a path on the local file system (or a mount); None for others."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getUri().getScheme() != "file":
        return None
    return fs.makeQualified(jpath).toUri().getPath()


def replace_small_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str) -> None:
    """Rewrite the partitions that occur in ``df``, where each holds a few rows and there are many.

    ``fmt`` is 'text' (one column besides the partition's) or 'parquet'. On a local path Hadoop
    starts a process for each file it creates, and an overwrite moves one folder after another
    when all tasks are done. So tasks write one file per partition there themselves, under a
    hidden name first: a repeated task or run replaces the file whole. Spark's writer takes the
    partitions that hold files of its own or whose folder names need escaping, and all of them
    on other file systems.
    """
    folder = local_folder(df.sparkSession, path)
    name = f"snapshot.{'txt' if fmt == 'text' else fmt}"

    def put(values: list[str], content: pa.Table) -> bool:
        if not all(re.fullmatch(r"[A-Za-z0-9._-]+", v) for v in values):
            return False
        into = "/".join([folder, *(f"{c}={v}" for c, v in zip(partition_by, values))])
        os.makedirs(into, exist_ok=True)
        if any(n != name and not n.startswith(".") for n in os.listdir(into)):
            return False
        hidden = f"{into}/.{uuid.uuid4().hex}"
        if fmt == "text":
            with open(hidden, "wb") as f:
                f.writelines((v or "").encode() + b"\n" for v in content[0].to_pylist())
        else:
            pq.write_table(content, hidden)
        os.replace(hidden, f"{into}/{name}")
        return True

    def put_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write each row's partition; give back those left to Spark's writer."""
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in partition_by))
            done = [put([str(v or "") for v in key], pa.Table.from_struct_array(rows.values))
                    for key, rows in zip(keys, batch["_rows"])]
            yield batch.filter(pa.array([not d for d in done], pa.bool_()))

    if folder:
        content = [c for c in df.columns if c not in partition_by]
        whole = df.groupBy(*partition_by).agg(F.collect_list(F.struct(*content)).alias("_rows"))
        df = (whole.mapInArrow(put_all, whole.schema)
              .select(*partition_by, F.inline("_rows")).select(*df.columns))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(fmt).save(path))


def read_small_partitions(spark: SparkSession, path: str, schema: T.StructType,
                          partition_by: list[str], fmt: str) -> DataFrame:
    """A table of very many partitions, whose columns come last in ``schema``.

    Spark's own partition discovery takes a time that grows with the square of their number, and
    its readers take far longer to open a file than to read a few rows. So on a local path tasks
    find and read the files themselves, each those of its share of the top folders. On other file
    systems Spark reads them, and the partition's values come from each file's path.
    """
    stored = T.StructType([f for f in schema.fields if f.name not in partition_by])
    folder = local_folder(spark, path)
    if folder:
        return _read_in_tasks(spark, folder, schema, stored.names, partition_by, fmt)
    files = (spark.read.schema(stored).option("recursiveFileLookup", "true")
             .option("wholetext", "true").format(fmt).load(path))

    def value(column: str) -> Column:
        name = F.regexp_extract("_metadata.file_path", f"/{column}=([^/]*)/[^/]*"
                                + "/[^/]*" * (len(partition_by) - 1 - partition_by.index(column)) + "$", 1)
        for _ in range(2):  # escaped once as a folder name and once as part of an address
            name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
        return F.nullif(name, F.lit(NO_VALUE)).cast(schema[column].dataType).alias(column)

    return files.select(*stored.names, *map(value, partition_by))


def _read_in_tasks(spark: SparkSession, folder: str, schema: T.StructType, stored: list[str],
                   partition_by: list[str], fmt: str) -> DataFrame:
    """The rows of all partitions below a local folder, found and read by tasks.

    One task lists the top folders and deals out their names: if each task looked for its own,
    the names to go through would grow with the folders times the tasks.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def list_top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            tops = [n for n in os.listdir(folder) if n.startswith(f"{partition_by[0]}=")]
            yield pa.record_batch({"top": pa.array(tops, pa.string())})

    def content(file: str) -> pa.Table:
        with pq.ParquetFile(file) as f:
            return f.read(stored, use_threads=False).select(stored)

    def text(file: str) -> bytes:
        with open(file, "rb") as f:
            return f.read()

    def rows_of(files: tuple[str, ...]) -> pa.Table:
        if fmt == "text":
            rows = pa.table({stored[0]: pa.array([text(f"{folder}/{f}") for f in files], pa.binary())})
            counts = [1] * len(files)
        else:
            tables = [content(f"{folder}/{f}") for f in files]
            rows, counts = pa.concat_tables(tables), [t.num_rows for t in tables]
        for c, parts in zip(partition_by, zip(*(f.split("/") for f in files))):
            values = [unquote(part.removeprefix(f"{c}=")) for part in parts]
            rows = rows.append_column(c, pa.array(
                [None if v == NO_VALUE else v for v, n in zip(values, counts) for _ in range(n)], pa.string()))
        return rows

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (f"{top}/{file}" for batch in batches for top in batch["top"].to_pylist()
                 for file in glob.iglob("/".join("*" * len(partition_by)), root_dir=f"{folder}/{top}"))
        for some in batched(files, 64):
            yield from rows_of(some).combine_chunks().to_batches()

    types = {c: "binary" if fmt == "text" else schema[c].dataType.simpleString() for c in stored}
    types |= dict.fromkeys(partition_by, "string")
    return (spark.range(0, 1, 1, 1).mapInArrow(list_top, "top string").repartition(tasks, "top")
            .mapInArrow(read, ", ".join(f"`{c}` {kind}" for c, kind in types.items()))
            .select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in types]))


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table; with a schema, partition columns keep their declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def computed(df: DataFrame) -> DataFrame:
    """Keep ``df`` and compute it now: only then does Spark know how its rows are dealt."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a work folder and go on from the stored rows."""
    path = work_dir(df.sparkSession, "saved")
    replace_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or an empty frame of ``schema`` when nothing was stored yet."""
    if table_exists(spark, path):
        return read_table(spark, path, schema)
    # The filter tells Spark that there is nothing, so joins with the frame fall away.
    return spark.createDataFrame([], schema).filter(F.lit(False))
