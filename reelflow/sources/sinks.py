"""Sinks: tables, text lines, JSON reports and atomically replaced tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a table (overwriting ``path``) and return the path."""
    w = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        w = w.option("header", True)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    return path


def write_lines(df: DataFrame, path: str) -> str:
    """Write a one-column DataFrame as text, one value per line."""
    df.write.mode("overwrite").text(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines."""
    df.write.mode("overwrite").json(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path of any store that Spark knows is a single file."""
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def publish_version(df: DataFrame, table_dir: str) -> str:
    """Replace a served table atomically.

    Each write lands in its own version folder; once it is complete, the
    small ``_CURRENT`` pointer file is swapped in with a single rename, so a
    reader sees either the old or the new version, never a partial one.
    Returns the new version's path.
    """
    spark = df.sparkSession
    version = f"{table_dir.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    fs, _ = _fs(spark, table_dir)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/_CURRENT.{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    final = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/_CURRENT")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    options = spark.sparkContext._gateway.new_array(
        jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), conf).rename(
        tmp, final, options)
    return version


def current_version(spark: SparkSession, table_dir: str) -> str:
    """Path of the version a ``_CURRENT`` pointer names (read with the file
    system API: Spark's readers skip files whose names start with '_')."""
    fs, path = _fs(spark, f"{table_dir.rstrip('/')}/_CURRENT")
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(current_version(spark, table_dir))
