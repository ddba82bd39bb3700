"""File sources and sinks: CSV, line-delimited JSON and Parquet, plus SQL over named views.

Text formats are written so that they read back exactly: blanks and tabs around values are kept,
an empty string is written quoted (``""``) and NULL as an empty field, and embedded quotes are
doubled. Readers use a NUL marker for NULL so that ``""`` stays an empty string.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Marker the readers treat as NULL. The writers never produce it: NULL is written as an empty
# unquoted field, which the CSV parser hands over as this marker.
NULL_MARKER = "\u0000"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def from_rows(spark: SparkSession, rows: Iterable, schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows, for lookup tables and examples."""
    return spark.createDataFrame(list(rows), schema)


def _csv_reader(spark: SparkSession, sep: str, multiline: bool):
    return (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("multiLine", multiline)
        .option("encoding", "UTF-8")
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str,
    *,
    multiline: bool = False,
    mode: str = "FAILFAST",
) -> DataFrame:
    """CSV with a header and a declared schema.

    The separator is required, because a wrong one silently yields NULLs. Rows that do not fit the
    schema stop the job (``FAILFAST``), and the header must name the schema's columns. A large file
    is split into many tasks; pass ``multiline=True`` where values hold line breaks, which costs one
    task per file.
    """
    return (
        _csv_reader(spark, sep, multiline)
        .schema(schema)
        .option("mode", mode)
        .option("enforceSchema", False)
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str, sep: str, *, multiline: bool = False,
                      sampling_ratio: float = 1.0) -> DataFrame:
    """CSV with a header and column types inferred from the text.

    Inference is an extra pass over the input (or over ``sampling_ratio`` of it); declare a schema
    with :func:`read_csv_typed` where the types are known.
    """
    return (
        _csv_reader(spark, sep, multiline)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(path)
    )


def read_json_nested(spark: SparkSession, path: str, schema: T.StructType | None = None,
                     *, mode: str = "FAILFAST") -> DataFrame:
    """Line-delimited JSON with nested structs; a declared schema avoids the inference pass. A malformed
    line stops the job; with ``mode="PERMISSIVE"`` it becomes a record of NULLs."""
    reader = spark.read.option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet scan; filters and column selection reach the files."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet. An existing ``path`` is an error unless ``mode`` says otherwise
    (``"overwrite"`` replaces it), so a job never removes output it did not make."""
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = "|", encoding: str = "UTF-8",
              mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header, in a form :func:`read_csv_typed` reads back exactly.

    UTF-8 is the default because ISO-8859-1 turns characters outside Latin-1 (such as ``€``) into
    ``?``; pass ``encoding="ISO-8859-1"`` only for consumers that need it. With ``partition_by``,
    each value gets its own folder ``col=value`` holding only its rows. An existing ``path`` is an
    error unless ``mode="overwrite"`` is passed by a caller who owns it.
    """
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    (
        writer.mode(mode)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as line-delimited JSON (NULL fields are left out of each line)."""
    df.write.mode(mode).json(path)


def write_partitioned(df: DataFrame, path: str, by: list[str] | str, n: int | None = 2,
                      mode: str = "errorifexists") -> None:
    """Write Parquet with one folder per value of ``by``.

    ``n`` fixes the number of tasks writing (each may write one file per key value); ``None`` keeps
    the current partitioning. Hash-partitioning on the key instead (``n`` with ``by``) would give
    one file per key, but a hot key would then land in one task.
    """
    cols = [by] if isinstance(by, str) else list(by)
    out = df.repartition(n) if n else df
    out.write.mode(mode).partitionBy(*cols).parquet(path)


def sql_query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view under its name, then run ``text``."""
    for name, frame in tables.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(text)
