"""Reading and writing plain tables: header CSV in several dialects, JSON result records and
the ``records[].fields`` JSON exports of open-data portals.

All readers are ordinary Spark file sources, so input splits across tasks and every column
is produced by the reader itself; no file passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.iri import double_text

_BOM = "﻿"


def write_results_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as JSON records, one per line, in which every column appears (NULL as null)."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def read_results_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records written by :func:`write_results_json` with a known schema."""
    return spark.read.schema(schema).json(path)


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text; doubles in shortest round-trip decimal form without exponent."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(double_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, sep: str = ",", encoding: str = "UTF-8", bom: bool = False,
              mode: str = "overwrite") -> None:
    """Header CSV without an index column. Values holding the separator, a quote or a line
    break are quoted, with quotes doubled. With ``bom`` every part file starts with a UTF-8
    byte-order mark (written as the first character of the header line)."""
    out = _as_text(df)
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, _BOM + first)
    (
        out.write.mode(mode)
        .option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, paths: str | list[str], sep: str = ",", encoding: str = "UTF-8",
             multiline: bool = True) -> DataFrame:
    """Header CSV as text columns. A leading byte-order mark is dropped from the first column
    name; empty text and missing values both read as NULL.

    With ``multiline`` quoted fields may span lines, but each file is then read by a single
    task; for large files known to hold no line breaks inside values, pass False so that
    files split across tasks."""
    df = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", encoding)
        .option("multiLine", str(multiline).lower())
        .option("inferSchema", "false")
        .csv(paths)
    )
    renamed = {c: c.lstrip(_BOM) for c in df.columns if c.startswith(_BOM)}
    if renamed:
        df = df.withColumnsRenamed(renamed)
    return df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in df.columns])


def read_json_records(spark: SparkSession, paths: str | list[str], schema: T.StructType) -> DataFrame:
    """Flat rows from multi-line JSON files that hold either ``{"records": [{"fields": {...}}]}``
    or a top-level array of row objects. Fields absent from an object read as NULL.

    Each file is one JSON document. Both layouts are read with one schema that covers them:
    a top-level array yields one row per element, and an object yields one row whose
    ``records`` are exploded.
    """
    wrapped = T.StructType(
        list(schema.fields)
        + [T.StructField("records", T.ArrayType(T.StructType([T.StructField("fields", schema)])))]
    )
    raw = spark.read.schema(wrapped).option("multiLine", "true").json(paths)
    names = [f.name for f in schema.fields]
    from_records = raw.filter(F.col("records").isNotNull()).select(F.explode("records").alias("_r")).select(
        *[F.col(f"_r.fields.{n}").alias(n) for n in names])
    plain = raw.filter(F.col("records").isNull()).select(*names)
    return plain.unionByName(from_records)
