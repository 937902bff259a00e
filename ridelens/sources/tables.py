"""Strict readers for the source tables, and the CSV round trip.

``read_table`` checks the schema of every file against the declared one before
reading, so a renamed, missing or retyped column fails the job up front instead
of being coerced (Spark's Parquet reader would widen int to bigint, or fill a
missing column with nulls). The check reads file footers only, in tasks where
there are several files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.sources.schemas import SCHEMAS, TABLE_NAMES


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    """Location of a source table under a data folder (one Parquet file or folder each)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise ``SchemaMismatch`` unless names, order-free, and types match exactly."""
    have = dict(_shape(found))
    want = dict(_shape(declared))
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    retyped = sorted(c for c in set(want) & set(have) if want[c] != have[c])
    if missing or extra or retyped:
        detail = []
        if missing:
            detail.append(f"missing {missing}")
        if extra:
            detail.append(f"unexpected {extra}")
        if retyped:
            detail.append("retyped " + ", ".join(f"{c}: {have[c]} (want {want[c]})" for c in retyped))
        raise SchemaMismatch(f"table {name}: " + "; ".join(detail))


def distinct_schemas(spark: SparkSession, path: str) -> list[T.StructType]:
    """The schemas that occur among a table's Parquet files, each once.

    Tasks read the footers and tell files with different columns apart; one example of each
    kind is then read with Spark. A file in a store that only Spark can open is a kind of its own.
    """
    table = spark.read.parquet(path)
    files = table.inputFiles()
    if len(files) < 2:
        return [table.schema]

    def kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch.column(0).to_pylist():
                try:
                    system, name = fs.FileSystem.from_uri(file)
                except (pa.ArrowInvalid, OSError):
                    found.append(file)
                else:
                    schema = pq.read_schema(name, filesystem=system)
                    found.append(schema.remove_metadata().to_string(show_field_metadata=False))
            yield pa.record_batch({"kind": found, "file": batch.column(0)})

    names = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
    examples = names.mapInArrow(kinds, "kind string, file string").groupBy("kind").agg(F.min("file"))
    return [spark.read.parquet(file).schema for _, file in examples.collect()]


def read_table(spark: SparkSession, base_dir: str, name: str, strict: bool = True) -> DataFrame:
    """Read one source table with its declared schema.

    With ``strict`` (the default) the schema of each file must equal the declared one.
    """
    declared = SCHEMAS[name]
    path = table_path(base_dir, name)
    if strict:
        for found in distinct_schemas(spark, path):
            check_schema(found, declared, name)
    return spark.read.schema(declared).parquet(path)


def read_tables(spark: SparkSession, base_dir: str, strict: bool = True) -> dict[str, DataFrame]:
    """All five source tables, keyed by name."""
    return {name: read_table(spark, base_dir, name, strict) for name in TABLE_NAMES}


def load_ride_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count of every source table, read with its declared schema.

    One row per table (``table_name``, ``rows``). Counts come from Parquet
    footers where Spark can, so this is a metadata-speed job.
    """
    counts = [
        read_table(spark, base_dir, name).select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        for name in TABLE_NAMES
    ]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


#: Stands for null in CSV files, so that an empty text stays one.
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a CSV folder with a header row.

    Values keep their white space (Spark trims CSV values by default on write),
    quotes inside values are doubled, nulls are written as ``\\N`` and empty strings
    as quoted empties, so a read with ``read_csv`` gives back the same values.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("quoteAll", False)
        .option("multiLine", True)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV folder, inferring column types unless a schema is given.

    With ``multi_line`` values may hold line breaks, but each file is read by one task.
    Without it large files are split over tasks.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
    )
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new CSV folder at ``path`` and read it back with inferred types.

    Files are split over tasks unless a text of the table holds a line break.
    """
    write_csv(df, path)
    breaks = [F.col(f"`{f.name}`").rlike("[\r\n]") for f in df.schema if isinstance(f.dataType, T.StringType)]
    multi_line = bool(breaks) and not df.where(F.coalesce(F.greatest(F.lit(False), *breaks), F.lit(False))).isEmpty()
    return read_csv(spark, path, multi_line=multi_line)
