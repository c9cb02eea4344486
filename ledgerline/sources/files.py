"""Text, CSV and JSON readers and the file and catalog sinks.

All readers are Spark's own data sources, so scans are split across tasks,
columns are pruned and the quote-aware CSV parser is used. Writers default
to failing when the target exists; overwriting is asked for explicitly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in a single ``value`` column."""
    return spark.read.text(path)


def read_csv_named(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """A headerless CSV read as strings and named by position."""
    return spark.read.csv(path, header=False).toDF(*names)


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType, header: bool = False
) -> DataFrame:
    """A CSV read with a declared schema; the header line is off by default.

    A value that does not fit its column becomes null (permissive mode), so
    one bad line does not stop a scan of many files.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_columns(
    spark: SparkSession, path: str, names: Sequence[str], usecols: Sequence[str]
) -> DataFrame:
    """Some columns of a headerless CSV, with inferred types.

    Inference costs one extra pass over the files; give a schema to
    ``read_csv_typed`` instead for large inputs.
    """
    df = spark.read.csv(path, header=False, inferSchema=True).toDF(*names)
    return df.select(*usecols)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; the schema is inferred from the data unless given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def all_string_schema(names: Iterable[str]) -> StructType:
    """A schema of nullable string columns built from a list of names."""
    return StructType([StructField(name, StringType(), True) for name in names])


def records_with_schema(lines: DataFrame, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Applies an all-string schema to a column of delimited lines.

    Each line is split at every separator, ignoring quotes, and the pieces
    are named by position; a missing piece is null and extra pieces are
    dropped. Runs as one projection, with no Python per row.
    """
    schema = all_string_schema(names)
    parts = F.split(F.col(lines.columns[0]), _literal_pattern(sep))
    return lines.select(
        *[F.get(parts, i).cast(field.dataType).alias(field.name) for i, field in enumerate(schema)]
    )


def records_inferred(
    spark: SparkSession, records: Sequence, names: Sequence[str] | None = None
) -> DataFrame:
    """A table from a small list of rows or tuples, types inferred."""
    return spark.createDataFrame(list(records), list(names) if names else None)


def _literal_pattern(sep: str) -> str:
    import re

    return re.escape(sep)


# Options that make text values survive a CSV round trip unchanged:
# surrounding blanks are kept, and quotes are doubled inside quotes.
EXACT_TEXT_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


#: Rows of one CSV file at most; ``read_csv_exact`` reads a file in one task.
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "error", header: bool = False) -> str:
    """Writes a CSV folder; fails if it exists unless ``mode='overwrite'``.

    Text is written exactly: surrounding blanks are kept and fields holding
    commas, quotes or line breaks are quoted. A task with more than
    ``CSV_FILE_ROWS`` rows writes several files.
    """
    df.write.mode(mode).options(**EXACT_TEXT_OPTIONS, maxRecordsPerFile=CSV_FILE_ROWS).csv(path, header=header)
    return path


# An empty field without quotes is read as this and then as null, so that ""
# stays an empty text. No text can hold it by accident.
MISSING = "\x00missing\x00"


def read_csv_exact(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = False, strict: bool = False
) -> DataFrame:
    """Reads a CSV folder with every value as it was written: an empty field is
    null, ``""`` is empty text, and quoted fields may hold commas, doubled
    quotes and line breaks.

    A value that does not fit its column becomes null, or stops the job when
    ``strict``. A file is read by one task, as line breaks inside quotes do not
    show where it can be split; large exports should come as many files.
    """
    return (
        spark.read.schema(schema)
        .options(**EXACT_TEXT_OPTIONS, multiLine=True, lineSep="\n", nullValue=MISSING, emptyValue="")
        .option("mode", "FAILFAST" if strict else "PERMISSIVE")
        .option("header", header)
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, mode: str = "error", partition_by=None) -> str:
    """Writes a Parquet folder, optionally partitioned; fails if it exists
    unless ``mode='overwrite'``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def save_as_table(
    df: DataFrame,
    name: str,
    format: str = "parquet",
    mode: str = "error",
    partition_by: Sequence[str] | None = None,
    path: str | None = None,
    bucket_by: tuple[int, Sequence[str]] | None = None,
    **options: str,
) -> str:
    """Stores a result as a catalog table.

    ``path`` places the table's files in a shared folder (an external
    table); without it the session's warehouse holds them. ``bucket_by``
    = (buckets, columns) hashes rows into that many sorted buckets, so two
    tables bucketed the same way on their join key join without a shuffle.
    """
    writer = df.write.format(format).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        buckets, cols = bucket_by
        writer = writer.bucketBy(buckets, *cols).sortBy(*cols)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return name


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a result; the scan stops once it has them."""
    return df.limit(n)
