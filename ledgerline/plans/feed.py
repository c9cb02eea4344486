"""Raw CSV order batches: validation, quarantine, positional splitting and
merging into the orders table.

A landed line is cleaned (one leading byte-order mark and trailing carriage
returns dropped), then classified once into ``skip`` (empty or header),
``valid`` or ``invalid`` with the first rule it breaks. The valid rows and
the quarantine are two projections of that one classification, so they
never overlap and together with the skipped lines cover every input line.
All of it is built-in column expressions; no Python runs per line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import INTEGER_TEXT, is_calendar_date, lenient_long
from ledgerline.sources.files import records_with_schema

# A comma and the field after it, read from left to right. A field that opens
# with a double quote holds everything up to the closing one, doubled quotes
# included, or up to the end of the line. The possessive repeats keep Java from
# trying again what it has read.
CSV_FIELD = r',(\x20*+"[^"]*+(?:""[^"]*+)*+(?:"[^,]*+)?+|[^,]*+)'

# A real date ``YYYY-MM-DD`` at the start, alone or followed by a blank or
# ``T`` and more text.
DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T].+)?\z"

FEED_FIELDS = ("order_id", "order_date", "order_customer_id", "order_status")

QUARANTINE_REASONS = ("field_count", "bad_order_id", "bad_order_date", "bad_customer_id", "empty_status")


def clean_line(value: Column) -> Column:
    """The line without a leading byte-order mark and trailing carriage returns."""
    return F.regexp_replace(F.regexp_replace(value, "^\ufeff", ""), "\r+$", "")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(field.rlike('^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _is_long(text: Column) -> Column:
    return text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull()


def classify_feed_lines(lines: DataFrame) -> DataFrame:
    """Every landed line with its parsed fields, ``kind`` and ``reason``.

    ``kind`` is ``skip`` for empty and header lines, ``valid`` or
    ``invalid``; ``reason`` names the first failed rule of an invalid line.

    The line is split once and each field is derived once, in separate
    projections, so the optimizer never copies the split into every use.
    The classification is produced by a generator, which keeps a later
    filter on ``kind`` from being pushed below it and re-evaluated.
    """
    staged = lines.withColumn("_line", clean_line(F.col("value")))
    staged = staged.withColumn("_parts", F.regexp_extract_all(F.concat(F.lit(","), "_line"), F.lit(CSV_FIELD), F.lit(1)))
    staged = staged.withColumns({f"_raw{i + 1}": F.trim(F.get(F.col("_parts"), i)) for i in range(4)})
    staged = staged.withColumns(
        {"_n": F.size("_parts"), **{f"_f{i}": F.trim(_unquote(F.col(f"_raw{i}"))) for i in range(1, 5)}}
    ).drop("_parts", "_raw1", "_raw2", "_raw3", "_raw4")

    f1, f2, f3, f4 = (F.col(f"_f{i}") for i in range(1, 5))
    date_ok = f2.rlike(DATE_PREFIX) & is_calendar_date(F.substring(f2, 1, 10))
    reason = (
        F.when(F.col("_n") != 4, "field_count")
        .when(~F.coalesce(_is_long(f1), F.lit(False)), "bad_order_id")
        .when(~F.coalesce(date_ok, F.lit(False)), "bad_order_date")
        .when(~((f3 == "") | F.coalesce(_is_long(f3), F.lit(False))), "bad_customer_id")
        .when(F.coalesce(f4, F.lit("")) == "", "empty_status")
    )
    skip = (F.col("_line") == "") | (f1 == "order_id")
    verdict = F.struct(
        F.when(skip, F.lit(None).cast("string")).otherwise(reason).alias("reason"),
        F.when(skip, "skip").when(reason.isNull(), "valid").otherwise("invalid").alias("kind"),
    )
    return staged.select("*", F.inline(F.array(verdict)))


def _valid_rows(classified: DataFrame) -> DataFrame:
    f1, f2, f3, f4 = (F.col(f"_f{i}") for i in range(1, 5))
    # The fields are already validated; the lenient casts only keep the
    # projection safe wherever the optimizer places it relative to the filter.
    return classified.filter(F.col("kind") == "valid").select(
        "batch_file",
        "line_no",
        f1.try_cast("bigint").alias("order_id"),
        F.try_to_date(F.substring(f2, 1, 10), "yyyy-MM-dd").alias("order_date"),
        F.when(f3 == "", F.lit(None).cast("bigint")).otherwise(f3.try_cast("bigint")).alias("order_customer_id"),
        F.upper(f4).alias("order_status"),
    )


def ingest_order_feed(lines: DataFrame) -> DataFrame:
    """Typed order rows from the valid landed lines, keyed by file and line."""
    return _valid_rows(classify_feed_lines(lines))


def order_feed_quarantine(lines: DataFrame) -> DataFrame:
    """Landed lines that fail validation, unchanged, with the failed rule."""
    classified = classify_feed_lines(lines)
    return classified.filter(F.col("kind") == "invalid").select("batch_file", "line_no", "value", "reason")


def order_feed_quarantine_summary(lines: DataFrame) -> DataFrame:
    """Quarantined landed lines counted per batch file and failed rule, to
    spot a source that sends broken files."""
    return (
        order_feed_quarantine(lines)
        .groupBy("batch_file", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def split_order_lines(lines: DataFrame) -> DataFrame:
    """Each raw line split at every comma (quotes ignored) and read by
    position: ids only when the piece is exactly an integer, text pieces
    unchanged, missing pieces null."""
    parts = F.split(F.col("value"), ",")
    return lines.select(
        "batch_file",
        "line_no",
        lenient_long(F.get(parts, 0)).alias("order_id"),
        F.get(parts, 1).alias("order_date"),
        lenient_long(F.get(parts, 2)).alias("order_customer_id"),
        F.get(parts, 3).alias("order_status"),
    )


def status_counts_from_lines(
    spark: SparkSession, lines: DataFrame, names: Sequence[str] = FEED_FIELDS, view: str = "orders"
) -> DataFrame:
    """Counts raw lines by their fourth comma-separated piece with SQL, after
    giving the lines an all-string schema built from ``names``."""
    records = records_with_schema(lines.select("value"), names)
    records.createOrReplaceTempView(view)
    return spark.sql(f"SELECT order_status, COUNT(*) AS order_count FROM {view} GROUP BY order_status")


def latest_feed_rows(valid: DataFrame) -> DataFrame:
    """The latest valid line per order id (greatest file name, then line),
    shaped like an orders row."""
    latest = valid.groupBy("order_id").agg(
        F.max_by(
            F.struct("order_date", "order_customer_id", "order_status"), F.struct("batch_file", "line_no")
        ).alias("w")
    )
    return latest.select(
        "order_id",
        F.date_format(F.col("w.order_date"), "yyyy-MM-dd 00:00:00.0").alias("order_date"),
        F.col("w.order_customer_id").alias("order_customer_id"),
        F.col("w.order_status").alias("order_status"),
    )


def upsert_orders(orders: DataFrame, valid: DataFrame) -> DataFrame:
    """Orders after merging the feed: every order id with valid lines is
    replaced by one row from its latest line, new ids are inserted, and
    all other rows stay exactly as they were."""
    latest = latest_feed_rows(valid)
    untouched = orders.join(latest.select("order_id"), "order_id", "left_anti")
    return untouched.select(*orders.columns).unionByName(latest.select(*orders.columns))


# Reference SQL, used by the tests to check the positional readers above.

SPLIT_ORDER_LINES_SQL = """
SELECT batch_file, line_no,
       CASE WHEN regexp_full_match(p[1], '-?[0-9]+') THEN TRY_CAST(p[1] AS BIGINT) END AS order_id,
       p[2] AS order_date,
       CASE WHEN regexp_full_match(p[3], '-?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS order_customer_id,
       p[4] AS order_status
FROM (SELECT batch_file, line_no, string_split(value, ',') AS p FROM order_feed_lines) t
"""

STATUS_COUNTS_FROM_LINES_SQL = """
SELECT string_split(value, ',')[4] AS order_status, COUNT(*) AS order_count
FROM order_feed_lines GROUP BY 1
"""
