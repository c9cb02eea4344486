"""JSON order status messages: parsing, redelivery removal, latest status
per order, status counts, hourly windows, late arrivals and transitions.

Bodies are parsed once into Spark's VARIANT type, and each field is read
with its JSON type checked, so an order id sent as a JSON integer and one
sent as a string of digits both resolve, while other shapes become null.
These functions are batch plans; ``ledgerline.streaming`` runs the same
logic incrementally.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import clean_status, utc_hour
from ledgerline.operators.filters import is_in
from ledgerline.operators.graph import checkpointed
from ledgerline.operators.ordering import MAX_GROUP_ROWS, previous_within_key
from ledgerline.schemas import ALLOWED_STATUSES

LATE_AFTER_SECONDS = 3600

# Names a field that no message can hold, as it is drawn anew for every run.
AFTER_BODY = uuid.uuid4().hex


def is_json_object(value: Column) -> Column:
    """True when the text is one JSON object, with nothing but white space
    around it (a truncated body, an array or a bare value is not).

    Spark's JSON functions ignore what follows the first value. So the text is
    read as a field of a larger object, whose next field is only found when
    the text ends where its value does."""
    fields = F.json_object_keys(F.concat(F.lit('{"body":'), value, F.lit(f',"{AFTER_BODY}":0}}')))
    return value.rlike(r"^[ \t\r\n]*\{") & F.coalesce(fields == F.array(F.lit("body"), F.lit(AFTER_BODY)), F.lit(False))


def _field_type(body: Column, field: str) -> Column:
    return F.schema_of_variant(F.variant_get(body, f"$.{field}", "variant"))


def _text_field(body: Column, field: str) -> Column:
    kind = _field_type(body, field)
    return (
        F.when(kind == "STRING", F.variant_get(body, f"$.{field}", "string"))
        .when(kind.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .otherwise(F.to_json(F.variant_get(body, f"$.{field}", "variant")))
    )


# JSON value kinds as Spark's VARIANT type reports them.
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")

# An ISO-8601 time that names its zone: Z or an offset.
_ZONED_TIME = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def _integer_field(body: Column, field: str, digits_text: bool) -> Column:
    kind = _field_type(body, field)
    value = F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(body, f"$.{field}", "bigint"))
    if digits_text:
        text = F.try_variant_get(body, f"$.{field}", "string")
        value = value.when((kind == "STRING") & text.rlike("^[0-9]+$"), text.try_cast("bigint"))
    return value


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message id: its earliest arrival and its body (copies of
    a message share the body)."""
    return messages.groupBy("message_id").agg(
        F.min("received_at").alias("received_at"), F.min("value").alias("value")
    )


PARSED_FIELDS = ("order_id", "order_status", "order_customer_id", "event_time", "channel")


def _utc_instant(text: Column) -> Column:
    """An ISO-8601 time as an instant; a time without a zone is taken as UTC,
    whatever the session time zone."""
    zoned = F.when(text.rlike(_ZONED_TIME), text).otherwise(F.concat(text, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def _typed_fields(body: Column) -> list[Column]:
    return [
        _integer_field(body, "order_id", digits_text=True).alias("order_id"),
        _text_field(body, "order_status").alias("order_status"),
        _integer_field(body, "order_customer_id", digits_text=False).alias("order_customer_id"),
        _utc_instant(F.try_variant_get(body, "$.event_time", "string")).alias("event_time"),
        _text_field(body, "channel").alias("channel"),
    ]


def parse_bodies(messages: DataFrame) -> DataFrame:
    """Typed fields of valid bodies; rows keep message_id and received_at."""
    valid = messages.filter(is_json_object(F.col("value")))
    body = F.col("_body")
    return valid.withColumn("_body", F.try_parse_json("value")).select(
        "message_id", "received_at", *_typed_fields(body)
    )


def classify_bodies(messages: DataFrame) -> DataFrame:
    """Every message with ``valid``, its typed fields as the struct
    ``fields`` (null for an invalid body) and ``bad_value``, the raw body
    of an invalid one (null for a valid body)."""
    valid = F.coalesce(is_json_object(F.col("value")), F.lit(False))
    staged = messages.withColumn("_valid", valid).withColumn(
        "_body", F.when(F.col("_valid"), F.try_parse_json("value"))
    )
    return staged.select(
        "message_id",
        "received_at",
        F.col("_valid").alias("valid"),
        F.when(F.col("_valid"), F.struct(*_typed_fields(F.col("_body")))).alias("fields"),
        F.when(~F.col("_valid"), F.col("value")).alias("bad_value"),
    )


def with_customer(messages: DataFrame, name: str) -> DataFrame:
    """Every message with the customer number that a valid body holds, sent as
    a JSON integer or as a text of digits."""
    body = F.when(is_json_object(F.col("value")), F.try_parse_json("value"))
    found = messages.withColumn("_body", body)
    return found.withColumn(name, _integer_field(F.col("_body"), "order_customer_id", digits_text=True)).drop("_body")


def dedupe_parsed(parsed: DataFrame) -> DataFrame:
    """One row per message id of parsed copies: the earliest arrival, and
    the fields (every copy carries the same body)."""
    fields = [c for c in parsed.columns if c not in ("message_id", "received_at")]
    return parsed.groupBy("message_id").agg(
        F.min("received_at").alias("received_at"), F.min(F.struct(*fields)).alias("_fields")
    ).select("message_id", "received_at", *[F.col(f"_fields.{c}").alias(c) for c in fields])


def parse_order_messages(messages: DataFrame) -> DataFrame:
    """Distinct valid messages with typed fields.

    Bodies are parsed where they are read, and only the typed fields are
    shuffled to remove redeliveries, which is smaller than the JSON text.
    """
    return dedupe_parsed(parse_bodies(messages))


def message_quarantine(messages: DataFrame) -> DataFrame:
    """Distinct messages whose body is not a JSON object."""
    invalid = messages.filter(~F.coalesce(is_json_object(F.col("value")), F.lit(False)))
    return distinct_messages(invalid)


def status_updates(parsed: DataFrame) -> DataFrame:
    """Messages that can move an order's status: known order and event
    time, and a non-blank status (cleaned)."""
    return parsed.filter(
        F.col("order_id").isNotNull() & F.col("event_time").isNotNull() & clean_status("order_status").isNotNull()
    ).withColumn("order_status", clean_status("order_status"))


def latest_order_status(parsed: DataFrame) -> DataFrame:
    """Current status of each order: the update with the greatest event time,
    ties by greatest message id, whatever order they arrived in."""
    updates = status_updates(parsed)
    winner = updates.groupBy("order_id").agg(
        F.max_by(F.struct("order_status", "event_time", "message_id"), F.struct("event_time", "message_id")).alias(
            "w"
        )
    )
    return winner.select("order_id", "w.order_status", "w.event_time", "w.message_id")


def apply_messages_to_orders(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders with their status replaced by the latest message status where
    one exists; rows, repeats and other columns unchanged."""
    status = latest.select("order_id", F.col("order_status").alias("_latest"))
    joined = orders.join(status, "order_id", "left")
    return joined.select(
        "order_id",
        "order_date",
        "order_customer_id",
        F.coalesce(F.col("_latest"), F.col("order_status")).alias("order_status"),
    )


def status_counts(parsed: DataFrame) -> DataFrame:
    """Distinct messages per cleaned status (null is one group)."""
    return parsed.groupBy(clean_status("order_status").alias("status")).agg(
        F.count(F.lit(1)).alias("message_count")
    )


def hourly_status_counts(parsed: DataFrame) -> DataFrame:
    """Messages per cleaned status in each UTC event-time hour, however late
    they arrived."""
    timed = parsed.filter(F.col("event_time").isNotNull())
    return timed.groupBy(
        utc_hour("event_time").alias("window_start"), clean_status("order_status").alias("status")
    ).agg(F.count(F.lit(1)).alias("message_count"))


def _delay_micros() -> Column:
    return F.unix_micros("received_at") - F.unix_micros("event_time")


def late_messages(parsed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Messages that arrived more than ``late_after_seconds`` after their
    event time, with the whole-second delay."""
    delay_micros = _delay_micros()
    return parsed.filter(
        F.col("event_time").isNotNull() & (delay_micros > F.lit(late_after_seconds * 1_000_000))
    ).select(
        "message_id",
        "order_id",
        "event_time",
        "received_at",
        F.floor(delay_micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def late_message_share_by_hour(parsed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Messages with an event time per UTC hour of arrival, those of them that
    were late by more than ``late_after_seconds``, and their share."""
    late = _delay_micros() > late_after_seconds * 1_000_000
    counts = parsed.filter("event_time is not null").groupBy(utc_hour("received_at").alias("arrival_hour")).agg(
        F.count(F.lit(1)).alias("message_count"), F.count_if(late).alias("late_count")
    )
    return counts.withColumn("late_share", F.col("late_count") / F.col("message_count"))


def daily_status_backlog(parsed: DataFrame, first: str = "2021-01-01", last: str = "2023-12-31") -> DataFrame:
    """How many orders stood in each status at the end of every UTC day from
    ``first`` to ``last``, whatever order the messages arrived in.

    An order is reduced to its last status of each day, so it has no more rows
    than the period has days. Days on which it changes add one to its new status
    and take one from the old; running totals of these changes fill the days in
    between.
    """
    start, stop = datetime.date.fromisoformat(first), datetime.date.fromisoformat(last)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86_400).cast("int"))
    updates = status_updates(parsed).withColumn("status_day", F.greatest(day, F.lit(start))).filter(F.col("status_day") <= F.lit(stop))
    ends = updates.groupBy("order_id", "status_day").agg(F.max_by("order_status", F.struct("event_time", "message_id")).alias("order_status"))
    before = F.lag("order_status").over(Window.partitionBy("order_id").orderBy("status_day"))
    moves = ends.withColumn("_before", before).filter(~F.col("_before").eqNullSafe(F.col("order_status")))
    came = F.struct("order_status", F.lit(1).alias("change"))
    went = F.struct(F.col("_before").alias("order_status"), F.lit(-1).alias("change"))
    changes = moves.select("status_day", F.inline(F.array(came, went))).filter("order_status is not null")
    by_day = Window.partitionBy("order_status").orderBy("status_day")
    levels = changes.groupBy("order_status", "status_day").agg(F.sum("change").alias("change")).select(
        "order_status",
        "status_day",
        F.sum("change").over(by_day).alias("order_count"),
        F.coalesce(F.date_sub(F.lead("status_day").over(by_day), 1), F.lit(stop)).alias("_until"),
    )
    return levels.filter("order_count > 0").select(
        F.explode(F.sequence("status_day", "_until")).alias("status_day"), "order_status", "order_count"
    )


def order_status_history(parsed: DataFrame, max_key_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """When each order entered and left each status: one row per run of equal
    statuses, from ``valid_from`` to the start of the next run (null while it
    lasts), with the ``message_id`` that began it.

    Updates are taken by event time, then message id, whatever order they
    arrived in, so an order's periods neither overlap nor leave gaps. An order
    with more than ``max_key_rows`` updates is ordered across several tasks.
    """
    # parsed once for the size of the largest order and for the periods
    updates = checkpointed(status_updates(parsed).select("order_id", "order_status", "event_time", "message_id"))
    largest = updates.groupBy("order_id").count().agg(F.max("count")).first()[0] or 0
    sizes = {"max_key_rows": max_key_rows, "largest_key": largest}
    steps = previous_within_key(updates, "order_id", ["event_time", "message_id"], "order_status", "_before", **sizes)
    starts = steps.filter(F.col("_before").isNull() | (F.col("_before") != F.col("order_status"))).withColumns(
        {"_back": F.bitwise_not(F.unix_micros("event_time")), "_back_id": F.bitwise_not("message_id")}
    )
    periods = previous_within_key(starts, "order_id", ["_back", "_back_id"], "event_time", "valid_to", **sizes)
    return periods.select("order_id", "order_status", F.col("event_time").alias("valid_from"), "valid_to", "message_id")


UNPAID = "PENDING_PAYMENT"
UNPAID_HOURS = 24


def payment_waits(history: DataFrame) -> DataFrame:
    """The periods in which orders waited for payment."""
    return history.filter(F.col("order_status") == UNPAID).select("order_id", "valid_from", "valid_to", "message_id")


def long_waits(waits: DataFrame, until: Column, hours: int = UNPAID_HOURS) -> DataFrame:
    """Waits of more than ``hours``; one that has not ended lasts ``until``
    the latest event known."""
    lasted = F.unix_micros(F.coalesce("valid_to", until)) - F.unix_micros("valid_from")
    return waits.filter(lasted > hours * 3_600_000_000).select(
        "order_id", F.col("valid_from").alias("waiting_since"), "message_id", F.col("valid_to").alias("ended_at")
    )


def status_transitions(parsed: DataFrame, max_key_rows: int = MAX_GROUP_ROWS) -> DataFrame:
    """How often an order moves from one status to a different one, over
    each order's updates in event-time order. An order with more than
    ``max_key_rows`` updates is ordered across several tasks."""
    updates = status_updates(parsed)
    steps = previous_within_key(
        updates, "order_id", ["event_time", "message_id"], "order_status", "from_status", max_key_rows=max_key_rows
    ).select("from_status", F.col("order_status").alias("to_status"))
    return (
        steps.filter(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("to_status")))
        .groupBy("from_status", "to_status")
        .agg(F.count(F.lit(1)).alias("transition_count"))
    )


def approx_distinct_orders_hourly(parsed: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct orders with messages per UTC event-time hour
    (HyperLogLog++ sketches, merged across tasks)."""
    timed = parsed.filter(F.col("event_time").isNotNull() & F.col("order_id").isNotNull())
    return timed.groupBy(utc_hour("event_time").alias("window_start")).agg(
        F.approx_count_distinct("order_id", rsd).alias("approx_orders")
    )


def describe_json_fields(values: DataFrame, column: str = "value") -> DataFrame:
    """Top-level fields of the JSON objects in a text column, with a type.

    ``bigint`` when every non-null value is a JSON integer, ``double`` when
    all are numbers and some are not integers, ``boolean`` when all are
    booleans, otherwise ``string``. Runs as one distributed aggregate over
    (field, value kind) pairs; nothing is collected per row.
    """
    objects = values.filter(is_json_object(F.col(column))).select(F.try_parse_json(column).alias("_body"))
    kinds = objects.select(F.explode(F.col("_body").cast("map<string,variant>"))).select(
        F.col("key").alias("field_name"), F.schema_of_variant("value").alias("kind")
    )
    kind = F.col("kind")
    non_null = kind != "VOID"
    per_field = kinds.groupBy("field_name").agg(
        F.count_if(non_null).alias("n"),
        F.count_if(kind.isin(*_INTEGER_KINDS)).alias("ints"),
        F.count_if(kind.isin(*_INTEGER_KINDS) | kind.startswith("DECIMAL") | (kind == "DOUBLE") | (kind == "FLOAT"))
        .alias("numbers"),
        F.count_if(kind == "BOOLEAN").alias("bools"),
    )
    data_type = (
        F.when(F.col("n") == 0, "string")
        .when(F.col("ints") == F.col("n"), "bigint")
        .when(F.col("numbers") == F.col("n"), "double")
        .when(F.col("bools") == F.col("n"), "boolean")
        .otherwise("string")
    )
    return per_field.select("field_name", data_type.alias("data_type")).orderBy("field_name")


def json_valid_order_counts(
    spark: SparkSession,
    messages: DataFrame,
    allow: Sequence[str] = ALLOWED_STATUSES,
    local_view: str = "localValidOrders",
    global_view: str = "globalValidOrders",
    replace_global: bool = False,
) -> tuple[DataFrame, dict]:
    """Counts JSON order records per allowed status and publishes the result
    as a session view and an application-wide view.

    Returns the result and an audit: the inferred record fields and the
    row counts before and after the status filter (taken in one pass).
    Registering the application view fails if it exists unless
    ``replace_global`` is set.
    """
    fields = describe_json_fields(messages)
    status = F.when(is_json_object(F.col("value")), F.get_json_object("value", "$.order_status"))
    # One scan counts records per status; the audit and the result are both
    # read from that small table, which is kept for the views.
    per_status = (
        messages.select(status.alias("order_status"))
        .groupBy("order_status")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .persist()
    )
    audit_row = per_status.agg(
        F.sum("order_count").alias("rows_before"),
        F.sum(F.when(F.coalesce(is_in("order_status", allow), F.lit(False)), F.col("order_count")).otherwise(0)).alias(
            "rows_after"
        ),
    ).first()
    result = per_status.filter(is_in("order_status", allow))
    result.createOrReplaceTempView(local_view)
    if replace_global:
        result.createOrReplaceGlobalTempView(global_view)
    else:
        result.createGlobalTempView(global_view)
    audit = {
        "schema": [(r["field_name"], r["data_type"]) for r in fields.collect()],
        "rows_before": int(audit_row["rows_before"] or 0),
        "rows_after": int(audit_row["rows_after"] or 0),
    }
    return result, audit


# Reference SQL, used by the tests to check the batch plans above.

PARSED_MESSAGES_SQL = """
WITH d AS (SELECT message_id, MIN(received_at) AS received_at, MIN(value) AS value
           FROM order_messages GROUP BY message_id),
     v AS (SELECT * FROM d WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT message_id, received_at,
       CASE WHEN json_type(value, '$.order_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(value, '$.order_id') AS BIGINT)
            WHEN json_type(value, '$.order_id') = 'VARCHAR'
                 AND regexp_full_match(json_extract_string(value, '$.order_id'), '[0-9]+')
              THEN TRY_CAST(json_extract_string(value, '$.order_id') AS BIGINT) END AS order_id,
       CASE WHEN json_type(value, '$.order_status') = 'VARCHAR' THEN json_extract_string(value, '$.order_status')
            WHEN json_type(value, '$.order_status') IS NULL OR json_type(value, '$.order_status') = 'NULL' THEN NULL
            ELSE CAST(json_extract(value, '$.order_status') AS VARCHAR) END AS order_status,
       CASE WHEN json_type(value, '$.order_customer_id') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(value, '$.order_customer_id') AS BIGINT) END AS order_customer_id,
       TRY_CAST(json_extract_string(value, '$.event_time') AS TIMESTAMPTZ) AS event_time,
       CASE WHEN json_type(value, '$.channel') = 'VARCHAR' THEN json_extract_string(value, '$.channel')
            WHEN json_type(value, '$.channel') IS NULL OR json_type(value, '$.channel') = 'NULL' THEN NULL
            ELSE CAST(json_extract(value, '$.channel') AS VARCHAR) END AS channel
FROM v
"""

_UPDATES_SQL = (
    "SELECT message_id, order_id, event_time, UPPER(TRIM(order_status)) AS order_status FROM ("
    + PARSED_MESSAGES_SQL
    + ") p WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND TRIM(order_status) <> ''"
)

LATEST_ORDER_STATUS_SQL = (
    "SELECT order_id, order_status, event_time, message_id FROM (SELECT *, ROW_NUMBER() OVER "
    "(PARTITION BY order_id ORDER BY event_time DESC, message_id DESC) AS rn FROM ("
    + _UPDATES_SQL
    + ") u) w WHERE rn = 1"
)

APPLY_MESSAGES_TO_ORDERS_SQL = (
    "SELECT o.order_id, o.order_date, o.order_customer_id, COALESCE(l.order_status, o.order_status) AS order_status "
    "FROM shop_orders o LEFT JOIN (" + LATEST_ORDER_STATUS_SQL + ") l ON l.order_id = o.order_id"
)

STATUS_COUNTS_SQL = (
    "SELECT CASE WHEN TRIM(order_status) = '' THEN NULL ELSE UPPER(TRIM(order_status)) END AS status, "
    "COUNT(*) AS message_count FROM (" + PARSED_MESSAGES_SQL + ") p GROUP BY 1"
)

HOURLY_STATUS_COUNTS_SQL = (
    "SELECT CAST(date_trunc('hour', event_time) AS TIMESTAMPTZ) AS window_start, "
    "CASE WHEN TRIM(order_status) = '' THEN NULL ELSE UPPER(TRIM(order_status)) END AS status, "
    "COUNT(*) AS message_count FROM (" + PARSED_MESSAGES_SQL + ") p WHERE event_time IS NOT NULL GROUP BY 1, 2"
)

LATE_MESSAGES_SQL = (
    "SELECT message_id, order_id, event_time, received_at, "
    "CAST(FLOOR((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds "
    "FROM (" + PARSED_MESSAGES_SQL + ") p "
    "WHERE event_time IS NOT NULL AND epoch_us(received_at) - epoch_us(event_time) > 3600000000"
)

STATUS_TRANSITIONS_SQL = (
    "SELECT from_status, to_status, COUNT(*) AS transition_count FROM ("
    "SELECT LAG(order_status) OVER (PARTITION BY order_id ORDER BY event_time, message_id) AS from_status, "
    "order_status AS to_status FROM (" + _UPDATES_SQL + ") u) s "
    "WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY 1, 2"
)

JSON_VALID_ORDER_COUNTS_SQL = """
SELECT json_extract_string(value, '$.order_status') AS order_status, COUNT(*) AS order_count
FROM order_messages
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_extract_string(value, '$.order_status') IN ('CLOSED', 'COMPLETE')
GROUP BY 1
"""

ORDER_STATUS_HISTORY_SQL = (
    "SELECT order_id, order_status, event_time AS valid_from, "
    "LEAD(event_time) OVER (PARTITION BY order_id ORDER BY event_time, message_id) AS valid_to, message_id FROM ("
    "SELECT *, LAG(order_status) OVER (PARTITION BY order_id ORDER BY event_time, message_id) AS before FROM ("
    + _UPDATES_SQL
    + ") u) s WHERE before IS NULL OR before <> order_status"
)

UNPAID_ORDER_ALERTS_SQL = (
    "SELECT order_id, valid_from AS waiting_since, message_id, valid_to AS ended_at FROM (" + ORDER_STATUS_HISTORY_SQL + ") h "
    "WHERE order_status = 'PENDING_PAYMENT' AND "
    "COALESCE(valid_to, (SELECT MAX(event_time) FROM (" + _UPDATES_SQL + ") m)) - valid_from > INTERVAL 24 HOUR"
)

LATE_MESSAGE_SHARE_SQL = (
    "SELECT CAST(date_trunc('hour', received_at) AS TIMESTAMPTZ) AS arrival_hour, COUNT(*) AS message_count, "
    "COUNT(*) FILTER (late) AS late_count, COUNT(*) FILTER (late) / COUNT(*) AS late_share FROM ("
    "SELECT *, epoch_us(received_at) - epoch_us(event_time) > 3600000000 AS late FROM ("
    + PARSED_MESSAGES_SQL
    + ") p WHERE event_time IS NOT NULL) m GROUP BY 1"
)

DAILY_STATUS_BACKLOG_SQL = (
    "SELECT CAST(d.day AS DATE) AS status_day, h.order_status, COUNT(*) AS order_count "
    "FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 DAY) d(day) JOIN (" + ORDER_STATUS_HISTORY_SQL + ") h "
    "ON epoch_us(h.valid_from) < epoch_us(d.day + INTERVAL 1 DAY) "
    "AND (h.valid_to IS NULL OR epoch_us(h.valid_to) >= epoch_us(d.day + INTERVAL 1 DAY)) GROUP BY 1, 2"
)
