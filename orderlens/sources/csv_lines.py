"""Parsing dropped CSV objects line by line.

Input is one row per line of a dropped object: ``(object_key, line_number, line)``, line 1
being a header whose names vary. The feed is named by the object's file name up to its
first '-' (``orders``, ``reviews`` or ``shipment_deliveries``); data lines bind to the
feed's columns by position.

A line is accepted only when it fully conforms: one trailing carriage return is dropped,
fields are split on commas, a field wrapped in double quotes loses them (a doubled quote
inside becomes one), the field count matches the feed, integers are an optional '-' and
digits with surrounding spaces allowed and within their 64- or 32-bit range, and dates are
real calendar dates written yyyy-MM-dd. Only the two shipment dates may be empty, and only
when unquoted. Every other line is quarantined. The rule looks at one line alone, so a
line's fate never depends on other lines, and it is built from Spark expressions only, so
parsing runs in whole-stage codegen across all partitions.

Rows equal in ``(object_key, line_number)`` are copies of one line and collapse to one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.contracts import FEED_COLUMNS

# Positional type of each feed column.
FEED_TYPES: dict[str, dict[str, str]] = {
    "orders": {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "product_id": "bigint",
        "unit_price": "int",
        "quantity": "int",
        "amount": "int",
    },
    "reviews": {"review": "int", "product_id": "bigint"},
    "shipment_deliveries": {
        "shipment_id": "bigint",
        "order_id": "bigint",
        "shipment_date": "nullable_date",
        "delivery_date": "nullable_date",
    },
}

_INTEGER_TEXT = r"\A *-?[0-9]+ *\z"
_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_QUOTED = r'\A".*"\z'


def file_name(key: Column) -> Column:
    return F.substring_index(key, "/", -1)


def feed_of(key: Column) -> Column:
    """Feed named by the object key's file name up to its first '-', or null if unknown."""
    prefix = F.substring_index(file_name(key), "-", 1)
    return F.when(prefix.isin(*FEED_COLUMNS), prefix)


def drop_date_of(key: Column) -> Column:
    """The date written after 'dt=' in an object key."""
    return F.try_to_date(F.regexp_extract(key, r"dt=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1), "yyyy-MM-dd")


def object_manifest(drops: DataFrame) -> DataFrame:
    """One row per dropped object: feed, drop date, line counts, size in bytes and header.

    ``lines`` counts the object's rows, ``data_lines`` those after the header, and
    ``bytes`` the UTF-8 length of every line plus its newline. Counts are a hash
    aggregate over all lines; the header text is taken from the line-1 rows alone (one
    per object, copies aside), so no string aggregate runs over every line.
    """
    key = F.col("object_key")
    counts = drops.groupBy("object_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line_number") > 1).alias("data_lines"),
        F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
    )
    headers = (
        drops.where(F.col("line_number") == 1)
        .select("object_key", F.col("line").alias("header"))
        .dropDuplicates(["object_key"])
    )
    return counts.join(headers, "object_key", "left").select(
        "object_key",
        feed_of(key).alias("feed"),
        drop_date_of(key).alias("drop_date"),
        "lines",
        "data_lines",
        "bytes",
        "header",
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_raw`` (the line's comma-separated fields, one trailing CR dropped) and
    ``_text`` (the same fields with wrapping double quotes removed).

    Both arrays are computed once per line in their own projection, so the per-field
    checks that follow reference them instead of repeating the split.
    """
    raw = F.split(F.regexp_replace(F.col("line"), r"\r\z", ""), ",", -1)
    return lines.withColumn("_raw", raw).withColumn("_text", F.transform("_raw", _unquote))


def _unquote(raw: Column) -> Column:
    inner = F.substring(raw, F.lit(2), F.length(raw) - 2)
    return F.when(raw.rlike(_QUOTED), F.regexp_replace(inner, '""', '"')).otherwise(raw)


def _field(name: str, i: int) -> Column:
    return F.try_element_at(F.col(name), F.lit(i + 1))


def _typed(i: int, kind: str) -> tuple[Column, Column]:
    """(value, valid) of field ``i`` for a column kind."""
    text = _field("_text", i)
    if kind in ("bigint", "int"):
        value = F.when(text.rlike(_INTEGER_TEXT), F.trim(text).try_cast(kind))
        return value, value.isNotNull()
    date_value = F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))
    if kind == "date":
        return date_value, date_value.isNotNull()
    # nullable_date: an unquoted empty field is null; a quoted empty field is not valid.
    empty = _field("_raw", i) == F.lit("")
    return F.when(~empty, date_value), empty | date_value.isNotNull()


def _feed_rule(feed: str) -> tuple[list[tuple[Column, Column]], Column]:
    """Typed (value, valid) pairs of a feed's fields and whether the whole line conforms."""
    types = FEED_TYPES[feed]
    typed = [_typed(i, kind) for i, kind in enumerate(types.values())]
    accepted = F.size("_raw") == F.lit(len(types))
    for _, valid in typed:
        accepted = accepted & F.coalesce(valid, F.lit(False))
    return typed, accepted


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """Typed columns of one feed plus ``_accepted`` for every line of that feed's objects."""
    typed, accepted = _feed_rule(feed)
    return with_fields(lines).select(
        "object_key",
        "line_number",
        *[value.alias(name) for (value, _), name in zip(typed, FEED_TYPES[feed])],
        accepted.alias("_accepted"),
    )


def _data_lines(drops: DataFrame) -> DataFrame:
    # Copies of a line are identical whole rows, so a whole-row distinct removes them
    # with a hash aggregate (keeping "the first" line text would need a sort-based one).
    return (
        drops.where(F.col("line_number") > 1)
        .select("object_key", "line_number", "line")
        .distinct()
        .withColumn("feed", feed_of(F.col("object_key")))
    )


def load_feed(drops: DataFrame, feed: str) -> DataFrame:
    """Accepted data lines of one feed as typed rows, with their object key and line number."""
    lines = _data_lines(drops).where(F.col("feed") == feed)
    return parse_feed(lines, feed).where("_accepted").drop("_accepted")


def load_orders(drops: DataFrame) -> DataFrame:
    """Conforming lines of the orders feed as typed order rows."""
    return load_feed(drops, "orders")


def load_reviews(drops: DataFrame) -> DataFrame:
    """Conforming lines of the reviews feed as typed review rows."""
    return load_feed(drops, "reviews")


def load_shipments(drops: DataFrame) -> DataFrame:
    """Conforming lines of the shipments feed as typed shipment rows."""
    return load_feed(drops, "shipment_deliveries")


def line_fate(drops: DataFrame) -> DataFrame:
    """Every data line with its feed and whether its feed's load accepts it.

    One pass for all feeds: the acceptance rule of the line's own feed is chosen per row;
    lines of objects with no known feed are never accepted.
    """
    accepted = F.lit(False)
    for feed in FEED_TYPES:
        _, ok = _feed_rule(feed)
        accepted = F.when(F.col("feed") == feed, ok).otherwise(accepted)
    return with_fields(_data_lines(drops)).select(
        "object_key", "line_number", "feed", "line", F.coalesce(accepted, F.lit(False)).alias("accepted")
    )


def typed_name(feed: str, column: str) -> str:
    return f"{feed}__{column}"


def classify_lines(drops: DataFrame) -> DataFrame:
    """Every data line once, with its feed, whether it is accepted and the typed values of
    its feed's columns (named ``<feed>__<column>``, null for other feeds).

    Landing a whole drop parses each line only here; staging and quarantine are then
    projections of this one table.
    """
    accepted = F.lit(False)
    values = []
    for feed, types in FEED_TYPES.items():
        typed, ok = _feed_rule(feed)
        is_feed = F.col("feed") == feed
        accepted = F.when(is_feed, ok).otherwise(accepted)
        values += [F.when(is_feed, value).alias(typed_name(feed, name)) for (value, _), name in zip(typed, types)]
    return with_fields(_data_lines(drops)).select(
        "object_key",
        "line_number",
        "feed",
        "line",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        *values,
    )


def accepted_rows(classified: DataFrame, feed: str) -> DataFrame:
    """The typed rows of one feed from ``classify_lines`` output."""
    return classified.where((F.col("feed") == feed) & F.col("accepted")).select(
        "object_key",
        "line_number",
        *[F.col(typed_name(feed, name)).alias(name) for name in FEED_TYPES[feed]],
    )


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The quarantined lines from ``classify_lines`` output."""
    return classified.where(~F.col("accepted")).select("object_key", "line_number", "feed", "line")


def feed_line_counts(classified: DataFrame) -> DataFrame:
    """Per feed: data lines, accepted lines and rejected lines, zeros included."""
    feeds = list(FEED_TYPES)
    sums = []
    for feed in feeds:
        mine = F.col("feed") == feed
        sums += [
            F.count_if(mine).alias(f"{feed}__source"),
            F.count_if(mine & F.col("accepted")).alias(f"{feed}__staged"),
            F.count_if(mine & ~F.col("accepted")).alias(f"{feed}__rejected"),
        ]
    stack = ", ".join(f"'{f}', `{f}__source`, `{f}__staged`, `{f}__rejected`" for f in feeds)
    return classified.agg(*sums).selectExpr(
        f"stack({len(feeds)}, {stack}) AS (feed, source_rows, staged_rows, rejected_rows)"
    )


def quarantine_malformed_lines(drops: DataFrame) -> DataFrame:
    """Every data line that no feed load accepts, kept unchanged for inspection."""
    return line_fate(drops).where(~F.col("accepted")).drop("accepted")
