"""Read JSON feed files (one record per line) with the fixed feed schemas.

Feed keys are matched ignoring case and underscores, so ``placeId``,
``placeID``, ``placeid`` and ``place_id`` are one field, at every nesting
level. Each line is parsed once into a map of keys to variant values; keys
are normalised, and each field's JSON type is checked against the fixed
schema before it is read. A line that is not a JSON object, a value of another
type (a number where text belongs, text where a list belongs), or two keys
that normalise alike fail the read, so no load ever sees a partial file.

Line numbers come from the file itself: every Spark split knows its byte
offset in the file, splits are read in order, and the per-split line counts
(one tiny row per split) give each split's first line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visit_analytics.schema import PROFILE_ATTRIBUTES

STRICT = {"mode": "FAILFAST"}

# Feed field names (normalised: lower case, no underscores) for each column.
RESTAURANT_FIELDS = {
    "place_id": ["placeid"],
    "served_cuisines": ["servedcuisines"],
    "accepted_payments": ["acceptedpayments"],
    "open_hours": ["openhours"],
    "parking_types": ["parkingtype", "parkingtypes"],
}

DINER_FIELDS = {
    "user_id": ["userid"],
    **{name: [name.replace("_", "")] for name in PROFILE_ATTRIBUTES},
    "payment_methods": ["userpaymentmethods", "paymentmethods"],
    "fav_cuisines": ["favcuisine", "favcuisines"],
    "place_interactions": ["placeinteractiondetails", "placeinteractions"],
}

VISIT_FIELDS = {
    "place_id": ["placeid"],
    "rest_rating": ["restrating"],
    "food_rating": ["foodrating"],
    "service_rating": ["servicerating"],
    "sales_amount": ["salesamount"],
    "visit_date": ["visitdate"],
}


def with_split_positions(text_lines: DataFrame) -> DataFrame:
    """(value, file_path, block_start, row_id) for rows of a text-file scan."""
    return text_lines.select(
        "value",
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
    )


def numbered_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Non-blank lines of the text file(s) at ``path`` with feed_file and 1-based line_no."""
    return number_lines(with_split_positions(spark.read.text(path)))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` to (value, file_path, block_start, row_id) rows of a text scan.

    Within one split, rows come in file order with consecutive row ids. One
    row per split carries its first row id and line count; a running sum over
    the splits of a file gives the lines before each split.
    """
    splits = lines.groupBy("file_path", "block_start").agg(
        F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("split_lines")
    )
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    splits = splits.withColumn("lines_before", F.coalesce(F.sum("split_lines").over(before), F.lit(0)))
    # One row per input split: bounded by the file size over the split size.
    numbered = lines.join(F.broadcast(splits), ["file_path", "block_start"])
    line_no = F.col("lines_before") + F.col("row_id") - F.col("first_row_id") + 1
    feed_file = F.regexp_extract("file_path", r"[^/]*$", 0)
    # A byte-order mark may open the first line of a file written on some systems.
    value = F.regexp_replace("value", "^\ufeff", "")
    out = numbered.select(
        value.alias("value"), "file_path", feed_file.alias("feed_file"), line_no.alias("line_no")
    )
    return out.where(F.trim("value") != "")


def _normalised(raw_map: Column) -> Column:
    return F.transform_keys(raw_map, lambda k, v: F.lower(F.regexp_replace(k, "_", "")))


# JSON value kinds (as ``schema_of_variant`` names them) each field accepts; VOID is null.
TEXT_KIND = r"^(STRING|VOID)$"
NUMBER_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\([0-9]+,[0-9]+\)|VOID)$"
TEXT_LIST_KIND = r"^(ARRAY<(STRING|VOID)>|VOID)$"
OBJECT_LIST_KIND = r"^(ARRAY<(OBJECT<.*>|VOID)>|VOID)$"


def _checked(value: Column, kind_pattern: str, field: str) -> Column:
    """The value if its JSON kind fits the field; otherwise the read fails."""
    kind = F.schema_of_variant(value)
    message = F.concat(F.lit(f"feed field '{field}' holds a value of type "), kind)
    return F.when(value.isNull() | kind.rlike(kind_pattern), value).otherwise(F.raise_error(message))


def _field(m: Column, names: list[str]) -> Column:
    return F.coalesce(*[m[n] for n in names]) if len(names) > 1 else m[names[0]]


def _text(m: Column, names: list[str], field: str) -> Column:
    return F.variant_get(_checked(_field(m, names), TEXT_KIND, field), "$", "string")


def _number(m: Column, names: list[str], field: str) -> Column:
    return F.variant_get(_checked(_field(m, names), NUMBER_KIND, field), "$", "float")


def _text_list(m: Column, names: list[str], field: str) -> Column:
    return F.variant_get(_checked(_field(m, names), TEXT_LIST_KIND, field), "$", "array<string>")


def _object_list(m: Column, names: list[str], field: str, parts: dict) -> Column:
    """An array of objects whose keys may vary in case; NULL elements are kept."""
    checked = _checked(_field(m, names), OBJECT_LIST_KIND, field)
    items = F.variant_get(checked, "$", "array<map<string,variant>>")

    def element(x: Column) -> Column:
        xm = _normalised(x)
        return F.when(
            x.isNotNull(),
            F.struct(*[read(xm, keys, f"{field}.{col}").alias(col) for col, (keys, read) in parts.items()]),
        )

    return F.transform(items, element)


# Follows each line's record in an array: if it is not the second element, the line
# holds something besides one record.
LINE_END = "end of line"


def _records(lines: DataFrame) -> Column:
    """Each line's single record as a map; anything before or after it fails the read."""
    framed = F.concat(F.lit("["), F.col("value"), F.lit(f',{{"{LINE_END}":null}}]'))
    found = F.from_json(framed, "array<map<string,variant>>", STRICT)
    alone = (F.size(found) == 2) & found[0].isNotNull() & F.map_contains_key(found[1], LINE_END)
    return _normalised(
        F.when(alone, found[0]).otherwise(F.raise_error(F.lit("a feed line must hold exactly one record")))
    )


def _typed(lines: DataFrame, cols: list[Column], keep: tuple[str, ...]) -> DataFrame:
    """One row per line with ``cols`` read from its record ``m``.

    A generator makes the rows, so every field is read and checked even when a
    query needs only some of the columns, or just their number.
    """
    records = lines.select(_records(lines).alias("m"), *keep)
    return records.select(F.inline(F.array(F.struct(*cols))), *keep)


HOURS_PARTS = {"hours": (["hours"], _text), "days": (["days"], _text)}
VISIT_PARTS = {
    col: (keys, _number if col == "sales_amount" else _text) for col, keys in VISIT_FIELDS.items()
}


def parse_restaurant_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Restaurant feed columns from JSON lines, plus the ``keep`` columns (line_no)."""
    m = F.col("m")
    cols = []
    for col, keys in RESTAURANT_FIELDS.items():
        if col == "open_hours":
            cols.append(_object_list(m, keys, col, HOURS_PARTS).alias(col))
        elif col == "place_id":
            cols.append(_text(m, keys, col).alias(col))
        else:
            cols.append(_text_list(m, keys, col).alias(col))
    return _typed(lines, cols, keep)


def parse_diner_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """Diner feed columns (visits nested, ratings as text) plus the ``keep`` columns."""
    m = F.col("m")
    cols = []
    for col, keys in DINER_FIELDS.items():
        if col == "place_interactions":
            cols.append(_object_list(m, keys, col, VISIT_PARTS).alias(col))
        elif col in ("payment_methods", "fav_cuisines"):
            cols.append(_text_list(m, keys, col).alias(col))
        else:
            cols.append(_text(m, keys, col).alias(col))
    return _typed(lines, cols, keep)


def read_restaurant_feed(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a restaurant feed file, values exactly as written."""
    return parse_restaurant_lines(numbered_lines(spark, path))


def read_diner_feed(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a diner feed file, nested visits kept as text."""
    return parse_diner_lines(numbered_lines(spark, path))
