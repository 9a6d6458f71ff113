"""Parse and validate raw CSV drops held one physical line per row.

The drops table has ``file_name, line_no, source, line``; line 1 of every
file is its header. All parsing is built-in column and array expressions, so
it runs in the JVM over any number of files:

* a line is split into fields by a regular expression that honours double
  quotes (a quoted field may hold commas and doubled quotes);
* header names are trimmed and bind declared columns by name, in any order;
  undeclared columns are ignored;
* a field exactly equal to '', 'None', 'NULL' or 'null' is NULL, any other is
  trimmed of white space (Unicode included) at both ends;
* values are checked strictly: integers as integer literals in range,
  doubles as decimal numbers, dates as existing ISO ``yyyy-mm-dd`` days.

A file is accepted when none of its data lines is bad (wrong field count or
an unparsable value) and no declared column is missing from its header;
otherwise it is rejected whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitmart.functions.text import NULL_TOKENS, trim_ws
from profitmart.sources.schemas import SOURCE_COLUMNS

# One field after a comma: either a quoted field or anything up to the next comma.
# The quoted form never backtracks, so its length is no matter, and it must reach to the next comma.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*)'
QUOTED_PATTERN = r'^"(?:[^"]++|"")*+"$'

INTEGER_RANGES = {"tinyint", "int", "bigint"}
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_LITERAL = r"^[+-]?[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def split_fields(line: Column) -> Column:
    """The line's fields, still quoted as written."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(field.rlike(QUOTED_PATTERN), inner).otherwise(field)


def as_written(field: Column) -> Column:
    """The field as it stands in the line, but for surrounding quotes; doubled quotes inside stay doubled."""
    return F.when(field.rlike(QUOTED_PATTERN), F.substring(field, 2, F.length(field) - 2)).otherwise(field)


def clean_value(raw: Column) -> Column:
    """NULL for a missing-value token, else the value trimmed at both ends."""
    return F.when(raw.isin(list(NULL_TOKENS)), F.lit(None).cast("string")).otherwise(trim_ws(raw))


def parses_as(value: Column, sql_type: str) -> Column:
    """True when a cleaned non-NULL value is a valid ``sql_type`` value."""
    if sql_type in INTEGER_RANGES:
        return value.rlike(INTEGER_LITERAL) & value.try_cast(sql_type).isNotNull()
    if sql_type == "double":
        return value.rlike(DECIMAL_NUMBER) & value.try_cast("double").isNotNull()
    if sql_type == "date":
        return value.rlike(ISO_DATE) & value.try_cast("date").isNotNull()
    return F.lit(True)


def _type_check(value: Column, type_code: Column) -> Column:
    """Validity of ``value`` for a declared type held in a column (NULL = undeclared)."""
    check = F.lit(True)
    for sql_type in ("tinyint", "int", "bigint", "double", "date"):
        check = F.when(type_code == F.lit(sql_type), parses_as(value, sql_type)).otherwise(check)
    return check


def _declared_types(source: Column) -> Column:
    """Map of declared column name -> type for the row's source."""
    result = F.create_map().cast("map<string,string>")
    for name, columns in SOURCE_COLUMNS.items():
        pairs = []
        for col_name, sql_type in columns:
            pairs += [F.lit(col_name), F.lit(sql_type)]
        result = F.when(source == F.lit(name), F.create_map(*pairs)).otherwise(result)
    return result


def headers(drops: DataFrame) -> DataFrame:
    """One row per file: its source and trimmed header names."""
    names = F.transform(split_fields(F.col("line")), lambda f: trim_ws(unquote(f)))
    return drops.where(F.col("line_no") == 1).select("file_name", "source", names.alias("header"))


def file_columns(source: str) -> list[tuple[str, str]]:
    return list(SOURCE_COLUMNS[source])


def checked_lines(drops: DataFrame, headers: DataFrame) -> DataFrame:
    """Every data line with its header, fields and verdict.

    ``headers`` has one row per file. Columns: file_name, source, line_no, line,
    header, fields (unquoted, untrimmed), ragged, bad_column, bad_raw (as written), bad (true
    when ragged or a value fails).
    """
    data = drops.where(F.col("line_no") >= 2).select(
        "file_name", "source", "line_no", "line", F.transform(split_fields(F.col("line")), unquote).alias("fields")
    )
    lines = data.join(headers.select("file_name", "header"), "file_name", "left")
    types = _declared_types(F.col("source"))
    positions = F.sequence(F.lit(1), F.greatest(F.size("header"), F.lit(1)))
    checks = F.transform(
        positions,
        lambda i: F.struct(
            F.try_element_at(F.col("header"), i).alias("name"),
            F.try_element_at(F.col("fields"), i).alias("raw"),
            i.alias("at"),
        ),
    )
    failing = F.filter(
        checks,
        lambda c: F.coalesce(
            ~_type_check(clean_value(c["raw"]), F.element_at(types, c["name"]))
            & clean_value(c["raw"]).isNotNull(),
            F.lit(False),
        ),
    )
    ragged = F.coalesce(F.size("fields") != F.size("header"), F.lit(True))
    first_bad = F.try_element_at(failing, F.lit(1))
    return lines.select(
        "file_name",
        "source",
        "line_no",
        "line",
        "header",
        "fields",
        ragged.alias("ragged"),
        F.when(~ragged, first_bad["name"]).alias("bad_column"),
        F.when(~ragged, as_written(F.try_element_at(split_fields(F.col("line")), first_bad["at"]))).alias("bad_raw"),
        (ragged | first_bad.isNotNull()).alias("bad"),
    )


def file_report(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per file: data and bad line counts, missing and extra header
    columns, whether it is accepted, and the reason when it is not.

    Takes the checked lines and the headers; a file may have only one of them.
    """
    per_file = lines.groupBy("file_name").agg(
        F.first("source", ignorenulls=True).alias("_source"),
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if("bad").alias("bad_lines"),
    )
    declared = _declared_names(F.col("source"))
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    missing = F.size(F.array_except(declared, header))
    extra = F.size(F.filter(header, lambda h: ~F.array_contains(declared, h)))
    both = per_file.join(headers, "file_name", "full").withColumn("source", F.coalesce("source", "_source"))
    report = both.select(
        "file_name",
        "source",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
        missing.cast("int").alias("missing_columns"),
        extra.cast("int").alias("extra_columns"),
    )
    accepted = (F.col("bad_lines") == 0) & (F.col("missing_columns") == 0)
    reason = (
        F.when(F.col("missing_columns") > 0, F.lit("missing_columns"))
        .when(F.col("bad_lines") > 0, F.lit("bad_lines"))
    )
    return report.withColumn("accepted", accepted).withColumn("reason", reason)


def _declared_names(source: Column) -> Column:
    result = F.array().cast("array<string>")
    for name, columns in SOURCE_COLUMNS.items():
        result = F.when(source == F.lit(name), F.array(*[F.lit(c) for c, _ in columns])).otherwise(result)
    return result


def bad_lines(checked: DataFrame) -> DataFrame:
    """Each bad one of the checked lines with the reason and the first offending column."""
    lines = checked.where(F.col("bad"))
    reason = F.when(F.col("ragged"), F.lit("field_count")).otherwise(F.lit("bad_value"))
    return lines.select(
        "file_name",
        "line_no",
        "source",
        reason.alias("reason"),
        F.col("bad_column").alias("column"),
        F.col("bad_raw").alias("raw_value"),
    )


def typed_rows(lines: DataFrame, source: str) -> DataFrame:
    """Declared columns of the source, typed, from checked lines of accepted files."""
    cols = [F.col("file_name"), F.col("line_no")]
    for name, sql_type in file_columns(source):
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
        value = clean_value(raw)
        cols.append((value if sql_type == "string" else value.try_cast(sql_type)).alias(name))
    return lines.select(*cols)
