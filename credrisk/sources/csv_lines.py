"""Uploaded application CSV text, one row per line, into the typed application table.

The text arrives as a table of (file_name, line_no, line) rows, so parsing is a
projection over lines: every line is handled on its own and in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credrisk.schema import APPLICATION_COLUMNS
from credrisk.sources.requests import computed_once

# Cell texts read as missing values.
NA_TOKENS = ["NA", "N/A", "NaN", "nan", "null", ""]

EXPECTED_HEADER = ",".join(n for n, _ in APPLICATION_COLUMNS)

# Integral numbers such as 30, -2 or 30.0; a fraction other than zeros fails.
INT_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DOTTED_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"


def clean_line() -> Column:
    """The line without one trailing carriage return, and without a byte-order mark on line 1."""
    no_cr = F.regexp_replace(F.col("line"), "\r$", "")
    return F.when(F.col("line_no") == 1, F.regexp_replace(no_cr, "^﻿", "")).otherwise(no_cr)


def cell_text(raw: Column) -> Column:
    """Trim blanks, then one pair of surrounding double quotes; NA tokens become null."""
    trimmed = F.regexp_replace(raw, "^ +| +$", "")
    unquoted = F.regexp_replace(trimmed, '^"(.*)"$', "$1")
    return F.when(unquoted.isin(*NA_TOKENS), F.lit(None).cast("string")).otherwise(unquoted)


def typed_value(s: Column, dt: T.DataType) -> Column:
    """The cell parsed as ``dt``; null when the text does not fit the type."""
    if isinstance(dt, (T.IntegerType, T.LongType)):
        whole = F.regexp_extract(s, r"^([+-]?[0-9]+)", 1)
        return F.when(s.rlike(INT_TEXT), whole.try_cast("int" if isinstance(dt, T.IntegerType) else "bigint"))
    if isinstance(dt, T.DoubleType):
        return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))
    if isinstance(dt, T.DateType):
        return F.coalesce(F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd")),
                          F.when(s.rlike(DOTTED_DATE), F.try_to_date(s, "dd.MM.yyyy")))
    return s


def parse_application_lines(lines: DataFrame) -> DataFrame:
    """Typed application rows with ``reason`` (null for an accepted line).

    Header lines and blank lines yield nothing; every other line gives one
    row.  A line is rejected when it has other than 19 fields, or when a
    non-null cell fails its type; the reason names the failing columns.  The
    header plays no part in that, see :func:`header_report`.
    """
    df = lines.select("file_name", "line_no", clean_line().alias("_l"))
    body = df.where((F.col("line_no") != 1) & (F.regexp_replace(F.col("_l"), " ", "") != ""))
    body = body.select("file_name", "line_no", F.split(F.col("_l"), ",", -1).alias("_f"))
    texts = [cell_text(F.get(F.col("_f"), i)).alias(f"_s{i}") for i in range(len(APPLICATION_COLUMNS))]
    body = body.select("file_name", "line_no", F.size("_f").alias("_n"), *texts)
    values, bad = [], []
    for i, (name, dt) in enumerate(APPLICATION_COLUMNS):
        s = F.col(f"_s{i}")
        v = typed_value(s, dt)
        values.append(v.cast(dt).alias(name))
        bad.append(F.when(s.isNotNull() & v.isNull(), F.lit(name)))
    failed = F.concat_ws(",", *bad)
    reason = (F.when(F.col("_n") != len(APPLICATION_COLUMNS), F.concat(F.lit("field_count:"), F.col("_n").cast("string")))
              .when(failed != F.lit(""), F.concat(F.lit("bad_value:"), failed)))
    return computed_once(body, ["file_name", "line_no"], [*values, reason.alias("reason")])


def header_report(lines: DataFrame) -> DataFrame:
    """Per file: file_name, header, and as_expected, whether it names the 19 columns in order."""
    header = lines.where(F.col("line_no") == 1).select("file_name", clean_line().alias("header"))
    names = F.regexp_replace(F.regexp_replace(F.trim("header"), '"', ""), " *, *", ",")
    return header.withColumn("as_expected", names == F.lit(EXPECTED_HEADER))


def accepted_applications(parsed: DataFrame) -> DataFrame:
    """Lines that parsed: file_name, line_no and the 19 typed application columns."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines set aside: file_name, line_no, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def read_csv_files(spark, path: str) -> DataFrame:
    """Application CSV files read with Spark's CSV source, then typed by the same cell rules.

    Every field is read as text (header row, comma separated), so that the NA
    tokens, quotes and integral-number rules above apply exactly; a line with
    a wrong field count lands in ``_corrupt_record`` and is set aside.
    Returns file_name, the 19 typed columns and ``reason`` (null when accepted).
    """
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in APPLICATION_COLUMNS]
                               + [T.StructField("_corrupt_record", T.StringType(), True)])
    raw = (spark.read.schema(text_schema).option("header", True).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", "_corrupt_record").option("quote", "\u0000")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("encoding", "UTF-8").csv(path))
    raw = raw.select(F.col("_metadata.file_path").alias("file_name"), *[F.col(n) for n, _ in APPLICATION_COLUMNS],
                     "_corrupt_record")
    values, bad = [], []
    for name, dt in APPLICATION_COLUMNS:
        s = cell_text(F.regexp_replace(F.col(name), "\r$", ""))
        v = typed_value(s, dt)
        values.append(v.cast(dt).alias(name))
        bad.append(F.when(s.isNotNull() & v.isNull(), F.lit(name)))
    failed = F.concat_ws(",", *bad)
    reason = (F.when(F.col("_corrupt_record").isNotNull(), F.lit("field_count"))
              .when(failed != F.lit(""), F.concat(F.lit("bad_value:"), failed)))
    return computed_once(raw, ["file_name"], [*values, reason.alias("reason")])
