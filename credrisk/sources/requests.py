"""Scoring-request bodies (JSON text) into the 15 typed feature fields.

Each body is parsed once into a VARIANT with ``try_parse_json``; every field
is then checked against its JSON type with ``schema_of_variant`` and read
with ``try_variant_get``.  All of it runs inside the JVM, row by row, with
no Python in the path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from credrisk.functions.columns import sorted_names
from credrisk.schema import FEATURE_COLUMNS

_INT_STRING = r"^\s*[+-]?[0-9]+\s*$"
_WHOLE_DECIMAL = r"^-?[0-9]+(\.0*)?$"
_NUMBER_STRING = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def typed_field(sub: Column, kind: Column, dt: T.DataType) -> Column:
    """A field's VARIANT value ``sub`` of JSON type ``kind`` read as ``dt``; null when it fails.

    Text fields must be JSON strings, kept exactly.  Integer fields take JSON
    integers, integral decimals (30.0) and strings holding an integer ("30").
    Score_bki takes a JSON number or a numeric string.  Every getter is
    guarded by the field's JSON type, so a row pays only for the getter its
    value needs.
    """
    is_int = kind.isin(*_INTEGER_TYPES)
    is_dec = kind.startswith("DECIMAL")
    is_float = kind.isin("DOUBLE", "FLOAT")
    is_text = kind == "STRING"
    if isinstance(dt, T.StringType):
        return F.when(is_text, F.try_variant_get(sub, "$", "string"))
    if isinstance(dt, (T.IntegerType, T.LongType)):
        dec = F.when(is_dec, F.try_variant_get(sub, "$", "string"))
        flt = F.when(is_float, F.try_variant_get(sub, "$", "double"))
        txt = F.when(is_text, F.try_variant_get(sub, "$", "string"))
        whole = F.coalesce(
            F.when(is_int, F.try_variant_get(sub, "$", "bigint")),
            F.when(dec.rlike(_WHOLE_DECIMAL), F.substring_index(dec, ".", 1).try_cast("bigint")),
            F.when(flt == F.floor(flt), flt.try_cast("bigint")),
            F.when(txt.rlike(_INT_STRING), F.trim(txt).try_cast("bigint")))
        if isinstance(dt, T.IntegerType):
            return F.when(whole.between(INT_MIN, INT_MAX), whole.cast("int"))
        return whole
    if isinstance(dt, T.DoubleType):
        txt = F.when(is_text, F.try_variant_get(sub, "$", "string"))
        return F.coalesce(F.when(is_int | is_dec | is_float, F.try_variant_get(sub, "$", "double")),
                          F.when(txt.rlike(_NUMBER_STRING), F.trim(txt).try_cast("double")))
    raise TypeError(f"unsupported field type {dt}")


def parse_request_bodies(requests: DataFrame, body_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """One row per request: ``keep`` columns, the 15 typed features and ``errors``.

    ``errors`` holds the sorted names of the failed fields, or ['body'] when
    the body is not a JSON object; it is empty for a valid request.
    """
    keep = keep if keep is not None else [c for c in requests.columns if c != body_col]
    names = [n for n, _ in FEATURE_COLUMNS]
    # The parser ignores text after a complete value.  So the body is parsed as the first of two array
    # elements: only when it is one whole value does the mark come second, and nothing third.  The mark is the
    # body's own digest, which no body can hold.
    mark = F.md5(F.col(body_col))
    v = F.try_parse_json(F.concat(F.lit("["), F.col(body_col), F.lit(',"'), mark, F.lit('"]')))
    parsed = requests.select(*keep, F.col(body_col), v.alias("_v"))
    is_object = (F.col(body_col).rlike(r"^\s*\{") & (F.try_variant_get(F.col("_v"), "$[1]", "string") == mark)
                 & F.try_variant_get(F.col("_v"), "$[2]", "variant").isNull())
    is_object = F.coalesce(is_object, F.lit(False))
    # One cast pulls the 15 fields out of the object; unknown fields are ignored.
    fields = "struct<" + ",".join(f"`{n}`:variant" for n in names) + ">"
    parsed = parsed.select(*keep, is_object.alias("_obj"),
                           F.when(is_object, F.try_variant_get(F.col("_v"), "$[0]", fields)).alias("_s"))
    parsed = parsed.select(*keep, "_obj", *[F.col("_s")[n].alias(f"_x{i}") for i, n in enumerate(names)])
    parsed = parsed.select(*keep, "_obj", *[F.col(f"_x{i}") for i in range(len(names))],
                           *[F.schema_of_variant(F.col(f"_x{i}")).alias(f"_k{i}") for i in range(len(names))])
    values = [typed_field(F.col(f"_x{i}"), F.col(f"_k{i}"), t).cast(t).alias(n)
              for i, (n, t) in enumerate(FEATURE_COLUMNS)]
    parsed = parsed.select(*keep, "_obj", *values)
    field_errors = sorted_names({n: F.col(n).isNull() for n in names})
    errors = F.when(F.col("_obj"), field_errors).otherwise(F.array(F.lit("body")))
    return computed_once(parsed, keep, [*[F.col(n) for n in names], errors.alias("errors")])


def computed_once(df: DataFrame, keep: list[str], outputs: list[Column]) -> DataFrame:
    """Project ``outputs`` through a one-row ``inline`` so they are computed once per row.

    A later filter on an output (``size(errors) > 0``, say) is otherwise
    pushed below the projection with the whole parsing expression substituted
    in, and the body is parsed again for every reference.  Catalyst does not
    push a predicate on generated columns below the Generate node.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*outputs))))


def valid_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("errors") == 0)


def invalid_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.size("errors") > 0)
