"""Intake jobs: uploaded CSV text, scoring-request bodies, form answers, domain checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credrisk.operators.domains import FORM_CHOICES, FORM_RANGES, domain_violations as flag_violations
from credrisk.operators.ordered import exact_quantiles
from credrisk.session import new_output_dir
from credrisk.plans.reference_sql import is_nan_sql
from credrisk.schema import APPLICATION_COLUMNS, FEATURE_COLUMNS, SCORE_REQUESTS_SCHEMA
from credrisk.sources import csv_lines, forms, requests
from credrisk.sources.tables import read_applications, read_table

DEFAULT_SEED = 42


def read_application_csv(spark: SparkSession, base_dir: str, reject_dir: str | None = None,
                         out_dir: str | None = None, header_dir: str | None = None) -> DataFrame:
    """Typed applications from uploaded CSV lines.

    Lines set aside are written with file_name, line_no and a reason to
    ``reject_dir``, and accepted rows to ``out_dir`` (defaults: new folders
    below ``rejects/application_lines`` and ``intake/application_lines`` in
    the shared folder); the accepted rows are returned from there.  Each file's
    header is compared with the expected column names, and the result is
    written to ``header_dir``.
    """
    lines = read_table(spark, base_dir, "application_lines")
    csv_lines.header_report(lines).write.parquet(header_dir or new_output_dir(spark, "intake", "application_headers"))
    parsed = csv_lines.parse_application_lines(lines).persist()
    csv_lines.rejected_lines(parsed).write.parquet(reject_dir or new_output_dir(spark, "rejects", "application_lines"))
    target = out_dir or new_output_dir(spark, "intake", "application_lines")
    csv_lines.accepted_applications(parsed).write.parquet(target)
    parsed.unpersist()
    return spark.read.parquet(target)


def parsed_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request row with its typed fields, ``caller`` and ``body`` kept, and ``errors``."""
    return requests.parse_request_bodies(read_table(spark, base_dir, "score_requests"), "body",
                                         keep=["request_id", "received_at", "caller", "sent_at", "body"])


def stored_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """:func:`parsed_requests` written to a new folder and read back, for jobs with several outputs.

    Bodies are parsed once, and each output then reads the rows in pieces of bounded size, however many requests
    an input file holds.  Only invalid requests keep their ``body``.
    """
    parsed = parsed_requests(spark, base_dir)
    path = new_output_dir(spark, "intake", "parsed_requests")
    parsed.withColumn("body", F.when(F.size("errors") > 0, F.col("body"))).write.parquet(path)
    return spark.read.schema(parsed.schema).parquet(path)


def parse_score_requests(spark: SparkSession, base_dir: str, reject_dir: str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """The 15 typed fields of every request and the names of fields that make it invalid.

    Bodies are parsed once: invalid requests are written with their errors to
    ``reject_dir`` and every parsed row to ``out_dir`` (defaults: new folders
    below ``rejects/score_requests`` and ``intake/score_requests`` in the
    shared folder); the parsed rows are returned from there.
    """
    parsed = stored_requests(spark, base_dir)
    (requests.invalid_requests(parsed).select("request_id", "received_at", "caller", "body", "errors")
     .write.parquet(reject_dir or new_output_dir(spark, "rejects", "score_requests")))
    target = out_dir or new_output_dir(spark, "intake", "score_requests")
    parsed.select("request_id", "received_at", *[n for n, _ in FEATURE_COLUMNS], "errors").write.parquet(target)
    return spark.read.parquet(target)


def request_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected requests per caller and failing field, with the share of the caller's requests."""
    parsed = parsed_requests(spark, base_dir)
    per_caller = read_table(spark, base_dir, "score_requests").groupBy("caller").agg(F.count(F.lit(1)).alias("_total"))
    errs = (parsed.select("caller", F.explode("errors").alias("error"))
            .groupBy("caller", "error").agg(F.count(F.lit(1)).alias("n_rows")))
    return (errs.join(per_caller, "caller")
            .select("caller", "error", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")))


def first_deliveries(reqs: DataFrame) -> DataFrame:
    """One row per request_id, the earliest received; a map-side combined ``min_by``.

    A request id that is redelivered many times is reduced inside each map
    task before the shuffle, so even a very hot id costs one row per task.
    """
    cols = [c for c in SCORE_REQUESTS_SCHEMA.fieldNames() if c != "request_id"]
    best = (reqs.where(F.col("request_id").isNotNull()).groupBy("request_id")
            .agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_r")))
    return best.select("request_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def first_delivery_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep one delivery per request id, the earliest received."""
    return first_deliveries(read_table(spark, base_dir, "score_requests"))


def approx_cardinality(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct request ids, callers and bodies, beside exact counts.

    The estimates come from one pass with fixed-size sketches; the exact
    counts from a stacked (column, value) distinct.  ``rsd`` is the relative
    standard deviation of the estimate.
    """
    df = read_table(spark, base_dir, "score_requests")
    cols = ["request_id", "caller", "body"]
    est = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(c) for c in cols])
    est = est.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("estimate")) for c in cols])))
    stacked = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("v"))
                                             for c in cols])).alias("kv")).select("kv.column", "kv.v")
    exact = stacked.where(F.col("v").isNotNull()).distinct().groupBy("column").agg(F.count(F.lit(1)).alias("exact"))
    return est.join(exact, "column", "left").select("column", F.col("estimate").cast("long"),
                                                    F.coalesce(F.col("exact"), F.lit(0)).cast("long").alias("exact"))


def request_latency_by_caller(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery delay per caller: how late requests arrive and how often the client clock runs ahead.

    The delay is received_at minus sent_at in seconds, over rows with a
    sent_at.  Per caller: n_requests (all rows), n_timed (rows with sent_at),
    n_ahead (sent_at after received_at: client clock ahead), n_late (more than
    one hour late), and the exact median and 95th percentile of the delay.
    """
    df = read_table(spark, base_dir, "score_requests")
    # Exact microsecond difference, then seconds.
    delay_us = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))
    delay = (delay_us / F.lit(1e6)).alias("delay")
    counts = df.groupBy("caller").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count("sent_at").alias("n_timed"),
        F.count_if(F.col("sent_at") > F.col("received_at")).alias("n_ahead"),
        F.count_if(delay_us > F.lit(3_600_000_000)).alias("n_late"))
    qs = exact_quantiles(df.select("caller", delay), "delay", [0.5, 0.95], ["caller"])
    wide = qs.groupBy("caller").agg(F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("p50_delay_s"),
                                    F.max(F.when(F.col("p") == 0.95, F.col("q"))).alias("p95_delay_s"))
    return counts.join(wide, "caller", "left").select("caller", "n_requests", "n_timed", "n_ahead", "n_late",
                                                      "p50_delay_s", "p95_delay_s")


def domain_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Applications with values outside the form's bounds and choice lists (no row removed)."""
    return flag_violations(read_applications(spark, base_dir))


def map_form_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Form display labels mapped to model codes, with unknown labels flagged."""
    return forms.map_codes(read_table(spark, base_dir, "form_answers"))


def synthesize_bureau_attributes(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stand-in bureau attributes per applicant id, repeatable for a seed."""
    return forms.synthesize_bureau(read_applications(spark, base_dir), "id", seed)


def form_answers_to_requests(spark: SparkSession, base_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Form answers turned into scoring requests, generated bureau values marked."""
    return forms.answers_to_requests(read_table(spark, base_dir, "form_answers"), seed)


# Reference SQL (DuckDB) stating what the jobs above return.

def _csv_typed(i: int, name: str, dt) -> tuple[str, str]:
    s = f"s[{i + 1}]"
    t = dt.simpleString()
    if t in ("int", "bigint"):
        target = "INTEGER" if t == "int" else "BIGINT"
        v = (f"CASE WHEN regexp_full_match({s}, '{csv_lines.INT_TEXT[1:-1]}') "
             f"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS {target}) END")
    elif t == "double":
        v = f"CASE WHEN regexp_full_match({s}, '{csv_lines.DECIMAL_TEXT[1:-1]}') THEN TRY_CAST({s} AS DOUBLE) END"
    elif t == "date":
        v = (f"coalesce(CASE WHEN regexp_full_match({s}, '{csv_lines.ISO_DATE[1:-1]}') "
             f"THEN CAST(TRY_STRPTIME({s}, '%Y-%m-%d') AS DATE) END, "
             f"CASE WHEN regexp_full_match({s}, '{csv_lines.DOTTED_DATE[1:-1]}') "
             f"THEN CAST(TRY_STRPTIME({s}, '%d.%m.%Y') AS DATE) END)")
    else:
        v = s
    return v, f"({s} IS NULL OR ({v}) IS NOT NULL)"


_CSV_VALUES = [_csv_typed(i, n, t) for i, (n, t) in enumerate(APPLICATION_COLUMNS)]

READ_APPLICATION_CSV_SQL = f"""
WITH l AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS l
  FROM application_lines),
h AS (SELECT file_name, regexp_replace(l, ' *, *', ',', 'g') = '{csv_lines.EXPECTED_HEADER}' AS ok FROM l WHERE line_no = 1),
b AS (SELECT l.file_name, l.line_no, h.ok, string_split(l.l, ',') AS f
      FROM l LEFT JOIN h USING (file_name) WHERE l.line_no <> 1 AND replace(l.l, ' ', '') <> ''),
c AS (SELECT file_name, line_no, ok, len(f) AS n,
             [CASE WHEN y IN ('NA', 'N/A', 'NaN', 'nan', 'null', '') THEN NULL ELSE y END
              FOR y IN [regexp_replace(regexp_replace(x, '^ +| +$', '', 'g'), '^"(.*)"$', '\\1') FOR x IN f]] AS s
      FROM b)
SELECT file_name, line_no, {", ".join(f"{v} AS {n}" for (v, _), (n, _) in zip(_CSV_VALUES, APPLICATION_COLUMNS))}
FROM c WHERE ok IS NOT FALSE AND n = 19 AND {" AND ".join(ok for _, ok in _CSV_VALUES)}"""


def _json_field(name: str, dt) -> str:
    t = dt.simpleString()
    k = f"json_type(body, '$.\"{name}\"')"
    raw = f"json_extract(body, '$.\"{name}\"')"
    text = f"json_extract_string(body, '$.\"{name}\"')"
    if t == "string":
        return f"CASE WHEN {k} = 'VARCHAR' THEN {text} END"
    if t in ("int", "bigint"):
        lo, hi = ("-2147483648", "2147483647") if t == "int" else ("-9223372036854775808", "9223372036854775807")
        target = "INTEGER" if t == "int" else "BIGINT"
        whole = (f"CASE WHEN {k} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST({text} AS HUGEINT) "
                 f"WHEN {k} = 'DOUBLE' AND TRY_CAST({text} AS DOUBLE) = floor(TRY_CAST({text} AS DOUBLE)) "
                 f"THEN TRY_CAST(TRY_CAST({text} AS DOUBLE) AS HUGEINT) "
                 f"WHEN {k} = 'VARCHAR' AND regexp_full_match({text}, '\\s*[+-]?[0-9]+\\s*') "
                 f"THEN TRY_CAST(trim({text}) AS HUGEINT) END")
        return f"CASE WHEN ({whole}) BETWEEN {lo} AND {hi} THEN CAST(({whole}) AS {target}) END"
    return (f"CASE WHEN {k} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST({text} AS DOUBLE) "
            f"WHEN {k} = 'VARCHAR' AND regexp_full_match({text}, "
            f"'\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') THEN TRY_CAST(trim({text}) AS DOUBLE) END")


# DuckDB's reader accepts a trailing comma, which strict JSON (and so the job) rejects.
_IS_OBJECT = "(json_valid(body) AND regexp_matches(body, '^\\s*\\{') AND NOT regexp_matches(body, ',\\s*\\}\\s*$'))"

PARSED_REQUESTS_SQL = f"""
SELECT request_id, received_at, caller, body,
       {", ".join(f"CASE WHEN {_IS_OBJECT} THEN {_json_field(n, t)} END AS {n}" for n, t in FEATURE_COLUMNS)},
       {_IS_OBJECT} AS is_object
FROM score_requests"""

PARSE_SCORE_REQUESTS_SQL = f"""
SELECT request_id, received_at, {", ".join(n for n, _ in FEATURE_COLUMNS)},
       CASE WHEN is_object THEN list_filter([{", ".join(f"CASE WHEN {n} IS NULL THEN '{n}' END" for n, _ in sorted(FEATURE_COLUMNS))}], lambda x: x IS NOT NULL)
            ELSE ['body'] END AS errors
FROM ({PARSED_REQUESTS_SQL})"""

REQUEST_REJECT_SUMMARY_SQL = f"""
WITH p AS (SELECT caller, errors FROM (
  SELECT caller, CASE WHEN is_object THEN list_filter([{", ".join(f"CASE WHEN {n} IS NULL THEN '{n}' END" for n, _ in sorted(FEATURE_COLUMNS))}], lambda x: x IS NOT NULL)
                      ELSE ['body'] END AS errors
  FROM ({PARSED_REQUESTS_SQL}))),
t AS (SELECT caller, count(*) AS total FROM p GROUP BY 1),
e AS (SELECT caller, unnest(errors) AS error FROM p)
SELECT e.caller, e.error, count(*) AS n_rows, count(*) / any_value(t.total) AS share
FROM e JOIN t USING (caller) GROUP BY 1, 2"""

FIRST_DELIVERY_REQUESTS_SQL = """
SELECT request_id, caller, sent_at, received_at, body FROM score_requests WHERE request_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY received_at) = 1"""

_VIOLATION_ITEMS = (
    [f"CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(x) for x in v)}) THEN '{c}' END"
     for c, v in FORM_CHOICES.items()]
    + [f"CASE WHEN {c} IS NOT NULL AND (NOT ({c} BETWEEN {lo} AND {hi}){' OR ' + is_nan_sql(c) if c == 'Score_bki' else ''}) "
       f"THEN '{c}' END" for c, (lo, hi) in FORM_RANGES.items()])

DOMAIN_VIOLATIONS_SQL = f"""
SELECT id, violations FROM (
  SELECT id, list_sort(list_filter([{", ".join(_VIOLATION_ITEMS)}], lambda x: x IS NOT NULL)) AS violations
  FROM application_info) WHERE len(violations) > 0"""

MAP_FORM_CODES_SQL = """
SELECT answer_id,
  CASE education WHEN 'Среднее' THEN 'SCH' WHEN 'Бакалавр' THEN 'UGR' WHEN 'Магистр' THEN 'GRD'
                 WHEN 'Аспирантура' THEN 'PGR' WHEN 'Академическое' THEN 'ACD' END AS education_cd,
  CASE car_own WHEN 'Да' THEN 'Y' WHEN 'Нет' THEN 'N' END AS car_own_flg,
  CASE car_type WHEN 'Да' THEN 'Y' WHEN 'Нет' THEN 'N' END AS car_type_flg,
  CASE good_work WHEN 'Да' THEN 'Y' WHEN 'Нет' THEN 'N' END AS good_work_flg,
  CASE air WHEN 'Да' THEN 'Y' WHEN 'Нет' THEN 'N' END AS Air_flg,
  list_filter([CASE WHEN air IS NULL OR air NOT IN ('Да', 'Нет') THEN 'air' END,
               CASE WHEN car_own IS NULL OR car_own NOT IN ('Да', 'Нет') THEN 'car_own' END,
               CASE WHEN car_type IS NULL OR car_type NOT IN ('Да', 'Нет') THEN 'car_type' END,
               CASE WHEN education IS NULL OR education NOT IN ('Среднее', 'Бакалавр', 'Магистр', 'Аспирантура', 'Академическое')
                    THEN 'education' END,
               CASE WHEN good_work IS NULL OR good_work NOT IN ('Да', 'Нет') THEN 'good_work' END], lambda x: x IS NOT NULL) AS unknown
FROM form_answers"""

REQUEST_LATENCY_BY_CALLER_SQL = """
WITH d AS (SELECT caller, sent_at, received_at, (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS delay
           FROM score_requests)
SELECT caller, count(*) AS n_requests, count(sent_at) AS n_timed,
       count(*) FILTER (WHERE sent_at > received_at) AS n_ahead, count(*) FILTER (WHERE delay > 3600) AS n_late,
       quantile_cont(delay, 0.5) AS p50_delay_s, quantile_cont(delay, 0.95) AS p95_delay_s
FROM d GROUP BY caller"""
