"""Column names, declared schemas and presets of the loan data model."""

from __future__ import annotations

from pyspark.sql import types as T

APPLICATION_COLUMNS = [
    ("id", T.LongType()),
    ("application_dt", T.DateType()),
    ("sample_cd", T.StringType()),
    ("education_cd", T.StringType()),
    ("gender_cd", T.StringType()),
    ("age", T.IntegerType()),
    ("car_own_flg", T.StringType()),
    ("car_type_flg", T.StringType()),
    ("appl_rej_cnt", T.IntegerType()),
    ("good_work_flg", T.StringType()),
    ("Score_bki", T.DoubleType()),
    ("out_request_cnt", T.IntegerType()),
    ("region_rating", T.IntegerType()),
    ("home_address_cd", T.IntegerType()),
    ("work_address_cd", T.IntegerType()),
    ("income", T.LongType()),
    ("SNA", T.IntegerType()),
    ("first_time_cd", T.IntegerType()),
    ("Air_flg", T.StringType()),
]

LABEL = "default_flg"
KEY = "id"

APPLICATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in APPLICATION_COLUMNS])
LABEL_SCHEMA = T.StructType([T.StructField("id", T.LongType(), True), T.StructField(LABEL, T.IntegerType(), True)])

APPLICATION_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

SCORE_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("caller", T.StringType(), True),
    T.StructField("sent_at", T.TimestampType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

BUREAU_FIELDS = [
    ("appl_rej_cnt", T.IntegerType()),
    ("Score_bki", T.DoubleType()),
    ("out_request_cnt", T.IntegerType()),
    ("region_rating", T.IntegerType()),
    ("home_address_cd", T.IntegerType()),
    ("work_address_cd", T.IntegerType()),
    ("SNA", T.IntegerType()),
    ("first_time_cd", T.IntegerType()),
]
BUREAU_STRUCT = T.StructType([T.StructField(n, t, True) for n, t in BUREAU_FIELDS])

FORM_ANSWERS_SCHEMA = T.StructType([
    T.StructField("answer_id", T.LongType(), True),
    T.StructField("submitted_at", T.TimestampType(), True),
    T.StructField("mode", T.StringType(), True),
    T.StructField("education", T.StringType(), True),
    T.StructField("age", T.IntegerType(), True),
    T.StructField("car_own", T.StringType(), True),
    T.StructField("car_type", T.StringType(), True),
    T.StructField("good_work", T.StringType(), True),
    T.StructField("income", T.LongType(), True),
    T.StructField("air", T.StringType(), True),
    T.StructField("bureau", BUREAU_STRUCT, True),
])

REQUEST_OUTCOMES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("reported_at", T.TimestampType(), True),
    T.StructField(LABEL, T.IntegerType(), True),
])

TABLE_SCHEMAS = {
    "application_info": APPLICATION_SCHEMA,
    "default_flg": LABEL_SCHEMA,
    "application_lines": APPLICATION_LINES_SCHEMA,
    "score_requests": SCORE_REQUESTS_SCHEMA,
    "request_outcomes": REQUEST_OUTCOMES_SCHEMA,
    "form_answers": FORM_ANSWERS_SCHEMA,
}

# The 15 model features in request order, with their types.
FEATURE_COLUMNS = [
    ("education_cd", T.StringType()),
    ("age", T.IntegerType()),
    ("car_own_flg", T.StringType()),
    ("car_type_flg", T.StringType()),
    ("appl_rej_cnt", T.IntegerType()),
    ("good_work_flg", T.StringType()),
    ("Score_bki", T.DoubleType()),
    ("out_request_cnt", T.IntegerType()),
    ("region_rating", T.IntegerType()),
    ("home_address_cd", T.IntegerType()),
    ("work_address_cd", T.IntegerType()),
    ("income", T.LongType()),
    ("SNA", T.IntegerType()),
    ("first_time_cd", T.IntegerType()),
    ("Air_flg", T.StringType()),
]
FEATURES = [n for n, _ in FEATURE_COLUMNS]

# Columns the studies drop before modelling.
UNUSED_COLUMNS = ["id", "application_dt", "sample_cd", "gender_cd"]

# Fixed feature roles of the served model.
NUMERIC_FEATURES = ["age", "appl_rej_cnt", "Score_bki", "out_request_cnt", "region_rating", "income", "SNA", "first_time_cd"]
CATEGORICAL_FEATURES = ["education_cd", "car_own_flg", "car_type_flg", "good_work_flg", "home_address_cd", "work_address_cd", "Air_flg"]

STRING_FEATURES = ["education_cd", "car_own_flg", "car_type_flg", "good_work_flg", "Air_flg"]

# Numeric columns of the joined application and label table, in table order.
JOINED_NUMERIC = ["id", "age", "appl_rej_cnt", "Score_bki", "out_request_cnt", "region_rating", "home_address_cd",
                  "work_address_cd", "income", "SNA", "first_time_cd", LABEL]

# Numeric columns of the modelling table used for correlation (label included).
CORRELATION_COLUMNS = ["age", "appl_rej_cnt", "Score_bki", "out_request_cnt", "region_rating", "home_address_cd",
                       "work_address_cd", "income", "SNA", "first_time_cd", LABEL]

# Inverse regularisation strength of the served logistic model.
SERVED_C = 0.03359818286283781

# Approval rule thresholds: Score_bki at most -1.7, no past rejections,
# at most 3 bureau enquiries, region rating at least 50.
RULE_SCORE_MAX = -1.7
RULE_REJECTIONS = 0
RULE_ENQUIRIES_MAX = 3
RULE_REGION_MIN = 50


def spark_type_name(dt: T.DataType) -> str:
    """Lower-case Spark SQL type name, e.g. 'bigint', 'int', 'double'."""
    return dt.simpleString().lower()
