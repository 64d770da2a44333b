"""Form answers with display labels into scoring requests.

Display labels become model codes through literal maps (an exact match, so
blanks, case and accents matter); bureau attributes are either the typed-in
values or, in automatic mode, seeded draws keyed by the answer id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credrisk.functions.columns import seeded_int, seeded_uniform, sorted_names
from credrisk.schema import BUREAU_FIELDS, FEATURES
from credrisk.sources.requests import computed_once

# Education display labels of the form and their model codes.
EDUCATION_CODES = {
    "Среднее": "SCH",
    "Бакалавр": "UGR",
    "Магистр": "GRD",
    "Аспирантура": "PGR",
    "Академическое": "ACD",
}

# Yes / no display labels of the form and their model codes.
YES_NO_CODES = {"Да": "Y", "Нет": "N"}

# Form field -> (request field, code map).
FORM_CODE_FIELDS = [
    ("education", "education_cd", EDUCATION_CODES),
    ("car_own", "car_own_flg", YES_NO_CODES),
    ("car_type", "car_type_flg", YES_NO_CODES),
    ("good_work", "good_work_flg", YES_NO_CODES),
    ("air", "Air_flg", YES_NO_CODES),
]

# Region ratings the form offers.
REGION_RATINGS = [20, 30, 40, 50, 60, 70, 80]


def _literal_map(m: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in m.items() for x in kv])


def map_codes(answers: DataFrame, key: str = "answer_id") -> DataFrame:
    """key, the five coded fields, and ``unknown``: sorted form fields that are null or unmatched."""
    coded = [F.try_element_at(_literal_map(m), F.col(src)).alias(dst) for src, dst, m in FORM_CODE_FIELDS]
    out = answers.select(F.col(key), *coded, *[F.col(src).alias(f"_in_{src}") for src, _, _ in FORM_CODE_FIELDS])
    unknown = sorted_names({src: F.col(dst).isNull() for src, dst, _ in FORM_CODE_FIELDS})
    return out.select(key, *[dst for _, dst, _ in FORM_CODE_FIELDS], unknown.alias("unknown"))


def bureau_draws(key: Column | str, seed: int) -> list[Column]:
    """Eight bureau attributes drawn as the form's automatic mode draws them.

    Each value is a function of (seed, key) only, so the same key and seed
    give the same values under any partitioning or row order.
    ``appl_rej_cnt`` is uniform on 0..5; ``Score_bki`` uniform on [-3, -1]
    when that count is at most 1 and on [-1, 2] otherwise, rounded to 2
    places; the other six are uniform over the form's choices.
    """
    k = F.col(key) if isinstance(key, str) else key
    rej = seeded_int(seed, "appl_rej_cnt", 0, 5, k)
    u = seeded_uniform(seed, "Score_bki", k)
    score = F.round(F.when(rej <= 1, F.lit(-3.0) + F.lit(2.0) * u).otherwise(F.lit(-1.0) + F.lit(3.0) * u), 2)
    region = F.element_at(F.array(*[F.lit(r) for r in REGION_RATINGS]),
                          seeded_int(seed, "region_rating", 1, len(REGION_RATINGS), k))
    return [
        rej.alias("appl_rej_cnt"),
        score.cast("double").alias("Score_bki"),
        seeded_int(seed, "out_request_cnt", 0, 5, k).alias("out_request_cnt"),
        region.cast("int").alias("region_rating"),
        seeded_int(seed, "home_address_cd", 1, 2, k).alias("home_address_cd"),
        seeded_int(seed, "work_address_cd", 1, 3, k).alias("work_address_cd"),
        seeded_int(seed, "SNA", 1, 4, k).alias("SNA"),
        seeded_int(seed, "first_time_cd", 1, 5, k).alias("first_time_cd"),
    ]


def synthesize_bureau(keys: DataFrame, key: str, seed: int) -> DataFrame:
    """One row per distinct non-null key with the eight drawn bureau attributes."""
    ids = keys.where(F.col(key).isNotNull()).select(key).distinct()
    return ids.select(key, *bureau_draws(key, seed))


def answers_to_requests(answers: DataFrame, seed: int, key: str = "answer_id") -> DataFrame:
    """Scoring requests built from form answers.

    Codes are mapped exactly; age and income are copied.  ``mode = 'auto'``
    draws the bureau values (``generated`` true); otherwise they come from the
    ``bureau`` struct, a null struct giving nulls.  ``ok`` is true when all 15
    fields are set.  Values are not range-checked.
    """
    auto = F.coalesce(F.col("mode") == F.lit("auto"), F.lit(False))
    draws = bureau_draws(key, seed)
    names = [n for n, _ in BUREAU_FIELDS]
    coded = [F.try_element_at(_literal_map(m), F.col(src)).alias(dst) for src, dst, m in FORM_CODE_FIELDS]
    base = answers.select(F.col(key), auto.alias("generated"), F.col("age"), F.col("income"), *coded,
                          *[F.col(f"bureau.{n}").alias(f"_typed_{n}") for n in names],
                          *[d.alias(f"_drawn_{n}") for d, n in zip(draws, names)])
    bureau = [F.when(F.col("generated"), F.col(f"_drawn_{n}")).otherwise(F.col(f"_typed_{n}")).cast(t).alias(n)
              for n, t in BUREAU_FIELDS]
    out = base.select(key, "generated", "education_cd", F.col("age").cast("int").alias("age"), "car_own_flg",
                      "car_type_flg", "good_work_flg", F.col("income").cast("long").alias("income"), "Air_flg", *bureau)
    ok = F.lit(True)
    for c in FEATURES:
        ok = ok & F.col(c).isNotNull()
    return computed_once(out, [key, "generated"], [ok.alias("ok"), *[F.col(c) for c in FEATURES]])
