"""Input-form domain checks: flag values outside the form's bounds and choice lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credrisk.functions.columns import sorted_names

# Allowed values of the application form: choice lists and inclusive ranges.
FORM_CHOICES = {
    "education_cd": ["SCH", "UGR", "GRD", "PGR", "ACD"],
    "car_own_flg": ["Y", "N"],
    "car_type_flg": ["Y", "N"],
    "good_work_flg": ["Y", "N"],
    "Air_flg": ["Y", "N"],
    "region_rating": [20, 30, 40, 50, 60, 70, 80],
}
FORM_RANGES = {
    "age": (18, 90),
    "appl_rej_cnt": (0, 5),
    "Score_bki": (-3.0, 3.0),
    "out_request_cnt": (0, 5),
    "home_address_cd": (1, 2),
    "work_address_cd": (1, 3),
    "income": (0, 10_000_000),
    "SNA": (1, 4),
    "first_time_cd": (1, 5),
}


def violation_flags() -> dict[str, Column]:
    """Per column, true when a non-null value breaks its domain (NaN breaks a range)."""
    flags = {}
    for c, choices in FORM_CHOICES.items():
        flags[c] = F.col(c).isNotNull() & ~F.col(c).isin(*choices)
    for c, (lo, hi) in FORM_RANGES.items():
        x = F.col(c)
        bad = ~x.between(lo, hi)
        if c == "Score_bki":
            bad = bad | F.isnan(x)
        flags[c] = x.isNotNull() & bad
    return flags


def domain_violations(df: DataFrame, key: str = "id") -> DataFrame:
    """key and the sorted names of violated columns, for rows with at least one violation."""
    v = sorted_names(violation_flags())
    return df.select(F.col(key), v.alias("violations")).where(F.size("violations") > 0)
