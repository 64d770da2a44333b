"""Shared SQL fragments for the DuckDB reference queries of the test suite.

The reference queries state what a job returns in plain SQL over views named
after the tables; the tests run them in DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations

from credrisk.schema import APPLICATION_COLUMNS, FEATURES, LABEL

_JOINED = [n for n, _ in APPLICATION_COLUMNS] + [LABEL]

JOINED_SQL = (
    "SELECT a.*, l.default_flg FROM application_info a JOIN default_flg l ON a.id = l.id"
)



def is_nan_sql(column: str) -> str:
    """A NaN test that DuckDB keeps under every plan (its isnan can be folded away from file statistics)."""
    return f"(lower(CAST({column} AS VARCHAR)) = 'nan')"


# Joined rows with NaN read as NULL.
JOINED_CLEAN_SQL = (
    f"SELECT * REPLACE (CASE WHEN {is_nan_sql('Score_bki')} THEN NULL ELSE Score_bki END AS Score_bki) "
    f"FROM ({JOINED_SQL})"
)

# Complete labelled rows: no null in any of the 20 joined columns.
ANALYSIS_ROWS_SQL = (
    f"SELECT * FROM ({JOINED_CLEAN_SQL}) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _JOINED)
)

# The training table: id, the 15 features and the label, complete rows only.
MODELLING_TABLE_SQL = (
    f"SELECT id, {', '.join(FEATURES)}, CAST(default_flg AS INTEGER) AS default_flg FROM ({JOINED_CLEAN_SQL}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in ["id", *FEATURES, LABEL])
)

RULE_SQL = "(Score_bki <= -1.7 AND appl_rej_cnt = 0 AND out_request_cnt <= 3 AND region_rating >= 50)"
