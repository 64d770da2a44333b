"""Uploaded files: decisions and counts per file, and the table that grows by each application once."""

import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from credrisk.plans import intake, scoring, training, uploads
from credrisk.schema import APPLICATION_COLUMNS, APPLICATION_LINES_SCHEMA, APPLICATION_SCHEMA
from credrisk.streaming.uploads import load_uploaded_applications, new_applications

COLUMNS = [name for name, _ in APPLICATION_COLUMNS]


def test_files_are_scored_and_accounted_for(spark, sf0001, tmp_path):
    out = str(tmp_path / "scored")
    got = {r["file_name"]: r for r in uploads.score_application_uploads(spark, sf0001, out_dir=out).collect()}
    rows = intake.read_application_csv(spark, sf0001, reject_dir=str(tmp_path / "rejects"))
    want = scoring.decide(training.served_model(spark, sf0001), rows).select("file_name", "line_no", "id", "probability", "approved").toPandas()
    rejects = spark.read.parquet(str(tmp_path / "rejects")).toPandas()
    assert set(got) == set(pd.read_parquet(f"{sf0001}/application_lines.parquet")["file_name"])
    for name, r in got.items():
        own = want[want["file_name"] == name]
        assert (r["n_accepted"], r["n_approved"]) == (len(own), own["approved"].sum())
        assert r["n_rejected"] == (rejects["file_name"] == name).sum()
        assert r["approval_rate"] == pytest.approx(own["approved"].mean())
    written = spark.read.parquet(out)
    decisions = written.where("kind = 'decision'").select(*want.columns).toPandas()
    pd.testing.assert_frame_equal(*[d.sort_values(["file_name", "line_no"], ignore_index=True) for d in (decisions, want)])
    assert written.where("kind = 'reject' AND reason IS NOT NULL AND id IS NULL").count() == len(rejects) > 0


def test_a_file_of_rejects_or_of_nothing_has_no_rate(spark):
    scored = spark.createDataFrame([("a", True, "decision"), ("a", False, "decision"), ("b", None, "reject"), (None, None, "reject")],
                                   "file_name string, approved boolean, kind string")
    lines = spark.createDataFrame([("a",), ("b",), ("header only",), (None,)], "file_name string")
    got = {r[0]: tuple(r)[1:] for r in uploads.file_summary(scored, lines).collect()}
    assert got == {"a": (2, 0, 1, 0.5), "b": (0, 1, 0, None), "header only": (0, 0, 0, None), None: (0, 1, 0, None)}


def _as_set(df):
    """Rows as plain tuples, with NaN as null."""
    return [tuple(None if v != v else v for v in r) for r in df.select(*COLUMNS).collect()]


def test_applications_are_added_once_across_files_and_restarts(spark, sf0001, tmp_path):
    base, out = tmp_path / "in", str(tmp_path / "out")
    (base / "application_lines.parquet").mkdir(parents=True)
    accepted = intake.read_application_csv(spark, sf0001)
    # Half of the applications are in the table already.
    held = accepted.where(F.pmod("id", F.lit(2)) == 0).select(*COLUMNS)
    held.write.parquet(str(base / "application_info.parquet"))
    want = set(_as_set(accepted)) - set(_as_set(held))
    source = pd.read_parquet(f"{sf0001}/application_lines.parquet")

    def send(name, lines):
        spark.createDataFrame(lines, APPLICATION_LINES_SCHEMA).coalesce(1).write.parquet(str(tmp_path / name))
        for k, part in enumerate(sorted((tmp_path / name).glob("part-*"))):
            shutil.copy(part, base / "application_lines.parquet" / f"{name}-{k}.parquet")

    send("first", source)
    send("second", source.assign(file_name="again/" + source["file_name"]))
    got = _as_set(load_uploaded_applications(spark, str(base), out, max_files=1))
    assert len(got) == len(set(got)) and set(got) == want and want
    # The same lines under a third name add nothing; one corrected income adds one application.
    line = next(x for x in source["line"] if x.startswith(f"{next(iter(want))[0]},")).strip().split(",")
    line[COLUMNS.index("income")] = "123456789"
    correction = pd.DataFrame({"file_name": "fix.csv", "line_no": [1, 2], "line": [",".join(COLUMNS), ",".join(line)]})
    send("third", pd.concat([source.assign(file_name="third"), correction]))
    later = _as_set(load_uploaded_applications(spark, str(base), out, max_files=1))
    assert len(later) == len(want) + 1 and set(later) > want
    assert spark.read.parquet(f"{out}/rejects").where("reason IS NULL").count() == 0


def test_equal_applications_may_hold_nulls_and_nan(spark):
    def rows(*items):
        values = [dict.fromkeys(COLUMNS) | item for item in items]
        return spark.createDataFrame([tuple(v[c] for c in COLUMNS) for v in values], APPLICATION_SCHEMA)

    nan = float("nan")
    arrived = rows({"id": 1}, {"id": 1, "Score_bki": nan}, {"id": 2, "education_cd": "SCH"}, {"id": 3, "Score_bki": 0.0}, {})
    table = rows({"id": 2, "education_cd": "sch"}, {"id": 3, "Score_bki": -0.0}, {"Score_bki": nan})
    assert sorted(r["id"] for r in new_applications(arrived, table).collect()) == [1, 2]
