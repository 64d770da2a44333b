import pytest

from credrisk.plans import intake as i
from tests.oracle import assert_matches

CASES = [
    (i.read_application_csv, i.READ_APPLICATION_CSV_SQL),
    (i.parse_score_requests, i.PARSE_SCORE_REQUESTS_SQL),
    (i.request_reject_summary, i.REQUEST_REJECT_SUMMARY_SQL),
    (i.first_delivery_requests, i.FIRST_DELIVERY_REQUESTS_SQL),
    (i.domain_violations, i.DOMAIN_VIOLATIONS_SQL),
    (i.map_form_codes, i.MAP_FORM_CODES_SQL),
    (i.request_latency_by_caller, i.REQUEST_LATENCY_BY_CALLER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, job, sql, which):
    base = request.getfixturevalue(which)
    assert_matches(job(spark, base), base, sql)


def test_synthesized_bureau_is_repeatable_and_follows_its_laws(spark, sf001):
    a = i.synthesize_bureau_attributes(spark, sf001, seed=7)
    b = i.synthesize_bureau_attributes(spark, sf001, seed=7).repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    pdf = a.toPandas()
    n = len(pdf)
    assert pdf["id"].is_unique
    for col, values in [("appl_rej_cnt", range(0, 6)), ("out_request_cnt", range(0, 6)),
                        ("region_rating", range(20, 81, 10)), ("home_address_cd", range(1, 3)),
                        ("work_address_cd", range(1, 4)), ("SNA", range(1, 5)), ("first_time_cd", range(1, 6))]:
        counts = pdf[col].value_counts()
        assert set(counts.index) <= set(values)
        p = 1 / len(values)
        se = (p * (1 - p) / n) ** 0.5
        for v in values:
            assert abs(counts.get(v, 0) / n - p) <= 5 * se, (col, v)
    low = pdf[pdf["appl_rej_cnt"] <= 1]["Score_bki"]
    high = pdf[pdf["appl_rej_cnt"] > 1]["Score_bki"]
    assert low.between(-3, -1).all() and high.between(-1, 2).all()
    assert ((pdf["Score_bki"] * 100 - (pdf["Score_bki"] * 100).round()).abs() < 1e-9).all()
    other = i.synthesize_bureau_attributes(spark, sf001, seed=8).toPandas()
    assert not (other.sort_values("id")["Score_bki"].values == pdf.sort_values("id")["Score_bki"].values).all()


def test_form_answers_to_requests(spark, odd):
    out = i.form_answers_to_requests(spark, odd).toPandas()
    raw = spark.read.parquet(f"{odd}/form_answers.parquet").toPandas()
    assert len(out) == len(raw)
    auto = out[out["generated"]]
    assert auto["appl_rej_cnt"].notna().all() and auto["region_rating"].isin(range(20, 81, 10)).all()
    assert (out["ok"] == out.drop(columns=["answer_id", "generated", "ok"]).notna().all(axis=1)).all()
    again = i.form_answers_to_requests(spark, odd).toPandas()
    cols = ["answer_id", "Score_bki", "SNA"]
    assert sorted(map(tuple, auto[cols].fillna(-9).values.tolist())) == sorted(
        map(tuple, again[again["generated"]][cols].fillna(-9).values.tolist()))


def test_approx_cardinality_within_five_percent(spark, sf001):
    rows = i.approx_cardinality(spark, sf001).collect()
    assert {r["column"] for r in rows} == {"request_id", "caller", "body"}
    for r in rows:
        assert abs(r["estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_request_rules_on_made_up_bodies(spark):
    from credrisk.sources.requests import parse_request_bodies

    good = ('{"education_cd": "SCH", "age": %s, "car_own_flg": "Y", "car_type_flg": "N", "appl_rej_cnt": 0, '
            '"good_work_flg": "Y", "Score_bki": %s, "out_request_cnt": 1, "region_rating": 50, "home_address_cd": 1, '
            '"work_address_cd": 2, "income": 50000, "SNA": 1, "first_time_cd": 2, "Air_flg": "N"}')
    # Made-up request bodies for the test.
    bodies = [good % ('"30"', "-1.5"), good % ("30.0", '"-1.5"'), good % ("30.5", "-1.5"), good % ("null", "-1.5"),
              good.replace('"education_cd": "SCH"', '"education_cd": 1') % ("30", "-1.5"), "[1, 2]", "{bad",
              "   " + good % ("30", "-1.5")]
    df = spark.createDataFrame(list(enumerate(bodies)), "k long, body string")
    got = {r["k"]: r for r in parse_request_bodies(df, keep=["k"]).collect()}
    assert got[0]["age"] == 30 and got[0]["errors"] == []
    assert got[1]["age"] == 30 and got[1]["Score_bki"] == -1.5 and got[1]["errors"] == []
    assert got[2]["errors"] == ["age"] and got[3]["errors"] == ["age"]
    assert got[4]["errors"] == ["education_cd"]
    assert got[5]["errors"] == ["body"] and got[6]["errors"] == ["body"]
    assert got[7]["errors"] == []


def test_csv_cells_on_made_up_lines(spark):
    from credrisk.sources.csv_lines import accepted_applications, parse_application_lines, rejected_lines

    header = "﻿id,application_dt,sample_cd,education_cd,gender_cd,age,car_own_flg,car_type_flg,appl_rej_cnt," \
             "good_work_flg,Score_bki,out_request_cnt,region_rating,home_address_cd,work_address_cd,income,SNA," \
             "first_time_cd,Air_flg\r"
    # Made-up uploaded lines for the test.
    lines = [header,
             '1,2023-01-02,train,"SCH",F, 30.0,Y,N,0,N,-1.5,1,50,1,2,28500.00,1,2,N\r',
             "2,02.01.2023,train,NA,F,30.5,Y,N,0,N,-1.5,1,50,1,2,1000,1,2,N",
             "3,2023-01-02,train,GRD,F,N/A,Y,N,0,N,NaN,1,50,1,2,1000,1,2,N,junk",
             "   ",
             "4,02.01.2023,train,,F,,Y,N,0,N,,1,50,1,2,1000,1,2,null"]
    df = spark.createDataFrame([("f", n + 1, t) for n, t in enumerate(lines)], "file_name string, line_no long, line string")
    parsed = parse_application_lines(df)
    ok = {r["id"]: r for r in accepted_applications(parsed).collect()}
    assert set(ok) == {1, 4}
    assert ok[1]["education_cd"] == "SCH" and ok[1]["age"] == 30 and ok[1]["income"] == 28500
    assert ok[4]["education_cd"] is None and ok[4]["Air_flg"] is None and str(ok[4]["application_dt"]) == "2023-01-02"
    bad = {r["line_no"]: r["reason"] for r in rejected_lines(parsed).collect()}
    assert bad == {3: "bad_value:age", 4: "field_count:20"}


def test_csv_files_follow_the_line_rules(spark, tmp_path):
    from credrisk.sources.csv_lines import EXPECTED_HEADER, read_csv_files

    # Made-up uploaded file for the test.
    text = "\n".join([EXPECTED_HEADER,
                      '1,2023-01-02,train,"SCH",F, 30.0,Y,N,0,N,-1.5,1,50,1,2,28500.00,1,2,N',
                      "2,02.01.2023,train,NA,F,30.5,Y,N,0,N,-1.5,1,50,1,2,1000,1,2,N",
                      "3,2023-01-02,train,GRD,F,N/A,Y,N,0,N,NaN,1,50,1,2,1000,1,2,N,junk"]) + "\n"
    (tmp_path / "upload.csv").write_text(text, encoding="utf-8")
    rows = {r["id"]: r for r in read_csv_files(spark, str(tmp_path)).collect()}
    assert rows[1]["reason"] is None and rows[1]["education_cd"] == "SCH" and rows[1]["age"] == 30
    assert rows[2]["reason"] == "bad_value:age"
    bad = [r for r in rows.values() if r["reason"] == "field_count"]
    assert len(bad) == 1


def test_only_a_whole_json_object_is_a_body(spark):
    from credrisk.schema import FEATURE_COLUMNS
    from credrisk.sources.requests import parse_request_bodies

    # Made-up bodies; every field is read from the same valid object.
    fields = {"string": '"GRD"', "int": "30", "bigint": "30", "double": "-1.5"}
    good = "{" + ",".join(f'"{n}":{fields[t.simpleString()]}' for n, t in FEATURE_COLUMNS) + "}"
    whole = good.replace('"age":30', '"age":30.0')
    nearly = good.replace('"age":30', '"age":30.00000000001')
    bodies = {good: [], f" \n{whole}\t ": [], nearly: ["age"]}
    bodies |= {b: ["body"] for b in (f"{good} xyz", f"{good}{good}", f"{good},", f'{good},"end of body"', f'{good},"end of body"]', f'{good},"x"]{good}', f'{good}] more', f"{good}],[1", f"[{good}]", "", "null")}
    df = spark.createDataFrame([(b,) for b in bodies] + [(None,)], "body string")
    got = {r["b"]: r["errors"] for r in parse_request_bodies(df.selectExpr("body", "body AS b"), "body", ["b"]).collect()}
    assert got == bodies | {None: ["body"]}


def test_a_differing_header_is_reported_and_loses_no_line(spark):
    from credrisk.sources import csv_lines

    row = "7,2024-01-02,train,GRD,F,30,Y,N,0,-1.5,1,50,1,1,1000,1,1,N,Y"
    lines = [("a", 1, csv_lines.EXPECTED_HEADER + " "), ("a", 2, row), ("b", 1, "other," + csv_lines.EXPECTED_HEADER), ("b", 2, row)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = csv_lines.parse_application_lines(df).collect()
    assert {(r["file_name"], "header" in (r["reason"] or "")) for r in parsed} == {("a", False), ("b", False)}
    assert {r["file_name"]: r["as_expected"] for r in csv_lines.header_report(df).collect()} == {"a": True, "b": False}


def test_stored_requests_keep_only_the_bodies_that_failed(spark, sf0001):
    parsed = i.parsed_requests(spark, sf0001)
    stored = i.stored_requests(spark, sf0001)
    assert stored.where("size(errors) = 0 AND body IS NOT NULL").isEmpty() and stored.columns == parsed.columns
    assert stored.drop("body").exceptAll(parsed.drop("body")).isEmpty() and stored.count() == parsed.count()
    failed = "size(errors) > 0"
    assert stored.where(failed).exceptAll(parsed.where(failed)).isEmpty() and not stored.where(failed).isEmpty()
