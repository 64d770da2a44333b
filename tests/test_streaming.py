from pyspark.sql import functions as F

from credrisk.plans import intake, scoring
from credrisk.streaming import jobs


def test_request_stream_equals_batch(spark, sf0001):
    batch = scoring.score_requests_batch(spark, sf0001)
    stream = jobs.score_requests_stream(spark, sf0001)
    assert sorted(batch.collect()) == sorted(stream.select(*batch.columns).collect())
    # A restart from the checkpoint adds nothing and loses nothing.
    again = jobs.score_requests_stream(spark, sf0001)
    assert again.count() == batch.count()


def test_validation_stream_splits_every_row_once(spark, sf0001):
    valid = jobs.request_validation_stream(spark, sf0001)
    parsed = intake.parse_score_requests(spark, sf0001)
    want = parsed.where(F.size("errors") == 0)
    assert sorted(valid.collect()) == sorted(want.collect())


def test_hourly_volume_stream_equals_batch(spark, sf0001):
    from credrisk.operators.requests_volume import hourly_volume

    got = jobs.request_volume_by_caller_hour(spark, sf0001)
    want = hourly_volume(intake.parsed_requests(spark, sf0001))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_form_stream_equals_batch(spark, sf0001):
    batch = scoring.score_form_answers(spark, sf0001)
    stream = jobs.score_form_answers_stream(spark, sf0001)
    assert sorted(batch.collect()) == sorted(stream.select(*batch.columns).collect())


def test_first_delivery_stream_keeps_each_request_once(spark, sf0001):
    stream = jobs.first_delivery_stream(spark, sf0001)
    batch = intake.first_delivery_requests(spark, sf0001)
    assert stream.count() == batch.count()
    assert sorted(r[0] for r in stream.select("request_id").collect()) == sorted(
        r[0] for r in batch.select("request_id").collect())


def test_request_stream_restart_after_new_files(spark, sf0001, tmp_path):
    from credrisk.plans import training

    training.served_model(spark, sf0001)
    model_dir = training.served_model_path(spark, "served", sf0001)
    source = spark.read.parquet(f"{sf0001}/score_requests.parquet")
    parts = source.randomSplit([1.0, 1.0, 1.0], seed=3)
    table = str(tmp_path / "in" / "score_requests.parquet")
    out = str(tmp_path / "out")
    parts[0].write.parquet(table)
    parts[1].write.mode("append").parquet(table)
    first = jobs.score_requests_stream(spark, str(tmp_path / "in"), model_dir, out, max_files=1).count()
    parts[2].write.mode("append").parquet(table)
    restarted = jobs.score_requests_stream(spark, str(tmp_path / "in"), model_dir, out, max_files=1)
    batch = scoring.score_requests_batch(spark, str(tmp_path / "in"), model_dir, str(tmp_path / "batch"))
    assert first < restarted.count()
    assert sorted(restarted.collect()) == sorted(batch.select(*restarted.columns).collect())


def arrive_in_any_order(spark, sf0001, tmp_path, job):
    """Run a stream over one file per batch, days out of order, with a restart before the last files."""
    source = spark.read.parquet(f"{sf0001}/score_requests.parquet")
    day = F.pmod(F.dayofmonth("received_at") * 7, F.lit(5))
    table, out = str(tmp_path / "in" / "score_requests.parquet"), str(tmp_path / "out")
    for k in (3, 0, 4):
        source.where(day == k).coalesce(1).write.mode("append").parquet(table)
    first = job(spark, str(tmp_path / "in"), out, max_files=1).count()
    for k in (1, 2):
        source.where(day == k).coalesce(1).write.mode("append").parquet(table)
    last = job(spark, str(tmp_path / "in"), out, max_files=1)
    assert first < last.count()
    return last


def test_hourly_volume_counts_late_requests_and_restarts(spark, sf0001, tmp_path):
    from credrisk.operators.requests_volume import hourly_volume

    got = arrive_in_any_order(spark, sf0001, tmp_path, jobs.request_volume_by_caller_hour)
    want = hourly_volume(intake.parsed_requests(spark, sf0001))
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_first_delivery_is_the_earliest_in_any_order(spark, sf0001, tmp_path):
    got = arrive_in_any_order(spark, sf0001, tmp_path, jobs.first_delivery_stream)
    want = intake.first_delivery_requests(spark, sf0001)
    assert got.select(*want.columns).exceptAll(want).isEmpty() and got.count() == want.count()
