"""Run-log codec, validation, triage, redeliveries and the worker on hand-built messages.

All message bodies, ids and timestamps here are made up for the tests; some bodies are
deliberately broken JSON.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakewatch.functions import runjson
from lakewatch.operators import runlog
from lakewatch.plans import runs
from lakewatch.sources import schemas
from tests.builders import DAY, ab, pv, write_tables

T0 = datetime(2026, 9, 16, 12, 0, 0)


def body(feature="olgil_epic", platform="ios", qid="q-1"):
    return json.dumps({"monitoringEvent": {"featureId": feature, "platformId": platform}, "queryExecutionId": qid})


def test_decode_flags_malformed_bodies(spark):
    rows = [
        (1, T0, body(), "SUCCEEDED"),
        (2, T0, "{broken", "FAILED"),
        (3, T0, "", "FAILED"),
        (4, T0, '{"monitoringEvent":{"featureId":7,"platformId":"ios"},"queryExecutionId":"q"}', "RUNNING"),
        (5, T0, '{"monitoringEvent":{"featureId":"olgil_epic"},"queryExecutionId":"q"}', "RUNNING"),
        (6, T0, '{"monitoringEvent":{"featureId":"olgil_epic","platformId":null},"queryExecutionId":"q"}', "RUNNING"),
        (7, T0, ' { "queryExecutionId" : "q-7", "extra": [1, {"a": 2}], '
                '"monitoringEvent" : { "platformId" : "ios ", "featureId" : "olgil_epic" } } ', "QUEUED"),
        (8, T0, '[{"monitoringEvent":{"featureId":"a","platformId":"b"},"queryExecutionId":"q"}]', "QUEUED"),
        (9, T0, '{"monitoringEvent":"olgil_epic","queryExecutionId":"q"}', "QUEUED"),
        (10, T0, '{"monitoringEvent":{"featureId":true,"platformId":"ios"},"queryExecutionId":"q"}', "QUEUED"),
    ]
    decoded = {r.record_id: r for r in runlog.decode(spark.createDataFrame(rows, schemas.RUN_LOG)).collect()}
    assert not decoded[1].is_malformed and decoded[1].feature_id == "olgil_epic"
    assert [k for k, r in decoded.items() if r.is_malformed] == [2, 3, 4, 5, 6, 8, 9, 10]
    assert all(r.feature_id is None for r in decoded.values() if r.is_malformed)
    assert (decoded[7].feature_id, decoded[7].platform_id, decoded[7].query_execution_id) == ("olgil_epic", "ios ", "q-7")


def test_only_one_whole_json_object_is_a_message(spark):
    whole = body()
    again = whole[:-1] + ', "extra": 1, "extra": {"a": 1, "a": 2}}'
    texts = [whole, again, f" {whole}\n", f"{whole},0]", f"{whole},0] garbage", f"{whole},0", f"{whole} {whole}", f"{whole}]",
             f"0,{whole}", whole[:-1], f'"{whole}', f"[{whole}]", "null", " "]
    rows = [(i, T0, text, "SUCCEEDED") for i, text in enumerate(texts)]
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    decoded = runlog.decode(spark.createDataFrame(rows, schemas.RUN_LOG)).collect()
    assert sorted(r.record_id for r in decoded if not r.is_malformed) == [0, 1, 2]
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == before


def test_validate_gives_the_first_reason(spark):
    rows = [
        (1, T0, "{broken", None),
        (2, T0, body(feature="nope", platform="web"), "SUCCEEDED"),
        (3, T0, body(platform="Android"), "SUCCEEDED"),
        (4, T0, body(feature="olgil_banner", platform="android"), "SUCCEEDED"),
        (5, T0, body(feature="olgil_banner", platform="ios"), "SUCCEEDED"),
    ]
    validated = runlog.validate(runlog.decode(spark.createDataFrame(rows, schemas.RUN_LOG)))
    reasons = {r.record_id: r.reject_reason for r in validated.collect()}
    assert reasons == {1: "malformed", 2: "unknown_feature", 3: "unknown_platform", 4: "unsupported_pair", 5: None}


@settings(max_examples=25, deadline=None)
@given(st.text(max_size=20), st.text(max_size=20), st.text(max_size=30))
def test_encode_then_decode_round_trips(spark, feature, platform, qid):
    df = spark.createDataFrame([(feature, platform, qid)], "f string, p string, q string")
    encoded = df.select(runjson.encode_body(F.col("f"), F.col("p"), F.col("q")).alias("body"))
    text = encoded.first().body
    assert json.loads(text) == {"monitoringEvent": {"featureId": feature, "platformId": platform},
                                "queryExecutionId": qid}
    assert text.startswith('{"monitoringEvent":{"featureId":')
    cols = runjson.decode_columns(F.col("body"))
    back = encoded.select(*[c.alias(n) for n, c in cols.items()]).first()
    assert (back.feature_id, back.platform_id, back.query_execution_id, back.is_malformed) == (feature, platform, qid, False)


def test_triage_actions_and_report_day(spark):
    states = ["SUCCEEDED", "FAILED", "CANCELLED", "RUNNING", "QUEUED", None, "succeeded"]
    rows = [(i, T0, body(qid=f"q{i}"), s) for i, s in enumerate(states)]
    triaged = runlog.triage(runlog.validate(runlog.decode(spark.createDataFrame(rows, schemas.RUN_LOG))))
    got = {r.record_id: (r.action, r.report_date) for r in triaged.collect()}
    assert [got[i][0] for i in range(len(states))] == ["check", "alert", "alert", "pending", "pending", "pending",
                                                       "pending"]
    assert {d for _, d in got.values()} == {T0.date() - timedelta(days=1)}


def test_redelivery_boundaries(spark):
    b = body()
    base = datetime(2026, 9, 16, 12, 0, 9, 500000)  # near a 10-second bucket edge
    rows = [
        (1, base, b, "RUNNING"),
        (2, base + timedelta(seconds=10), b, "RUNNING"),  # exactly 10 s later: a redelivery
        (3, base + timedelta(seconds=20, microseconds=1), b, "RUNNING"),  # just over 10 s: not one
        (4, base + timedelta(seconds=20, microseconds=1), b, "RUNNING"),  # same instant, higher id: one
        (5, base + timedelta(seconds=25), b, None),  # other state: its own group
        (6, base + timedelta(seconds=26), b, None),
        (7, base + timedelta(seconds=26), body(qid="other"), None),
    ]
    out = runlog.redelivered(spark.createDataFrame(rows, schemas.RUN_LOG))
    got = {r.record_id: (r.previous_record_id, r.seconds_after) for r in out.collect()}
    assert got == {2: (1, 10.0), 4: (3, 0.0), 6: (5, 1.0)}


def test_latest_state_breaks_ties_by_record_id(spark):
    rows = [(1, T0, body(qid="a"), "RUNNING"), (2, T0, body(qid="a"), "SUCCEEDED"),
            (3, T0 - timedelta(minutes=3), body(qid="a"), "QUEUED")]
    triaged = runlog.triage(runlog.validate(runlog.decode(spark.createDataFrame(rows, schemas.RUN_LOG))))
    latest = runlog.latest_state(triaged).first()
    assert (latest.last_state, latest.n_messages, latest.is_final) == ("SUCCEEDED", 3, True)
    assert latest.first_sent_at == T0 - timedelta(minutes=3)
    assert runlog.requeue(triaged).count() == 0


def test_stuck_runs_respect_as_of_and_age(spark):
    rows = [(1, T0, body(qid="a"), "RUNNING"), (2, T0 + timedelta(minutes=90), body(qid="a"), "SUCCEEDED"),
            (3, T0, body(qid="b"), None), (4, T0 + timedelta(minutes=30), body(qid="c"), "QUEUED")]
    triaged = runlog.triage(runlog.validate(runlog.decode(spark.createDataFrame(rows, schemas.RUN_LOG))))
    stuck = runlog.stuck(triaged, T0 + timedelta(minutes=60))
    assert sorted(r.query_execution_id for r in stuck.collect()) == ["a", "b"]


def test_worker_gives_both_kinds_once(spark, scratch):
    day = DAY
    sent = datetime(day.year, day.month, day.day, 12) + timedelta(days=1)
    log = [
        (1, sent, body("olgil_epic", "android", "q1"), "FAILED"),
        (2, sent + timedelta(seconds=3), body("olgil_epic", "android", "q1"), "FAILED"),
        (3, sent + timedelta(minutes=5), body("olgil_epic", "android", "q2"), "SUCCEEDED"),
        (4, sent, body("braze_epic", "ios", "q3"), "RUNNING"),
        (5, sent, "{broken", "SUCCEEDED"),
    ]
    write_tables(spark, scratch, pageview=[pv("p1", received_date=day, ab_tests=[ab("epic", True)])],
                 monitor_checks=[("olgil_epic", "android", 0, "TotalImpressionsIsGreaterThan", 5)], run_log=log)
    alerts = runs.run_log_worker(spark, scratch, stage="CODE", output_dir=f"{scratch}/out")
    got = sorted((r.feature_id, r.platform_id, r.kind, r.target) for r in alerts.collect())
    assert got == [("olgil_epic", "android", "check_failed", "testing-alerts"),
                   ("olgil_epic", "android", "run_failed", "testing-alerts")]
    assert spark.read.parquet(f"{scratch}/out/quarantine").first().reject_reason == "malformed"
    assert [r.query_execution_id for r in spark.read.parquet(f"{scratch}/out/requeue").collect()] == ["q3"]


def test_validate_with_nothing_rejected(spark, scratch):
    write_tables(spark, scratch, run_log=[(1, T0, body(), "SUCCEEDED")])
    rows = runs.validate_run_log(spark, scratch, output_dir=f"{scratch}/out").collect()
    assert [(r.record_id, r.reject_reason) for r in rows] == [(1, None)]


def test_redelivery_burst_across_chunks_matches_brute_force(spark):
    import random

    rng = random.Random(3)
    b = body(qid="burst")
    base = datetime(2026, 9, 16, 12, 0, 5)
    rows, rid = [], 0
    for _ in range(400):  # a burst of copies, several per millisecond, some at the same instant
        rid += rng.randint(1, 5)
        offset = rng.choice([0, 0, 150, 400, 999, 1000, 2500, 11_000])
        base = base + timedelta(microseconds=offset)
        rows.append((rid, base, b, "RUNNING" if rid % 7 else None))
    rows.append((rid + 1, base + timedelta(seconds=30), b, "RUNNING"))
    out = runlog.redelivered(spark.createDataFrame(rows, schemas.RUN_LOG), chunk_micros=1_000)
    got = {r.record_id: (r.previous_record_id, round(r.seconds_after, 6)) for r in out.collect()}
    expected = {}
    groups = {}
    for r in sorted(rows, key=lambda x: (x[1], x[0])):
        key = (r[2], r[3])
        if key in groups:
            prev = groups[key]
            gap = (r[1] - prev[1]).total_seconds()
            if gap <= 10:
                expected[r[0]] = (prev[0], round(gap, 6))
        groups[key] = r
    assert got == expected


def test_text_after_the_object_is_malformed(spark):
    bodies = [body() + " garbage", body() + body(), body() + "}", body() + ",0", body() + " \n"]
    rows = [(i, T0, b, "QUEUED") for i, b in enumerate(bodies)]
    decoded = runlog.decode(spark.createDataFrame(rows, schemas.RUN_LOG)).orderBy("record_id").collect()
    assert [r.is_malformed for r in decoded] == [True, True, True, True, False]


def test_each_body_is_parsed_once(spark, sf001):
    plan = runs.triage_runs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("parse_?json", plan, re.IGNORECASE)) == 1


def test_outputs_hold_only_the_current_log(spark, scratch):
    first = [(1, T0, body(qid="q1"), "RUNNING"), (2, T0, body(qid="q2"), "RUNNING")]
    write_tables(spark, scratch, pageview=[pv()], run_log=first)
    assert runs.validate_run_log(spark, scratch, output_dir=f"{scratch}/v").count() == 2
    runs.run_log_worker(spark, scratch, output_dir=f"{scratch}/w").collect()
    ended = [(1, T0, body(qid="q1"), "RUNNING"), (3, T0 + timedelta(minutes=3), body(qid="q1"), "FAILED")]
    write_tables(spark, f"{scratch}/later", pageview=[pv()], run_log=ended[1:])
    assert runs.validate_run_log(spark, f"{scratch}/later", output_dir=f"{scratch}/v").count() == 1
    still = [(4, T0 + timedelta(minutes=5), body(qid="q2"), "RUNNING")]
    write_tables(spark, f"{scratch}/last", pageview=[pv()], run_log=ended + still)
    runs.run_log_worker(spark, f"{scratch}/last", output_dir=f"{scratch}/w").collect()
    requeued = spark.read.parquet(f"{scratch}/w/requeue")
    newest = requeued.agg(F.max("run")).first()[0]
    assert [r.query_execution_id for r in requeued.where(F.col("run") == newest).collect()] == ["q2"]
