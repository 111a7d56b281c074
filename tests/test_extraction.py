"""Reply validation, offline rules and incremental classification runs."""

import datetime as dt
import json
import os
from shopflow.operators import extraction as X
from shopflow.plans import jobs

GOOD = {"issue_type": "wrong_size", "priority": "high", "refund_risk": "low",
        "root_cause": "sizing", "sentiment": "negative", "confidence_score": 0.9}


def reply(**changes):
    d = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            d.pop(k)
        else:
            d[k] = v
    return json.dumps(d)


def validate(spark, cases):
    rows = [("r", f"t{i}", text, err, dt.datetime(2024, 1, 1)) for i, (text, err) in enumerate(cases)]
    df = spark.createDataFrame(rows, "run_id string, ticket_id string, reply string, error string, replied_at timestamp")
    out = {r.ticket_id: r for r in X.validate_extractions(df).collect()}
    return [out[f"t{i}"] for i in range(len(cases))]


def test_reply_validation(spark):
    long_error = "E" * 1500
    cases = [
        (reply(), None),
        ("```json\n" + reply() + "\n```", None),
        ("  ```\n" + reply() + "```  ", None),
        (reply(priority=None), None),
        (reply(extra="x"), None),
        (reply(confidence_score=0), None),
        (reply(confidence_score=1), None),
        (reply(confidence_score="0.9"), None),
        (reply(priority=KeyError), None),
        (reply(priority="HIGH"), None),
        (reply(priority="urgent"), None),
        (reply(confidence_score=-0.01), None),
        (reply(confidence_score=1.01), None),
        (reply().replace("0.9", "NaN"), None),
        (reply(confidence_score=None), None),
        ("Sure! The issue is about delivery.", None),
        (reply()[:40], None),
        ("", None),
        (None, long_error),
        (reply(), "timeout"),
    ]
    got = validate(spark, cases)
    statuses = [r.status for r in got]
    assert statuses == ["success"] * 8 + ["failed"] * 12
    assert got[7].confidence_score == 0.9 and got[3].priority is None
    for r in got[8:]:
        assert r.error_message and len(r.error_message) <= 1000
        assert r.issue_type is None and r.confidence_score is None
    assert got[18].error_message == long_error[:1000]


def test_until_drained(spark, tmp_dir):
    rows = [(f"TCK-{i:06d}", i, 1, dt.datetime(2024, 1, 1), "chat", f"refund please {i}")
            for i in range(1, 131)]
    tickets = spark.createDataFrame(rows, "ticket_id string, order_id long, user_id long, "
                                          "created_at timestamp, ticket_channel string, ticket_text string")
    log = os.path.join(tmp_dir, "log")
    report = jobs.extract_until_drained(spark, tickets, log, X.OfflineRulesBackend(), tmp_dir, 50)
    got = sorted((r.iteration, r.appended, r.successes, r.failures) for r in report.collect())
    assert got == [(1, 50, 50, 0), (2, 50, 50, 0), (3, 30, 30, 0)]
