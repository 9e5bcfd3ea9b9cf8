"""Topic messages: decoding with the fixed posting schema, quarantine reasons, and encode/decode round trip."""

from __future__ import annotations

import datetime as dt

from postlake.operators import wire

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _envelopes(spark, values):
    rows = [(None, v, "jobs", 0, i, T0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )


GOOD = b'{"jobId": "7", "title": "Data Engineer", "company": "Acme", "location": "Oslo", "skills": "SQL", "applyUrl": "u", "description": "d", "requirements": ["a", 1, null, {"x": 2}], "applyLink": "l"}'
# Made-up malformed messages for the test: each breaks the posting format in one way.
ODD = [
    None,
    b"",
    b"\xff\xfe{}",
    b'{"jobId": "1"',
    b'{"jobId": "1"} trailing',
    b"null",
    b'["jobId"]',
    b'{"JOBID": "1"}',
    b'{"jobId": 5}',
    b'{"title": "feed item", "link": "https://x"}',
    b'{"jobId": "1", "jobId": "2", "requirements": "not a list"}',
    b'{"jobId": "3", "requirements": "[\\"looks\\", \\"like\\"]"}',
    GOOD,
]


def test_quarantine_reasons(spark):
    env = _envelopes(spark, ODD)
    got = {r.offset: r.reason for r in wire.quarantine_bad_messages(env).collect()}
    assert got == {
        0: "null_value",
        1: "empty",
        2: "bad_utf8",
        3: "bad_json",
        4: "bad_json",
        5: "not_object",
        6: "not_object",
        7: "no_job_id",
        8: "no_job_id",
        9: "no_job_id",
    }


def test_decode_keeps_one_row_per_message(spark):
    env = _envelopes(spark, ODD)
    rows = {r.offset: r for r in wire.decode_postings(env).collect()}
    assert len(rows) == len(ODD)
    for bad in (0, 1, 3, 4, 5, 6):
        assert all(rows[bad][f] is None for f in ("jobId", "title", "requirements", "applyLink"))
    assert rows[8].jobId == "5"
    assert rows[10].jobId == "2" and rows[10].requirements is None
    assert rows[11].jobId == "3" and rows[11].requirements is None
    good = rows[12]
    assert (good.jobId, good.company, good.applyLink) == ("7", "Acme", "l")
    assert good.requirements == ["a", "1", None, '{"x":2}']


def test_numbers_keep_their_digits(spark):
    # Made-up messages: numbers where the format has strings, and strings that look like numbers or objects.
    values = [
        b'{"jobId": 12345678901234567890.10, "title": "5, -6: 7 \\" 8", "company": -1.50e+3, "location": {"a": 1.5, "b": "2"}}',
        b'{"jobId": "{1}", "title": true, "skills": [1, "x 2"], "requirements": [1.50, "2.50", {"n": 3}, null, [4]]}',
        b'{"jobId": 7,\n "title": "\xc3\xa9 9", "requirements": []}',
    ]
    rows = {r.offset: r for r in wire.decode_postings(_envelopes(spark, values)).collect()}
    assert (rows[0].jobId, rows[0].title, rows[0].company) == ("12345678901234567890.10", '5, -6: 7 " 8', "-1.50e+3")
    assert rows[0].location == '{"a":1.5,"b":"2"}'
    assert (rows[1].jobId, rows[1].title, rows[1].skills) == ("{1}", "true", '[1,"x 2"]')
    assert rows[1].requirements == ["1.50", "2.50", '{"n":3}', None, "[4]"]
    assert (rows[2].jobId, rows[2].title, rows[2].requirements) == ("7", "\u00e9 9", [])


def test_very_long_messages_are_decoded(spark):
    text = "word 1, " * 200_000
    row = wire.decode_postings(_envelopes(spark, [('{"jobId": 1.0, "description": "%s"}' % text).encode()])).first()
    assert row.jobId == "1.0" and row.description == text


def test_encode_then_decode_round_trip(spark):
    postings = spark.createDataFrame(
        [
            ("1", "Tïtle", "Co", "Loc", "S", "u1", "desc", ["r1", "r2"], "l1", "api"),
            ("2", "T2", None, "L", None, "u2", None, None, None, "none"),
        ],
        "jobId string, title string, company string, location string, skills string, applyUrl string, "
        "description string, requirements array<string>, applyLink string, route string",
    )
    messages = wire.encode_posting_messages(postings)
    env = messages.selectExpr(
        "CAST(NULL AS binary) AS key", "value", "'jobs' AS topic", "0 AS partition",
        "monotonically_increasing_id() AS offset", "current_timestamp() AS timestamp", "0 AS timestampType",
    )
    back = {r.jobId: r for r in wire.decode_postings(env).collect()}
    assert back["1"].title == "Tïtle" and back["1"].requirements == ["r1", "r2"] and back["1"].applyLink == "l1"
    assert back["2"].company is None and back["2"].description is None


def test_publishing_leaves_the_envelope_schema_alone(spark, data_root):
    from postlake.plans import jobs
    from postlake.schemas import ENVELOPE

    before = ENVELOPE.fieldNames()
    jobs.publish_new_postings(spark, f"{data_root}/sf0.001").collect()
    assert ENVELOPE.fieldNames() == before
