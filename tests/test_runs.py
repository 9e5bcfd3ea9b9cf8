"""Jobs that go on where they stopped: each message, link and id is taken once over repeated and broken runs."""

from __future__ import annotations

import datetime as dt
import json
import os
import sys
import uuid
from dataclasses import dataclass

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from postlake.operators import archive, cards, feeds, ledger, wire
from postlake.plans import publish
from postlake.schemas import FEEDS
from postlake.streaming import topic as topic_streams
from tests.test_cards import card, pages_df

ENVELOPES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
NOON = dt.datetime(2026, 3, 8, 12, 30, tzinfo=dt.timezone.utc)


@dataclass
class Sent(WriterCommitMessage):
    n: int


class MessageLog(DataSource):
    """A message sink for the tests: every task appends the values it is sent to a file of its own."""

    @classmethod
    def name(cls):
        return "message_log"

    def writer(self, schema, overwrite):
        return MessageLogWriter(self.options["folder"])


class MessageLogWriter(DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        values = [bytes(row.value).decode() for row in rows]
        if values:
            with open(f"{self.folder}/{uuid.uuid4().hex}", "w", encoding="utf-8") as log:
                log.write("\n".join(values))
        return Sent(len(values))


def logged(folder):
    return sorted(json.loads(line)["jobId"] for name in os.listdir(folder) for line in open(f"{folder}/{name}", encoding="utf-8"))


def land(spark, path, first, values, topic="jobs"):
    rows = [(None, v, topic, i % 2, first + i, NOON, 0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPES).coalesce(1).write.mode("append").parquet(path)


def test_messages_are_sent_before_their_ids_are_recorded(spark, tmp_path, monkeypatch):
    # Workers can't import this module; they get its classes themselves.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(MessageLog)
    log, work = tmp_path / "log", str(tmp_path / "work")
    log.mkdir()
    pages = pages_df(spark, [(1, 0, 200, "".join(card(f"urn:x:{i}") for i in "abc"))])
    api = spark.createDataFrame([], "jobId string, status int, body string")
    detail = spark.createDataFrame([], "url string, status int, html string")
    landed = spark.createDataFrame([("a", 1)], "jobId string, run_id long")
    sink = {"format": "message_log", "folder": str(log)}

    def run():
        seen = landed.unionByName(ledger.read_ledger(spark, f"{work}/ledger"))
        return publish.publish_run(spark, pages, api, detail, seen, f"{work}/topic", f"{work}/ledger", publish.next_run_id(seen), sink)

    def broken(*_):
        assert logged(log) == ["b", "c"]
        raise OSError("made up for the test: the ledger can't be written")

    with monkeypatch.context() as patch:
        patch.setattr(ledger, "write_run", broken)
        with pytest.raises(OSError):
            run()
    assert ledger.read_ledger(spark, f"{work}/ledger").count() == 0
    # The run is repeated under its number: its messages are sent again, kept once, and then recorded.
    assert sorted(r.jobId for r in run().collect()) == ["b", "c"]
    assert logged(log) == ["b", "b", "c", "c"]
    assert publish.read_topic_files(spark, f"{work}/topic").count() == 2
    assert run().count() == 0 and logged(log) == ["b", "b", "c", "c"]


def one_card(spark, job):
    """A landed crawl that shows one job, and no responses."""
    pages = pages_df(spark, [(1, 0, 200, card(f"urn:x:{job}"))])
    api = spark.createDataFrame([], "jobId string, status int, body string")
    return pages, api, spark.createDataFrame([], "url string, status int, html string")


def test_scheduled_runs_go_on_from_a_large_run_number(spark, tmp_path):
    seen = spark.createDataFrame([("a", 2**62)], "jobId string, run_id long")
    first = publish.hourly_runs(spark, *one_card(spark, "b"), seen, str(tmp_path), n_runs=1)
    assert [(r.jobId, r.run_id) for r in first.collect()] == [("b", 2**62 + 1)]
    pages, api, details = one_card(spark, "c")
    both = publish.hourly_runs(spark, pages.withColumn("crawl_id", F.lit(2).cast("long")), api, details, seen, str(tmp_path), n_runs=1)
    assert sorted((r.jobId, r.run_id) for r in both.collect()) == [("b", 2**62 + 1), ("c", 2**62 + 2)]
    # The second run's messages follow those of the first.
    sent = publish.read_topic_files(spark, f"{tmp_path}/topic").orderBy("run_id").collect()
    assert [r.offset for r in sent] == [0, 1]


def test_new_postings_are_published_after_a_large_run_number(spark, tmp_path):
    seen = spark.createDataFrame([("a", 1 << 21)], "jobId string, run_id long")
    paths = f"{tmp_path}/topic", f"{tmp_path}/ledger"
    assert [r.jobId for r in publish.publish_new_postings(spark, *one_card(spark, "b"), seen, *paths).collect()] == ["b"]
    assert [tuple(r) for r in ledger.read_ledger(spark, paths[1]).collect()] == [("b", (1 << 21) + 1)]


def test_feed_links_are_sent_once(spark, tmp_path):
    def polls(*links):
        items = "".join(f"<item><title>{link}</title><link>http://a/{link}</link></item>" for link in links)
        return spark.createDataFrame([(len(links), NOON, f"<rss><channel>{items}</channel></rss>")], FEEDS)

    work = str(tmp_path / "work")
    assert sorted(r.title for r in publish.publish_feed_postings(polls("x", "y", "x"), work).collect()) == ["x", "y"]
    assert [r.title for r in publish.publish_feed_postings(polls("y", "z"), work).collect()] == ["z"]
    assert publish.publish_feed_postings(polls("y", "z"), work).count() == 0
    sent = publish.read_topic_files(spark, f"{work}/topic").collect()
    assert sorted(json.loads(bytes(r.value))["title"] for r in sent) == ["x", "y", "z"]
    assert {(r.key, r.topic) for r in sent} == {(None, "feed-postings")}


def test_messages_are_archived_once(spark, tmp_path):
    source, path = str(tmp_path / "landed"), str(tmp_path / "archive")
    for first, values in ((0, [b'{"jobId": "1"}', None, b"\xff"]), (10, []), (20, [b""])):
        land(spark, source, first, values)
        land(spark, source, first, [b"x"], topic="other")
        for _ in range(2):
            topic_streams.start_archive(topic_streams.topic_stream(spark, source), path, f"{path}-checkpoint")
    rows = archive.read_archive(spark, path).orderBy("offset").collect()
    assert [(r.offset, r.payload) for r in rows] == [(0, '{"jobId": "1"}'), (1, None), (2, "�"), (20, "")]


def test_archive_files_are_written_whole_and_replaced(spark, tmp_path):
    source, folder = str(tmp_path / "landed"), tmp_path / "files"
    land(spark, source, 0, ["é".encode(), None, b"{}"])
    rows = archive.archive_rows(spark.read.parquet(source), F.lit(NOON))
    for _ in range(2):
        archive.export_archive_files(rows, f"file:{folder}")
    names = [f"job_20260308T123000Z_{i % 2}_{i}.json" for i in range(3)]
    assert sorted(os.listdir(folder)) == sorted(names)
    assert [(folder / name).read_text(encoding="utf-8") for name in names] == ["é", "", "{}"]


def test_bronze_and_quarantine_survive_a_failure_between_them(spark, tmp_path, monkeypatch):
    source, work = str(tmp_path / "landed"), str(tmp_path / "work")

    def run():
        stream = topic_streams.topic_stream(spark, source)
        topic_streams.start_bronze_ingest(stream, f"{work}/bronze", f"{work}/checkpoint", quarantine_path=f"{work}/bad")
        loaded = topic_streams.read_streamed_bronze(spark, f"{work}/bronze").collect()
        return sorted(str(r.jobId) for r in loaded), sorted(r.offset for r in topic_streams.read_quarantine(spark, f"{work}/bad").collect())

    def broken(_):
        raise OSError("made up for the test: bad messages can't be told")

    land(spark, source, 0, [b'{"jobId": "1", "company": "A"}', b"no json"])
    assert run() == (["1", "None"], [1])
    land(spark, source, 10, [b'{"jobId": "2", "company": "A"}', b"[]"])
    with monkeypatch.context() as patch:
        patch.setattr(topic_streams, "bad_reason", broken)
        with pytest.raises(Exception):
            run()
    assert len(topic_streams.read_streamed_bronze(spark, f"{work}/bronze").collect()) == 4
    assert run() == run() == (["1", "2", "None", "None"], [1, 11])


def test_times_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    # Half past two did not exist in New York on that day.
    times = [dt.datetime(2026, 3, 8, h, 30, 5, us, dt.timezone.utc) for h, us in ((2, 0), (3, 120), (7, 0))]
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        polls = spark.createDataFrame([(i, t, "<rss><channel><item><link>x</link></item></channel></rss>") for i, t in enumerate(times)], FEEDS)
        got = [r.fetched_at for r in feeds.extract_feed_items(polls).orderBy("poll_id").collect()]
        assert got == [t.replace(tzinfo=None).isoformat() for t in times]
        rows = polls.selectExpr("fetched_at", "1 AS partition", "2L AS offset").select(archive.archive_name(F.col("fetched_at")).alias("n"))
        assert sorted(r.n for r in rows.collect())[0] == "job_20260308T023005Z_1_2.json"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_numbers_keep_their_digits_at_any_depth(spark):
    value = '{"jobId": 12345678901234567890.10, "title": {"a": [1.50, "2.50", {"b": -1e5}]}, "requirements": [3.10, "4", [5.0]], "skills": "[6.0]"}'
    rows = spark.createDataFrame([(value.encode(),), (b'{"jobId": 01}',), (b'{"jobId": "1"} 2',)], "value binary")
    first, *bad = wire.decode(rows).collect()
    assert (first.jobId, first.title) == ("12345678901234567890.10", '{"a":[1.50,"2.50",{"b":-1e5}]}')
    assert (first.requirements, first.skills) == (["3.10", "4", "[5.0]"], "[6.0]")
    assert all(v is None for row in bad for v in row)


def test_state_file_of_one_line_is_read_by_several_tasks(spark, tmp_path):
    ids = ["", "x" * 100_000, 'quote " and \\', '"', ', ', '\\"', "end\\", *(f"id-{i}" for i in range(2000)), "id-7"]
    path = tmp_path / "seen_jobs.json"
    path.write_text(json.dumps(ids), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        assert spark.read.option("lineSep", '"').text(str(path)).rdd.getNumPartitions() > 4
        assert sorted(r.jobId for r in ledger.import_seen_ledger(spark, str(path)).collect()) == sorted(set(ids))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def shuffled_rows(df):
    """Rows that each shuffle of a finished query has written, by the tables read below it."""
    plan = df._jdf.queryExecution().executedPlan()
    found = []

    def visit(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return visit(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return visit(node.plan())
        children = node.children()
        scans = sum((visit(children.apply(i)) for i in range(children.size())), [])
        if name == "FileSourceScanExec":
            scans = [node.relation().location().rootPaths().head().getName()]
        if name == "ShuffleExchangeExec":
            found.append((set(scans), node.metrics().apply("shuffleRecordsWritten").value()))
        return scans

    visit(plan)
    return found


def test_a_run_shuffles_only_what_new_cards_need(spark, tmp_path):
    history = spark.range(50_000).withColumn("id", F.concat(F.lit("h"), "id"))
    fetched = history.selectExpr("id", "200 AS status").unionAll(spark.createDataFrame([("other", 200), ("http://new", 200)], "id string, status int"))
    fetched.selectExpr("id AS jobId", "status", "'{}' AS body").write.parquet(f"{tmp_path}/api")
    fetched.selectExpr("id AS url", "status", "'<p>x</p>' AS html").write.parquet(f"{tmp_path}/pages")
    history.selectExpr("id AS jobId", "1L AS run_id").write.parquet(f"{tmp_path}/ledger")
    api, pages, seen = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("api", "pages", "ledger"))
    landed = pages_df(spark, [(1, 0, 200, "".join(card(f"urn:x:{i}", href=f"http://{i}") for i in ("h5", "new", "other")))])
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As with tables that are too large to be sent whole.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        postings = publish.new_postings(landed, api, pages, seen)
        assert {r.jobId: r.route for r in postings.collect()} == {"new": "page", "other": "api"}
        fresh = cards.drop_seen(cards.first_sightings(landed), seen)
        assert fresh.count() == 2
        fresh.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    for df, table in ((postings, "api"), (postings, "pages"), (fresh, "ledger")):
        rows = [n for scans, n in shuffled_rows(df) if table in scans]
        assert rows and max(rows) < 50, (table, rows)
