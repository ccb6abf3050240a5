"""Test streaming queries with late, duplicate and replayed input."""

import json
import time

import pytest
from clipmill.schemas import CRAWL_ITEMS, CRAWL_RUNS, CREATORS, STAGING_RAW, VIDEOS, ddl
from clipmill.streaming import devices, ingest, matching, trends
from tests.support.compare import collect_sorted_rows
from tests.support.inputs import at, make_attempt, make_df, item
from tests.support.stops import stopped_while_writing


class InputStream:
    """A Parquet streaming source for one input table that tests can append rows to."""

    def __init__(self, spark, folder, spec):
        folder.mkdir()
        self._folder, self._spec = str(folder), spec
        self.stream = spark.readStream.schema(ddl(spec.columns)).parquet(self._folder)

    def send(self, *rows):
        make_df(self._spec, rows).write.mode("append").parquet(self._folder)


@pytest.fixture
def items(spark, tmp_path):
    return InputStream(spark, tmp_path / "items", CRAWL_ITEMS)


@pytest.fixture
def runs(spark, tmp_path):
    return InputStream(spark, tmp_path / "runs", CRAWL_RUNS)


def test_ingest_combines_small_files_into_few_partitions(
    spark, warehouse, landing, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    batches = []
    for device in range(100 * cores):
        (landing / f"{device}_run_01122025T000000Z.json").write_text("[{}]")

    def record_batch(_, batch_df):
        if batch_df is not None:
            batches.append((batch_df.count(), batch_df.rdd.getNumPartitions()))

    monkeypatch.setattr(ingest.StreamingWarehouse, "_stage", record_batch)
    ingest.StreamingWarehouse(warehouse, str(landing)).run(transform=False)
    ((file_count, partition_count),) = batches
    assert file_count == 100 * cores and partition_count <= cores + 1


def test_incremental_batch_writes_only_affected_rows(warehouse, items, runs):
    def send_and_run(days, first_id):
        tags = [{"name": "fyp"}]
        times = dict(enumerate((at(days=d) for d in days), first_id))
        items.send(
            *(
                item(n, attempt_id=-n, fetched_at=t, hashtags=tags)
                for n, t in times.items()
            )
        )
        runs.send(*(make_attempt(n, finished_at=t) for n, t in times.items()))
        trends.start_hashtag_windows(warehouse, items.stream).awaitTermination()
        devices.start_device_sessions(warehouse, runs.stream).awaitTermination()
        matching.start_matching(warehouse, items.stream, runs.stream).awaitTermination()

    send_and_run(range(40), first_id=1)
    send_and_run([20], first_id=100)
    specs = [trends.HASHTAG_WINDOWS, devices.SESSION_DAYS]
    specs += [matching.EARLY_ITEMS, matching.SEEN_ATTEMPTS]
    tables = [warehouse[spec] for spec in specs]
    assert [table.read_batch(table.labels()[-1]).count() for table in tables] == [
        4,
        1,
        1,
        1,
    ]


def test_device_session_spans_midnight(warehouse, runs):
    for minutes in -160, -140:
        runs.send(make_attempt(minutes))
        devices.start_device_sessions(warehouse, runs.stream).awaitTermination()
    sessions = collect_sorted_rows(devices.read_device_sessions(warehouse))
    assert sessions == [("edge", at(minutes=-160), at(minutes=-140), 2, 0)]


def test_transform_batch_replay_is_idempotent(spark, warehouse, tmp_path):
    staging_input = InputStream(spark, tmp_path / "staged", STAGING_RAW)

    def send_and_run(staging_id, title):
        document = json.dumps(
            dict(id="v", title=title, duration=staging_id, creator={"id": 5})
        )
        staging_input.send(dict(id=staging_id, raw_json=document, processed=False))
        ingest.start_transform(warehouse, staging_input.stream).awaitTermination()

    send_and_run(1, "first")
    with stopped_while_writing(VIDEOS):
        send_and_run(2, "second")
    send_and_run(3, "third")
    assert collect_sorted_rows(
        warehouse[VIDEOS].read(), "title", "duration_seconds"
    ) == [("third", 1)]
    assert collect_sorted_rows(
        warehouse[CREATORS].read(), "creator_id", "last_staging_id"
    ) == [("5", 3)]


def test_hashtag_windows_count_late_events_and_ignore_duplicates(warehouse, items):
    def send_and_run(*events):
        tags = [{"name": "FYP"}, {"name": "fyp"}]
        items.send(
            *(item(seq, hashtags=tags, fetched_at=at(days=d)) for seq, d in events)
        )
        trends.start_hashtag_windows(warehouse, items.stream).awaitTermination()

    send_and_run((1, 0), (2, 30))
    with stopped_while_writing(trends.HASHTAG_WINDOWS):
        send_and_run((1, 0), (3, 0))
    send_and_run((3, 0))
    assert collect_sorted_rows(
        warehouse[trends.HASHTAG_WINDOWS].read(), "window_start", "sightings"
    ) == [
        (at(days=day, hours=hours - 2.5), event_count)
        for day, event_count in ((0, 2), (30, 1))
        for hours in (-18, -12, -6, 0)
    ]


def test_late_event_updates_previous_snapshot_but_not_latest(warehouse, items):
    for batch in (
        [(1, 0, 10), (3, 4, 50)],
        [(2, 4, 999), (4, 2, 60)],
        [(5, 1, 0), (6, 9, -1)],
    ):
        items.send(
            *(
                item(s, fetched_at=at(hours=h), play_count=plays)
                for s, h, plays in batch
            )
        )
        trends.start_video_velocity(warehouse, items.stream).awaitTermination()
    assert collect_sorted_rows(
        warehouse[trends.VIDEO_VELOCITY].read(), *trends.VIDEO_VELOCITY.columns
    ) == [("1", at(hours=4), 50, at(hours=2), 60, -5.0)]


def test_late_attempt_merges_two_sessions(warehouse, runs):
    for batch in (
        [make_attempt(0), make_attempt(60), make_attempt(91)],
        [make_attempt(30, failed_step="Crawl")],
    ):
        runs.send(*batch)
        devices.start_device_sessions(warehouse, runs.stream).awaitTermination()
    assert collect_sorted_rows(devices.read_device_sessions(warehouse)) == [
        ("edge", at(minutes=0), at(minutes=60), 3, 1),
        ("edge", at(minutes=91), at(minutes=91), 1, 0),
    ]


def test_failure_streak_persists_across_batches_and_restart_without_duplicate_alerts(
    warehouse, runs
):
    def send_and_run(first_id, outcomes):
        failed_steps = ("Crawl" if outcome == "x" else None for outcome in outcomes)
        runs.send(
            *(
                make_attempt(n, failed_step=step)
                for n, step in enumerate(failed_steps, first_id)
            )
        )
        devices.start_failure_alerts(warehouse, runs.stream).awaitTermination()

    send_and_run(1, "xx.xx")
    with stopped_while_writing(devices.FAILURE_STREAKS):
        send_and_run(6, "xx")
    send_and_run(8, "x.x.")
    alerts = collect_sorted_rows(
        warehouse[devices.DEVICE_ALERTS].read(), "attempt_id", "alert", "failures"
    )
    assert alerts == [(6, "down", 3), (9, "recovered", 5)]


@pytest.mark.parametrize(
    "stop",
    [matching.MATCHED_ITEMS, matching.EARLY_ITEMS, matching.SEEN_ATTEMPTS],
    ids=lambda spec: spec.name,
)
def test_items_match_attempts_regardless_of_arrival_order(warehouse, items, runs, stop):
    def run_matching():
        matching.start_matching(warehouse, items.stream, runs.stream).awaitTermination()

    items.send(item(1, attempt_id=2), item(2, attempt_id=9))
    runs.send(make_attempt(1))
    run_matching()
    items.send(item(3), item(1, attempt_id=2), item(4, fetched_at=at(days=1)))
    runs.send(make_attempt(2))
    with stopped_while_writing(stop):
        run_matching()
    run_matching()
    assert collect_sorted_rows(warehouse[matching.MATCHED_ITEMS].read(), "seq") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(matching.get_unmatched_items(warehouse), "seq") == [(2,)]
