"""Triggered streams: ingestion, split and stateful queries resume without loss or repeats."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from windward.operators import casting
from windward.schema import CLEANSED_SCHEMA
from windward.sources import landing, storage
from windward.streaming import ingest as ingestion
from windward.streaming import stateful
from windward.streaming.ingest import Workspace

from tests import builders
from tests.compare import rows_of_spark

GOOD = "timestamp,turbine_id,wind_speed,wind_direction,power_output"


def _landed_file(day: int, turbine: int, n: int, header: str = GOOD) -> list[str]:
    lines = [header]
    for i in range(n):
        lines.append(f"2026-03-{day:02d} {i // 6:02d}:{(i % 6) * 10:02d}:00,{turbine},5.{i},{i * 7 % 400},{100 + i}")
    lines.append("2026-03-01 00:00:00,x,1,2,3")
    return lines


def _land(spark, folder, files):
    builders.lines(spark, files).coalesce(1).write.mode("append").parquet(folder)


def _multiset(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_takes_each_file_once_and_rejects_bad_headers(spark, scratch):
    ws = Workspace(os.path.join(scratch, "ws"))
    land = os.path.join(scratch, "landing")
    first = {"/l/1.csv": _landed_file(1, 1, 10), "/l/2.csv": _landed_file(1, 2, 5, GOOD.replace("wind_speed,", "") + ",wind_speed")}
    _land(spark, land, first)
    ingestion.ingest(spark, land, ws)
    ingestion.ingest(spark, land, ws)
    raw = ingestion.raw_table(spark, ws)
    assert raw.count() == 11
    assert [r["problem"] for r in ingestion.rejected_files(spark, ws).collect()] == ["reordered"]
    _land(spark, land, {"/l/3.csv": _landed_file(2, 1, 4)})
    ingestion.ingest(spark, land, ws)
    raw = ingestion.raw_table(spark, ws)
    assert raw.count() == 16
    assert raw.select("_ingested_at").distinct().count() == 2
    expected = landing.readings_from_lines(builders.lines(spark, {**first, "/l/3.csv": _landed_file(2, 1, 4)}), F.lit(None))
    cols = ["timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output", "_source_file"]
    assert _multiset(raw, cols) == _multiset(expected, cols)


def test_ingest_resumes_after_a_crash_mid_write(spark, scratch):
    ws = Workspace(os.path.join(scratch, "ws"))
    land = os.path.join(scratch, "landing")
    files = {f"/l/{i}.csv": _landed_file(1 + i % 3, i, 3 + i) for i in range(6)}
    for name, text in files.items():
        _land(spark, land, {name: text})
    stamp = ingestion.run_instant()

    def crash_on_third(batch, batch_id):
        if batch_id == 2:
            batch.limit(2).write.parquet(f"{ws.raw}/_attempts/{batch_id}-crashed")
            raise RuntimeError("crash during the write")
        ingestion.ingest_batch(batch, batch_id, ws, stamp)

    query = (
        ingestion.landing_stream(spark, land, 1)
        .writeStream.foreachBatch(crash_on_third)
        .option("checkpointLocation", ws.checkpoint("ingest"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        pass
    assert ingestion.raw_table(spark, ws).select("_source_file").distinct().count() == 2
    ingestion.ingest(spark, land, ws, max_files_per_trigger=2)
    ingestion.ingest(spark, land, ws)
    cols = ["timestamp", "turbine_id", "wind_speed", "wind_direction", "power_output", "_source_file"]
    expected = landing.readings_from_lines(builders.lines(spark, files), F.lit(None))
    assert _multiset(ingestion.raw_table(spark, ws), cols) == _multiset(expected, cols)


def test_split_in_cuts_equals_one_batch_split(spark, scratch):
    ws = Workspace(os.path.join(scratch, "ws"))
    from tests.test_cleanse_split import ODD_ROWS

    parts = [ODD_ROWS[:3], ODD_ROWS[3:7], ODD_ROWS[7:]]
    for i, part in enumerate(parts):
        storage.publish_batch(builders.raw(spark, part), ws.raw, i)
        ingestion.split(spark, ws)
    ingestion.split(spark, ws)
    everything = builders.raw(spark, ODD_ROWS)
    counts = {r["destination"]: r["rows"] for r in ingestion.split_counts(spark, ws).collect()}
    assert counts == {"cleansed": casting.cleanse(everything).count(), "cast_quarantine": casting.cast_failures(everything).count()}
    got = ingestion.cleansed_table(spark, ws).drop("date")
    assert rows_of_spark(got) == rows_of_spark(casting.cleanse(everything))


def _write_runs(spark, folder, runs):
    for rows in runs:
        builders.cleansed(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def _run(i):
    return dt.datetime(2026, 3, 1 + i, 10, 15, tzinfo=dt.timezone.utc)


def test_first_arrival_survives_a_restart(spark, scratch):
    src, out, cp = (os.path.join(scratch, n) for n in ("src", "out", "cp"))
    key = "2026-03-01 00:00:00"
    runs = [
        [(key, 1, 1.0, 10, 1.0, _run(0), "/a"), ("2026-03-01 00:10:00", 1, 1.0, 10, 1.0, _run(0), "/a")],
        [(key, 1, 9.0, 10, 9.0, _run(1), "/b"), ("2026-03-01 00:20:00", 1, 1.0, 10, 1.0, _run(1), "/b")],
        [(key, 1, 7.0, 10, 7.0, _run(2), "/c"), ("2026-03-01 00:20:00", 1, 3.0, 10, 3.0, _run(2), "/c")],
    ]
    _write_runs(spark, src, runs[:2])
    stateful.first_arrivals(spark, src, out, cp)
    _write_runs(spark, src, runs[2:])
    stateful.first_arrivals(spark, src, out, cp)
    got = storage.read_sink(spark, out, CLEANSED_SCHEMA).collect()
    assert len(got) == 3
    first = {r["timestamp"].minute: r["_source_file"] for r in got}
    assert first == {0: "/a", 10: "/a", 20: "/b"}


def test_first_arrival_is_the_earliest_of_many_runs_in_one_file(spark, scratch):
    src, out, cp = (os.path.join(scratch, n) for n in ("src", "out", "cp"))
    key = "2026-03-01 00:00:00"
    _write_runs(spark, src, [[(key, 1, 9.0, 10, 9.0, _run(i), f"/{i}") for i in (2, 0, 1)]])
    stateful.first_arrivals(spark, src, out, cp)
    _write_runs(spark, src, [[(key, 1, 1.0, 10, 1.0, _run(3), "/3"), (key, 2, 1.0, 10, 1.0, _run(3), "/3")]])
    for checkpoint in (cp, f"{cp}-new"):
        stateful.first_arrivals(spark, src, out, checkpoint)
    got = storage.read_batches(spark, out, CLEANSED_SCHEMA)
    assert sorted((r.turbine_id, r._source_file) for r in got.collect()) == [(1, "/0"), (2, "/3")]


def test_running_counts_take_late_rows(spark, scratch):
    src, log, cp = (os.path.join(scratch, n) for n in ("src", "log", "cp"))
    day1 = [("2026-03-01 00:00:00", 1, 1.0, 10, 1.0, _run(0), "/a")] * 3
    day2 = [("2026-03-02 00:00:00", 1, 1.0, 10, 1.0, _run(1), "/b")] * 2
    late = [("2026-03-01 05:00:00", 1, 1.0, 10, 1.0, _run(2), "/c")]
    _write_runs(spark, src, [day1, day2])
    stateful.turbine_day_counts(spark, src, log, cp)
    _write_runs(spark, src, [late])
    stateful.turbine_day_counts(spark, src, log, cp)
    got = {(r["date"].day): (r["rows"], r["last_ingested_at"]) for r in stateful.current_counts(spark, log).collect()}
    assert got[1][0] == 4 and got[2][0] == 2
    assert got[1][1] == _run(2).replace(tzinfo=None)


def test_running_counts_need_no_state_beside_their_log(spark, scratch):
    src, log, cp = (os.path.join(scratch, n) for n in ("src", "log", "cp"))
    rows = [("2026-03-01 00:00:00", 1, 1.0, 10, 1.0, _run(0), "/a"), ("2026-03-02 00:00:00", 1, 1.0, 10, 1.0, _run(1), "/b")]
    for expected in (1, 2):
        _write_runs(spark, src, [rows[:1]] if expected > 1 else [rows])
        for _ in range(2):
            stateful.turbine_day_counts(spark, src, log, cp, max_files_per_trigger=1)
            assert {r.date.day: r.rows for r in stateful.current_counts(spark, log).collect()} == {1: expected, 2: 1}
    # Only changed turbine-days are logged.
    assert storage.read_batches(spark, log, stateful.COUNTS_SCHEMA).count() == 3
    assert not os.path.exists(os.path.join(cp, "state"))
    # All rows are read and counted anew.
    _write_runs(spark, src, [rows])
    stateful.turbine_day_counts(spark, src, log, f"{cp}-new")
    assert {r.date.day: r.rows for r in stateful.current_counts(spark, log).collect()} == {1: 3, 2: 2}


def test_watermark_closes_hours_and_drops_late_rows(spark, scratch):
    src, out, cp = (os.path.join(scratch, n) for n in ("src", "out", "cp"))
    runs = [
        [("2026-03-10 01:00:00", 1, 1.0, 10, 1.0, _run(9), "/a"), ("2026-03-10 01:30:00", 1, 1.0, 10, 3.0, _run(9), "/a")],
        [("2026-03-12 05:00:00", 1, 1.0, 10, 1.0, _run(11), "/b"), ("2036-01-01 00:00:00", 1, 1.0, 10, 1.0, _run(11), "/b")],
        [("2026-03-12 07:00:00", 1, 1.0, 10, 1.0, _run(11), "/c")],
        [("2026-03-09 05:00:00", 1, 1.0, 10, 1.0, _run(12), "/d")],
        [("2026-03-14 05:00:00", 1, 1.0, 10, 1.0, _run(13), "/e")],
    ]
    _write_runs(spark, src, runs)
    stateful.hourly_power(spark, src, out, cp, "1 day", max_files_per_trigger=1)
    got = {(r["hour"].day, r["hour"].hour): r["readings"] for r in storage.read_sink(spark, out, stateful.HOURLY_SCHEMA).collect()}
    # Spark drops a row older than the watermark of the previous micro-batch; the
    # 2036 clock fault is left out before the watermark and closes nothing.
    assert got == {(10, 1): 2, (12, 5): 1, (12, 7): 1}


def test_state_has_few_partitions_whatever_the_session_shuffles_into(spark, scratch):
    src, out, cp = (os.path.join(scratch, n) for n in ("src", "out", "cp"))
    _write_runs(spark, src, [[(f"2026-03-{day} 01:00:00", 1, 1.0, 10, 1.0, _run(day - 1), "/a")] for day in (10, 12)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        stateful.hourly_power(spark, src, out, cp, "1 day", max_files_per_trigger=1)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len([p for p in os.listdir(os.path.join(cp, "state", "0")) if p.isdigit()]) == stateful.STATE_PARTITIONS
    assert [r.readings for r in storage.read_sink(spark, out, stateful.HOURLY_SCHEMA).collect()] == [1]


def test_lines_wait_for_a_header_that_lands_later(spark, scratch):
    ws = Workspace(os.path.join(scratch, "ws"))
    land = os.path.join(scratch, "landing")
    good, bad = _landed_file(1, 1, 6), _landed_file(1, 2, 6, "a,b,c")
    rows = builders.lines(spark, {"/l/1.csv": good, "/l/2.csv": bad}).collect()
    for part in ([r for r in rows if r.line_no > 5], [r for r in rows if r.line_no in (2, 3)], [r for r in rows if r.line_no == 1], [r for r in rows if r.line_no in (4, 5)]):
        spark.createDataFrame(part, builders.LANDING_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(land)
        ingestion.ingest(spark, land, ws, max_files_per_trigger=1)
    raw = ingestion.raw_table(spark, ws)
    expected = landing.readings_from_lines(builders.lines(spark, {"/l/1.csv": good}), F.lit(None))
    assert _multiset(raw, ["timestamp", "turbine_id", "power_output"]) == _multiset(expected, ["timestamp", "turbine_id", "power_output"])
    assert [r.file_path for r in ingestion.rejected_files(spark, ws).collect()] == ["/l/2.csv"]


def test_a_folder_of_csv_files_is_taken_in_file_by_file(spark, scratch):
    ws = Workspace(os.path.join(scratch, "ws"))
    land = os.path.join(scratch, "landing", "site")
    os.makedirs(land)
    files = {"1.csv": _landed_file(1, 1, 5), "2.csv": _landed_file(1, 2, 5, "a,b,c"), "3.csv": _landed_file(1, 3, 2) + ["x\ry,1,2,3,4", ""]}
    for name, lines in files.items():
        with open(os.path.join(land, name), "w", newline="") as f:
            f.write("\n".join(lines))
    ingestion.ingest(spark, os.path.dirname(land), ws, csv=True)
    ingestion.ingest(spark, os.path.dirname(land), ws, csv=True)
    raw = ingestion.raw_table(spark, ws).collect()
    assert len(raw) == 6 + 4 and {os.path.basename(r._source_file) for r in raw} == {"1.csv", "3.csv"}
    assert [r.timestamp for r in raw if "\r" in r.timestamp] == ["x\ry"]
    assert [os.path.basename(r.file_path) for r in ingestion.rejected_files(spark, ws).collect()] == ["2.csv"]


def test_each_run_is_later_than_the_rows_it_finds(spark, scratch):
    ws = Workspace(os.path.join(scratch, "ws"))
    ahead = dt.datetime(2099, 1, 1, tzinfo=dt.timezone.utc)
    land = os.path.join(scratch, "landing")
    _land(spark, land, {"/l/1.csv": _landed_file(1, 1, 2)})
    ingestion.ingest(spark, land, ws, ingested_at=ahead)
    _land(spark, land, {"/l/2.csv": _landed_file(1, 2, 2)})
    assert ingestion.ingest(spark, land, ws) == ahead + dt.timedelta(microseconds=1)


def _lose_checkpoint(ws):
    """As when the folder of the stream's progress is gone."""
    os.rename(ws.checkpoint("ingest"), ws.checkpoint("lost"))


def _write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("\n".join(lines))


@pytest.mark.parametrize("csv", [True, False])
def test_no_file_is_lost_or_repeated_without_the_checkpoint(spark, scratch, csv):
    ws = Workspace(os.path.join(scratch, "ws"))
    land = os.path.join(scratch, "landing area")
    expected = {}
    for n in range(1, 5):
        name = f"{n}.csv"
        expected[name] = n + 1
        if csv:
            _write_csv(land, name, _landed_file(n, n, n))
        else:
            _land(spark, land, {f"/l/{name}": _landed_file(n, n, n)})
        if n in (2, 3):
            _lose_checkpoint(ws) if n == 2 else os.rename(ws.checkpoint("ingest"), ws.checkpoint("lost again"))
        ingestion.ingest(spark, land, ws, csv=csv)
        rows = ingestion.raw_table(spark, ws).collect()
        assert Counter(os.path.basename(r._source_file) for r in rows) == expected
        assert len({r._ingested_at for r in rows}) == n


def test_a_batch_cut_short_is_finished_without_the_checkpoint(spark, scratch):
    ws = Workspace(os.path.join(scratch, "ws"))
    land = os.path.join(scratch, "landing")
    _write_csv(land, "1.csv", _landed_file(1, 1, 3))
    ingestion.ingest(spark, land, ws, csv=True)
    _write_csv(land, "2.csv", _landed_file(2, 2, 5))
    _write_csv(land, "3.csv", _landed_file(2, 2, 5, "a,b,c"))
    ingestion.ingest(spark, land, ws, csv=True)
    # As if the run had stopped just before it published the second batch's raw rows.
    os.rename(storage.batch_path(ws.raw, 1), os.path.join(scratch, "unpublished"))
    _lose_checkpoint(ws)
    _write_csv(land, "4.csv", _landed_file(3, 3, 1))
    ingestion.ingest(spark, land, ws, csv=True)
    names = Counter(os.path.basename(r._source_file) for r in ingestion.raw_table(spark, ws).collect())
    assert names == {"1.csv": 4, "2.csv": 6, "4.csv": 2}
    assert ingestion.rejected_files(spark, ws).count() == 1


def test_rows_stored_by_others_do_not_hide_new_files(spark, scratch):
    ws = Workspace(os.path.join(scratch, "ws"))
    for batch in range(3):
        storage.publish_batch(builders.raw(spark, [("a", "b", "c", "d", "e")]), ws.raw, batch)
    _write_csv(os.path.join(scratch, "l"), "1.csv", _landed_file(1, 1, 3))
    ingestion.ingest(spark, os.path.join(scratch, "l"), ws, csv=True)
    assert ingestion.raw_table(spark, ws).count() == 7


def test_a_large_file_is_read_in_parts(spark, scratch):
    ws = Workspace(os.path.join(scratch, "ws"))
    land = os.path.join(scratch, "landing")
    _write_csv(land, "1.csv", [GOOD, *(f"{i},1,2,3,{GOOD}" for i in range(20_000))])
    _write_csv(land, "2.csv", ["a,b", *["1,2"] * 20_000])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        ingestion.ingest(spark, land, ws, csv=True)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    raw = ingestion.raw_table(spark, ws)
    assert raw.count() == raw.select("timestamp").distinct().count() == 20_000
    assert [r.problem for r in ingestion.rejected_files(spark, ws).collect()] == ["missing_columns"]


def test_latest_readings_take_no_late_row_and_outlive_the_checkpoint(spark, scratch):
    src, table = (os.path.join(scratch, n) for n in ("src", "latest"))
    first = [
        ("2026-03-02 05:00:00", 1, 1.0, 10, 5.0, _run(3), "/b"),
        ("2026-03-02 05:00:00", 1, 1.0, 10, 4.0, _run(2), "/c"),  # sent earlier: preferred
        ("2036-01-01 00:00:00", 1, 1.0, 10, 9.0, _run(3), "/b"),  # a clock fault
        ("2026-03-02 06:00:00", 1, 1.0, 400, 9.0, _run(3), "/b"),  # out of bounds
        ("2026-03-01 05:00:00", 2, 1.0, 10, 7.0, _run(3), "/b"),
    ]
    late_and_new = [("2026-03-01 05:00:00", 1, 1.0, 10, 1.0, _run(4), "/d"), ("2026-03-03 05:00:00", 2, 1.0, 10, 8.0, _run(4), "/d")]
    _write_runs(spark, src, [first])
    stateful.latest_readings(spark, src, table, os.path.join(scratch, "cp"))
    assert {r.turbine_id: r.power_output for r in stateful.latest_table(spark, table).collect()} == {1: 4.0, 2: 7.0}
    _write_runs(spark, src, [late_and_new])
    for checkpoint in ("cp", "another"):
        stateful.latest_readings(spark, src, table, os.path.join(scratch, checkpoint), max_files_per_trigger=1)
        assert {r.turbine_id: r.power_output for r in stateful.latest_table(spark, table).collect()} == {1: 4.0, 2: 8.0}


def test_only_latest_timestamps_are_compared_by_preference(spark, monkeypatch):
    compared = []
    whole = stateful.duplicates.dedupe
    monkeypatch.setattr(stateful.duplicates, "dedupe", lambda rows, *a: compared.append(rows.count()) or whole(rows, *a))
    rows = [(f"2026-03-01 00:{m:02d}:00", t, 1.0, 10, float(m), _run(0), f) for m in range(50) for t in (1, 2) for f in ("/b", "/a")]
    got = stateful._keep_latest(builders.cleansed(spark, rows)).collect()
    assert sorted((r.turbine_id, r.power_output, r._source_file) for r in got) == [(1, 49.0, "/a"), (2, 49.0, "/a")]
    assert compared == [4]
