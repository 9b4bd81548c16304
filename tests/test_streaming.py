"""Streaming jobs fed in steps, with restarts, end equal to the batch queries.

Each source table is cut into files by row order; the first files are offered,
the job runs to the end of its input and stops, the rest arrive, and the job is
started again on the same checkpoint. A final restart with no new files must change
nothing.
"""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.oracle_compare import spark_rows
from velotide.plans import demand, flows, inputs, occupancy, trips, weather
from velotide.streaming import jobs


class Arrivals:
    """A source table cut into files of consecutive rows, written into the watched
    folder only when they arrive."""

    def __init__(self, src: str, folder: str, parts: int):
        self.table = pq.read_table(src)
        self.folder = folder
        self.parts = parts
        self.step = -(-self.table.num_rows // parts)
        os.makedirs(folder, exist_ok=True)

    def arrive(self, parts: range) -> None:
        for i in parts:
            pq.write_table(self.table.slice(i * self.step, self.step),
                           os.path.join(self.folder, f"part-{i}.parquet"))


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def sources(base, tmp_path):
    def make(name: str, parts: int = 3) -> Arrivals:
        return Arrivals(os.path.join(base, f"{name}.parquet"), str(tmp_path / name), parts)
    return make


def _run_in_steps(start, arrivals: list[tuple[Arrivals, int]]) -> None:
    """Offer the first ``n`` files of each source, run; offer the rest, run again;
    run once more with nothing new."""
    for a, n in arrivals:
        a.arrive(range(n))
    jobs.await_all(start())
    for a, n in arrivals:
        a.arrive(range(n, a.parts))
    jobs.await_all(start())
    jobs.await_all(start())


def _same(streamed, batch) -> None:
    """Equal rows over the streamed table's columns."""
    cols = streamed.columns
    assert spark_rows(streamed, 6) == spark_rows(batch.select(cols), 6)


def test_trip_ingest_restarts(spark, base, sources, tmp_path):
    rec, lin = sources("trip_records"), sources("trip_file_lines")
    out = str(tmp_path / "out")
    _run_in_steps(lambda: jobs.start_trip_ingest(spark, rec.folder, lin.folder, out),
                  [(rec, 1), (lin, 2)])
    _same(jobs.trip_result(spark, out), trips.ingest_trips(spark, base))
    rejects = jobs.reject_result(spark, out)
    _same(rejects, trips.legacy_line_rejects(spark, base))


def test_snapshot_ingest_restarts(spark, base, sources, tmp_path):
    src = sources("dock_readings")
    out = str(tmp_path / "out")
    _run_in_steps(lambda: jobs.start_snapshot_ingest(spark, src.folder, out), [(src, 1)])
    _same(jobs.snapshot_result(spark, out), occupancy.ingest_snapshots(spark, base))


def test_weather_ingest_keeps_first_row(spark, base, sources, tmp_path):
    src = sources("weather_obs")
    out = str(tmp_path / "out")
    _run_in_steps(lambda: jobs.start_weather_ingest(spark, src.folder, out), [(src, 1)])
    _same(jobs.weather_result(spark, out), weather.ingest_weather(spark, base))


def test_demand_counts_sum_across_batches(spark, base, sources, tmp_path):
    rec, lin = sources("trip_records"), sources("trip_file_lines")
    out = str(tmp_path / "out")
    _run_in_steps(lambda: jobs.start_demand_counts(spark, rec.folder, lin.folder, out),
                  [(rec, 1), (lin, 1)])
    expected = demand.demand_bucket_counts(spark, base).drop("month", "day", "weekday", "hour")
    _same(jobs.demand_result(spark, out), expected)


def test_flow_counts_update_bins(spark, base, sources, tmp_path):
    rec, lin = sources("trip_records"), sources("trip_file_lines")
    out = str(tmp_path / "out")
    cat = inputs.feed_catalogue(spark, base).select("provider", "station_key")
    _run_in_steps(lambda: jobs.start_flow_counts(spark, rec.folder, lin.folder, cat, out),
                  [(rec, 2), (lin, 1)])
    expected = flows.flow_station_bins(spark, base).drop("date")
    _same(jobs.flow_result(spark, out), expected)


def test_occupancy_changes_with_late_readings(spark, base, sources, tmp_path):
    src = sources("dock_readings", parts=4)
    out = str(tmp_path / "out")
    cat = inputs.history_catalogue(spark, base)
    _run_in_steps(lambda: jobs.start_occupancy_changes(spark, src.folder, cat, out), [(src, 2)])
    got = jobs.occupancy_result(spark, out)
    _same(got, occupancy.occupancy_changes(spark, base))


def test_logs_compact_without_changing_results(spark, tmp_path):
    from velotide.streaming.sinks import GroupReplaceLog, UpsertLog

    upserts = UpsertLog(str(tmp_path / "upserts"), ["k"], compact_every=2)
    groups = GroupReplaceLog(str(tmp_path / "groups"), ["g"], compact_every=2)
    want_up: dict[str, int] = {}
    want_groups: dict[str, list[int]] = {}
    for batch_id in range(7):
        rows = [(f"k{(batch_id * 3 + j) % 5}", batch_id * 10 + j) for j in range(3)]
        upserts.append(spark.createDataFrame(rows, "k string, v int"), batch_id)
        want_up.update(dict(rows))
        g = f"g{batch_id % 3}"
        values = list(range(batch_id % 2))  # some recomputed groups end up empty
        groups.write_groups(spark.createDataFrame([(g, v) for v in values], "g string, v int"),
                            spark.createDataFrame([(g,)], "g string"), batch_id)
        want_groups[g] = values
        got_up = {r["k"]: r["v"] for r in upserts.read(spark).collect()}
        assert got_up == want_up
        got_groups: dict[str, list[int]] = {}
        for r in groups.read(spark).collect():
            got_groups.setdefault(r["g"], []).append(r["v"])
        assert got_groups == {k: v for k, v in want_groups.items() if v}
    assert os.path.isdir(str(tmp_path / "upserts_compacted"))


def test_streams_read_any_path_that_spark_reads(spark, base, tmp_path):
    """A single file, a folder, and both as URIs."""
    table = os.path.join(base, "system_summary.parquet")
    folder = str(tmp_path / "summary files")
    spark.read.parquet(table).repartition(2).write.parquet(folder)
    want = spark.read.parquet(table).count()
    for n, source in enumerate((table, f"file://{table}", folder, f"file://{folder}")):
        out, marks = str(tmp_path / f"out{n}"), str(tmp_path / f"marks{n}")
        jobs.await_all([jobs.read_stream(spark, source).writeStream.format("parquet")
                        .option("checkpointLocation", marks).trigger(availableNow=True).start(out)])
        assert spark.read.parquet(out).count() == want


def test_counts_keep_no_running_state(spark, base, sources, tmp_path):
    """Neither the rides seen nor the totals are held in executors between batches."""
    rec, lin = sources("trip_records", parts=1), sources("trip_file_lines", parts=1)
    rec.arrive(range(1))
    lin.arrive(range(1))
    cat = inputs.feed_catalogue(spark, base).select("provider", "station_key")
    started = [*jobs.start_demand_counts(spark, rec.folder, lin.folder, str(tmp_path / "demand")),
               *jobs.start_flow_counts(spark, rec.folder, lin.folder, cat, str(tmp_path / "flows"))]
    jobs.await_all(started)
    assert all(q.recentProgress and not p.stateOperators for q in started for p in q.recentProgress)


def test_first_log_keeps_each_key_once(spark, tmp_path):
    from velotide.streaming.sinks import FirstLog, SumLog

    rides = FirstLog(str(tmp_path / "rides"), "k")
    sums = SumLog(str(tmp_path / "sums"), ["g"], compact_every=2)
    batches = [["a", "b", "b", None], ["b", "c", None], ["d", "a"]]
    for i in (0, 1, 1, 2, 2):  # batches 1 and 2 are replayed
        rows = spark.createDataFrame([(k, "x") for k in batches[i]], "k string, g string")
        sums.append(rides.add(rows, i).groupBy("g").count(), i)
    assert sorted(str(r.k) for r in spark.read.parquet(rides.path).collect()) == ["None", "a", "b", "c", "d"]
    assert [tuple(r) for r in sums.read(spark).collect()] == [("x", 5)]
