"""Edges of windows, gaps, paths and quoted text, with the expected rows written out.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from ledgerlens.config import ReportConfig
from ledgerlens.functions.sql_text import selects_all_columns
from ledgerlens.operators.quantiles import lower_median
from ledgerlens.plans.capacity import peak_in_use, slot_usage_by_project_hour
from ledgerlens.plans.data_freshness import failed_write_impact, overdue_table_updates
from ledgerlens.plans.recommendations import recommendation_effect
from ledgerlens.schemas import schema_of
from ledgerlens.sources.live_views import install_live_reports
from ledgerlens.sources.publish import build_reports
from ledgerlens.sources.tables import METADATA_TABLES, table_path

T0 = dt.datetime(2024, 6, 1, 12, tzinfo=dt.timezone.utc)
DAY, MICRO, HOUR = dt.timedelta(days=1), dt.timedelta(microseconds=1), dt.timedelta(hours=1)
JOB = {"project_id": "p", "region": "us", "state": "DONE", "priority": "BATCH", "job_type": "QUERY", "cache_hit": False,
       "creation_time": T0, "total_bytes_billed": 1}


def _table(name):
    return dict(zip(("project_id", "dataset_id", "table_id"), ("p", "d", name)))


def _rows(spark, table, rows):
    schema = schema_of(table)
    return spark.createDataFrame([dict.fromkeys(schema.fieldNames()) | r for r in rows], schema)


def _jobs(spark, rows):
    return _rows(spark, "jobs", [JOB | {"job_id": f"j{i}"} | r for i, r in enumerate(rows)])


def test_effect_windows_are_exact_to_the_microsecond(spark):
    applied = _rows(spark, "recommendations", [{
        "recommendation_id": "r", "subtype": "PARTITION", "state": "SUCCEEDED", "last_updated_time": T0,
        "target_resources": ["//w/projects/p/datasets/d/tables/t"] * 2 + ["//w/projects/p"]}])
    times = [T0 - 30 * DAY - MICRO, T0 - 30 * DAY, T0 - MICRO, T0, T0 + 30 * DAY - MICRO, T0 + 30 * DAY]
    reads = [{"creation_time": t, "total_bytes_billed": 10**i, "referenced_tables": [_table("t")] * 2} for i, t in enumerate(times)]
    jobs = _jobs(spark, [*reads, reads[3] | {"job_id": "j3", "total_bytes_billed": 5000}])
    row, = recommendation_effect(applied, jobs).collect()
    assert tuple(row)[5:] == (2, 2, 55.0, 7500.0, 100.0 * (7500 - 55) / 55)
    unread, = recommendation_effect(applied, jobs.limit(0)).collect()
    assert tuple(unread)[5:] == (0, 0, None, None, None)


def test_only_the_latest_write_breaks_a_table(spark):
    failed = {"error_result": {"reason": None, "message": None}}
    jobs = _jobs(spark, [
        {"destination_table": _table("old"), **failed}, {"destination_table": _table("old"), "creation_time": T0 + MICRO},
        {"destination_table": _table("tied"), **failed}, {"destination_table": _table("tied")},
        {"destination_table": _table("bad")}, {"destination_table": _table("bad"), "creation_time": T0 + MICRO, **failed},
        {"destination_table": _table("next"), "referenced_tables": [_table("bad"), _table("old")]},
    ])
    assert set(map(tuple, failed_write_impact(jobs).select("table", "broken", "hops", "nearest_broken").collect())) == {
        ("p.d.bad", True, 0, "p.d.bad"), ("p.d.next", False, 1, "p.d.bad")}


@pytest.mark.parametrize("values", [[5], [1, 9], [3, 3, 1], [0, 7, 7, 7_000_000_000_000], [*range(5000, 0, -1)], [8_000_001, 8_000_000, 8_000_003]])
def test_lower_median(spark, values):
    table = spark.createDataFrame([("k", "a", v) for v in values] + [("k", "b", 2)], "x string, y string, v long")
    found = {r["y"]: r["v"] for r in lower_median(table, ["x", "y"], "v").collect()}
    assert found == {"a": sorted(values)[(len(values) - 1) // 2], "b": 2}


def test_overdue_updates_count_distinct_times(spark):
    """Gaps of 1, 1, 30 and 50 hours, one of them over midnight: usual are 1 hour, so 3 hours are too long."""
    storage = _rows(spark, "table_storage", [{"project_id": "p", "table_schema": "d", "table_name": n, "region": "us", "deleted": False} for n in "ab"])
    ends = [T0 + h * HOUR for h in (0, 1, 2, 32, 82)]
    writes = [{"destination_table": _table(n), "end_time": e, "job_type": "LOAD"} for n, times in (("a", ends), ("b", ends[:4])) for e in times * 2]
    last = ends[-1]

    def found(after):
        as_of = (last + after).strftime("%Y-%m-%d %H:%M:%S.%f")
        return [tuple(r)[2:4] + tuple(r)[5:] for r in overdue_table_updates(storage, _jobs(spark, writes), ReportConfig(as_of=as_of)).collect()]

    assert found(3 * HOUR) == []
    assert found(3 * HOUR + MICRO) == [("a", 5, 1.0, pytest.approx(3.0))]


def test_overdue_updates_leave_no_sorts_to_one_plan(spark, capsys):
    """Each step is saved, so no task of the result holds the sorts of all steps at once."""
    storage = _rows(spark, "table_storage", [{"project_id": "p", "table_schema": "d", "table_name": "a", "region": "us", "deleted": False}])
    jobs = _jobs(spark, [{"destination_table": _table("a"), "end_time": T0, "job_type": "LOAD"}])
    overdue_table_updates(storage, jobs).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Sort" not in plan and "Window" not in plan


def test_slot_time_is_conserved_and_neighbours_do_not_overlap(spark):
    runs = [(T0, T0 + 2.5 * HOUR, 9_000_000), (T0 + 2.5 * HOUR, T0 + 3 * HOUR, 9_000_000), (T0, T0, 5), (T0, T0 + HOUR, 0)]
    jobs = _jobs(spark, [{"start_time": s, "end_time": e} for s, e, _ in runs] + [{"job_id": "j0", "start_time": T0, "end_time": T0 + HOUR}])
    slots = spark.createDataFrame([(f"j{i}", "p", ms) for i, (_, _, ms) in enumerate(runs)], schema_of("job_slots"))
    rows = slot_usage_by_project_hour(jobs, slots).orderBy("hour").collect()
    assert [(r["avg_slots"], r["peak_slots"]) for r in rows] == [pytest.approx(x) for x in ((1, 1), (1, 1), (3, 5))]
    assert sum(r["avg_slots"] for r in rows) * 3_600_000 == pytest.approx(18_000_000)


def test_peak_spans_slices(spark):
    minute = 60_000_000
    changes = [("p", 0, 2), ("p", minute, 3), ("p", minute, -2), ("p", 2 * minute, 2), ("p", 3 * minute, -5), ("q", 5, 1)]
    found = peak_in_use(spark.createDataFrame(changes, "k string, at long, delta int"), ["k"]).collect()
    assert sorted(map(tuple, found)) == [("p", 5), ("q", 1)]


STAR = {
    "select * from t": True, "SELECT\n*": True, "select distinct*from t": True, "Select /* x */ all -- y\n * from t": True,
    "select 1; select # *\n *": True, "select '--' , x; (select * from t)": True, r"select 'it\'s', (select * from t)": True,
    "select count(*) from t": False, "select a, * from t": False, "select t.* from t": False, "preselect * 2": False,
    "select 'select * from t'": False, "-- select *\nselect a": False, "select `select *`": False, "select a /* select *": False,
    r"select 'a\' select * from t": False, "select 'a' * 2": False, "select a # select *": False, 'select "select *': False,
    "select /* ' */ * from t": True, "select 'x' /* * */ * 2": False, "": False, None: None,
    "select '" + r"\'x" * 300_000 + "' , (select * from t)": True, "/" + "* *" * 300_000 + "*/ select *": True,
    "'" * 600_001 + "select *": False,
}


def test_select_star_outside_comments_and_quotes(spark):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(STAR)], "i int, text string")
    found = {r["i"]: r["star"] for r in texts.select("i", selects_all_columns(F.col("text")).alias("star")).collect()}
    assert [found[i] for i in range(len(STAR))] == list(STAR.values())


@pytest.mark.parametrize("scope", ["ORGANIZATION", "PROJECT"])
def test_live_views_equal_the_reports_and_follow_the_tables(spark, sf001, scope):
    from ledgerlens.sources.ingest import publish_version
    from ledgerlens.sources.tables import read_jobs, read_table

    project = read_jobs(spark, sf001).groupBy("project_id").count().orderBy(F.desc("count")).first()[0]
    config = ReportConfig(scope=scope, project=project)
    space = f"live_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {space}")
    where = spark.catalog.getDatabase(space).locationUri
    stored = {t: f"{space}.{t}" for t in METADATA_TABLES}
    for table, name in stored.items():
        publish_version(read_table(spark, sf001, table).limit(0), name, f"{where}/first/{table}")
    names = install_live_reports(spark, stored, space, config)
    assert names == install_live_reports(spark, stored, space, config)
    assert [spark.table(n).count() for n in names] == [0] * 4
    for table, name in stored.items():
        spark.read.schema(schema_of(table)).parquet(table_path(sf001, table)).write.insertInto(name)
    for name, report in zip(names, build_reports(spark, sf001, config).values()):
        view = spark.table(name)
        assert view.columns == report.columns
        assert view.count() == report.count() > 0
        assert view.exceptAll(report).isEmpty()
