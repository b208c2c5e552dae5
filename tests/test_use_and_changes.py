"""Used and unused data and changes of cost, on made-up jobs with written-out results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions.sql_text import filtered_columns
from ledgerlens.plans.cost_changes import cost_change_drivers, monthly_team_bill, query_regressions
from ledgerlens.plans.query_texts import partition_column_advice
from ledgerlens.plans.storage_summaries import dataset_settings
from ledgerlens.plans.table_use import dead_pipelines, tables_read_together, unused_refreshes
from ledgerlens.schemas import schema_of

T0 = dt.datetime(2024, 6, 1, 23, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)
TIB = 2**40
JOB = {"project_id": "p", "region": "us", "state": "DONE", "priority": "BATCH", "job_type": "QUERY", "query": "SELECT 1", "cache_hit": False,
       "creation_time": T0, "start_time": T0, "end_time": T0, "total_bytes_billed": TIB}


def _table(name, dataset="d"):
    return {"project_id": "p", "dataset_id": dataset, "table_id": name}


def _rows(spark, table, rows):
    schema = schema_of(table)
    return spark.createDataFrame([dict.fromkeys(schema.fieldNames()) | r for r in rows], schema)


def _jobs(spark, rows):
    return _rows(spark, "jobs", [JOB | {"job_id": f"j{i}"} | r for i, r in enumerate(rows)])


def _flow(source, target, **more):
    return {"referenced_tables": [_table(source)], "destination_table": target and _table(target)} | more


def test_only_a_path_to_a_reader_keeps_a_table_in_use(spark):
    jobs = _jobs(spark, [
        _flow("a", "b"), _flow("b", "c"), _flow("c", None),  # read at the end of the chain
        _flow("x", "y"), _flow("y", "x"), _flow("x", "z", job_type="LOAD"),  # a cycle that nobody reads
        {"destination_table": _table("a")}, _flow("z", "z") | {"destination_table": _table("tmp", "_anon"), "state": "RUNNING"},
    ])
    storage = _rows(spark, "table_storage", [
        {"project_id": "p", "table_schema": "d", "table_name": "x", "region": "us", "creation_time": T0, "deleted": False,
         "table_type": "BASE TABLE", "active_logical_bytes": 2**30 * 100, "long_term_logical_bytes": 0}])
    found = dead_pipelines(storage, _rows(spark, "dataset_options", []), jobs.unionByName(jobs))
    assert {tuple(r)[:2] + tuple(r)[3:] for r in found.collect()} == {
        ("p.d.x", 1, 2, 6.25, 2.0), ("p.d.y", 1, 1, 6.25, 0.0), ("p.d.z", 1, 0, 0.0, 0.0)}


def test_refreshes_are_used_from_their_end_until_the_next(spark):
    ends = [T0 + i * HOUR for i in range(6)]  # over midnight
    writes = [{"destination_table": _table("t"), "end_time": end, "total_bytes_billed": TIB * 2**i} for i, end in enumerate(ends)]
    reads = [_flow("t", None, creation_time=at) for at in (T0 - HOUR, ends[1], ends[3] - dt.timedelta(microseconds=1), ends[5])]
    own = _flow("t", "t", creation_time=ends[4], end_time=None)
    found, = unused_refreshes(_jobs(spark, [*writes, *reads, own])).collect()
    assert tuple(found)[3:] == (5, 3, 6.25 * 31, 6.25 * (1 + 8 + 16))


def test_pairs_count_jobs_once(spark):
    both = {"referenced_tables": [_table("b"), _table("a"), _table("b"), _table(None)]}
    jobs = _jobs(spark, [both, both, {"referenced_tables": [_table("a")]}, {"referenced_tables": [_table("c")]}, both | {"job_id": "j0", "total_bytes_billed": None},
                         {"job_id": "j2", "referenced_tables": [_table("b")]}])
    found, = tables_read_together(jobs).collect()
    assert tuple(found) == ("p.d.a", "p.d.b", 3, 3, 3, 3 * 4 / 9, 18.75)
    assert tables_read_together(jobs, least_jobs=4).isEmpty() and tables_read_together(jobs.limit(0)).isEmpty()


def _shape(name):
    return {"query_info": {"query_hashes": {"normalized_literals": name}}}


def test_cost_changes_add_up(spark):
    may, june, august = (dt.datetime(2024, m, 3, tzinfo=dt.timezone.utc) for m in (5, 6, 8))
    runs = [(may, "same", 1), (june, "same", 3), (june, "same", 3), (may, "old", 2), (june, "new", 4), (may, None, 1), (june, None, 9), (august, "new", 1)]
    jobs = _jobs(spark, [{"creation_time": at, "total_bytes_billed": tib * TIB} | _shape(s) for at, s, tib in runs])
    found, = cost_change_drivers(jobs).collect()
    assert tuple(found)[1:] == (dt.date(2024, 6, 1), 15 * 6.25, 4 * 6.25, -2 * 6.25, 6.25, (4 + 8) * 6.25, "same")
    slower = query_regressions(jobs, least_runs=1).collect()
    assert [(r["query_hash"], r["runs"], r["prev_mean_bytes"], r["costlier"], r["slower"]) for r in slower] == [("same", 2, TIB, True, False)]


def test_team_bill_loses_no_cost(spark):
    labels = [{"key": "team", "value": None}, {"key": "team", "value": ""}, {"key": "team", "value": "b"}]
    jobs = _jobs(spark, [{"labels": labels}, {"labels": None}, {"labels": labels[2:], "creation_time": T0 + 30 * 24 * HOUR}])
    table = {"project_id": "p", "region": "us", "creation_time": T0, "deleted": False, "active_logical_bytes": 2**30 * 50, "long_term_logical_bytes": 0}
    storage = _rows(spark, "table_storage", [table | {"table_schema": d, "table_name": "t"} for d in ("d", "other")])
    options = _rows(spark, "dataset_options", [{"catalog_name": "p", "schema_name": "d", "option_name": "labels", "option_value": '[STRUCT("team", "b")]', "region": "us"}])
    found = monthly_team_bill(storage, options, dataset_settings(options), jobs)
    assert {tuple(r) for r in found.collect()} == {("", 1, 0, 6.25, 0.0, 6.25), (None, 1, 1, 6.25, 1.0, 7.25), ("b", 0, 1, 0.0, 1.0, 1.0)}


def test_filtered_columns(spark):
    texts = {
        "SELECT a = 1 FROM t WHERE Day >= '2024' AND t.x IN (1, 2) OR `y` = -3 GROUP BY b HAVING c > 1": {"day", "x", "y"},
        "select * from t where u = v and é like 'w = 1' and z between ? and 2 and d = current_date() -- and e = 1": {"é", "z", "d"},
        "SELECT 1": set(),
    }
    for text, columns in texts.items():
        assert set(spark.range(1).select(filtered_columns(F.lit(text))).first()[0]) == columns


def test_partition_columns_are_ranked_by_cost(spark):
    table = {"project_id": "p", "table_schema": "d", "region": "us", "creation_time": T0, "deleted": False, "total_logical_bytes": 2**40}
    storage = _rows(spark, "table_storage", [table | {"table_name": "t", "total_partitions": 0}, table | {"table_name": "u", "total_partitions": 9}])
    texts = [("t", "SELECT 1 FROM t WHERE a = 1 AND b = 2"), ("t", "SELECT 1 FROM t WHERE b > 2 OR B < 1"), ("u", "SELECT 1 FROM u WHERE c = 1")]
    jobs = _jobs(spark, [{"query": q, "referenced_tables": [_table(t)] * 2} for t, q in texts])
    assert [tuple(r)[2:] for r in partition_column_advice(storage, jobs).orderBy("rank").collect()] == [("t", "b", 2, 12.5, 1), ("t", "a", 1, 6.25, 2)]
