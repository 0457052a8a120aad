"""Upload sessions and overdue uploads: the same result for any order of arrival, and reports while the streams run."""

from datetime import datetime, timedelta
from itertools import permutations

from landfall.streaming import uploads as u
from landfall.streaming.sinks import BatchTable

START = datetime(2026, 1, 1)
UPLOADS = "object_id long, bucket string, object_key string, uploaded_at timestamp, uploader string"
DROPS = "drop_id long, object_id long, file_name string, dropped_at timestamp"


def _at(hours, micros=0):
    return START + timedelta(hours=hours, microseconds=micros)


def _arrive(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(schema).parquet(folder)


def test_sessions_join_when_the_upload_between_arrives_last(spark, work):
    rows = [(1, "b", "k", _at(0), "x"), (2, "b", "k", _at(48), "x"), (3, "b", "k", _at(24), "x"),
            (4, "b", "k", _at(72, 1), "x"), (5, "b", "k", _at(0), None), (6, "b", "k", _at(1), None)]
    records = spark.createDataFrame([(1,), (1,), (3,), (5,)], "object_id long")
    joined = {("x", _at(0), _at(48), 3, 3), ("x", _at(72, 1), _at(72, 1), 1, 0), (None, _at(0), _at(1), 2, 1)}
    for n, order in enumerate([[0, 1, 3, 4, 5, 2], [5, 3, 2, 1, 0, 4]]):
        out = BatchTable(spark, f"{work}/{n}/out", u.SESSIONS_DDL)
        for wave in (order[:5], order[5:]):  # stopped and resumed between the waves
            u.run_session_stream(_arrive(spark, f"{work}/{n}/in", [rows[i] for i in wave], UPLOADS), records, f"{work}/{n}/checkpoint", out)
            if not n and len(wave) == 5:
                assert u.current_sessions(out).where("uploader = 'x'").count() == 3
        assert {tuple(r) for r in u.current_sessions(out).collect()} == joined


def test_overdue_reports(spark, work):
    landed = [(i, "b", f"k{i}", _at(0), "x") for i in range(1, 6)]
    waves = [
        [(1, 1, "in-time.csv", _at(24)), (2, 2, "late.csv", _at(24, 1)), (3, 3, "_hidden.csv", _at(2))],
        [(4, 4, "told-late.csv", _at(3)), (4, 4, "told-late.csv", _at(3)), (5, 9, "of-no-object.csv", _at(5))],
        [(6, 2, "again.csv", _at(90))],
    ]
    for n, order in enumerate(permutations(range(3))):
        if n not in (0, 3, 5):
            continue
        deliveries = BatchTable(spark, f"{work}/{n}/deliveries", u.DELIVERIES_DDL)
        reports = BatchTable(spark, f"{work}/{n}/reports", u.REPORTS_DDL)
        standing = []
        for k in order:
            uploads = _arrive(spark, f"{work}/{n}/uploads", landed if k == order[0] else [], UPLOADS)
            u.run_overdue_stream(uploads, _arrive(spark, f"{work}/{n}/drops", waves[k], DROPS), f"{work}/{n}/checkpoint", deliveries, reports)
            standing.append(sorted(r.object_id for r in u.standing_reports(deliveries, reports).collect()))
        if order == (0, 1, 2):
            assert standing == [[2, 3, 4, 5], [2, 3, 5], [2, 3, 5]]  # the log shows object 4's drop only later
        assert {tuple(r) for r in u.standing_reports(deliveries, reports).collect()} == {(i, "b", f"k{i}", _at(0), _at(24)) for i in (2, 3, 5)}
        ids = [r.object_id for r in reports.read().collect()]
        assert len(ids) == len(set(ids))
