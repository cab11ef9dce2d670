"""Streaming jobs end in the same state as their batch counterparts, and restarts add nothing."""

import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import brute
import pyarrow.parquet as pq
import pytest

from nestflow.plans import indexes
from nestflow.streaming import credits as cs


def bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_stream_credit_edges_restart(spark, tables_dir, tmp_path):
    out = str(tmp_path / "edges")
    first = bag(cs.stream_credit_edges(spark, tables_dir, out))
    assert first == bag(indexes.credit_edges(spark, tables_dir))
    again = bag(cs.stream_credit_edges(spark, tables_dir, out))
    assert again == first
    quarantine = spark.read.parquet(f"{out}/quarantine")
    credits = brute.load(tables_dir, "credits")
    bad = sum(1 for r in credits if brute.people(r["cast"]) is None or brute.people(r["crew"]) is None)
    assert quarantine.count() == bad


def test_stream_person_movies(spark, tables_dir, tmp_path):
    got = bag(cs.stream_person_movies(spark, tables_dir, str(tmp_path / "pm")))
    assert got == bag(indexes.person_movies(spark, tables_dir))


def utc(x):
    return x.replace(tzinfo=timezone.utc) if isinstance(x, datetime) and x.tzinfo is None else x


def hour(ts):
    return ts.astimezone(timezone.utc).replace(minute=0, second=0, microsecond=0)


def test_credits_landed_per_hour(spark, tables_dir, tmp_path):
    per = defaultdict(lambda: [0, set(), 0])
    for r in brute.load(tables_dir, "credits"):
        h = per[hour(r["landed_at"])]
        h[0] += 1
        h[1].add(r["movie_id"])
        h[2] += brute.people(r["cast"]) is None or brute.people(r["crew"]) is None
    want = {h: (v[0], len(v[1]), v[2]) for h, v in per.items()}
    got = [
        (utc(r.window_start), (r.rows, r.movies, r.dropped))
        for r in cs.credits_landed_per_hour(spark, tables_dir, str(tmp_path / "lph")).collect()
    ]
    assert len(got) == len(want)
    assert dict(got) == want


@pytest.mark.parametrize("batch_bytes", [1, 1 << 30])
def test_late_files_correct_their_hour(spark, data_root, tmp_path, batch_bytes):
    rows = pq.read_table(f"{data_root}/sf0.01/credits.parquet")
    folder, quarter = tmp_path / "credits.parquet", len(rows) // 4 + 1
    folder.mkdir()
    for arrival, part in enumerate([0, 2, 3, 1]):
        path = folder / f"{part}.parquet"
        pq.write_table(rows.slice(part * quarter, quarter), path)
        os.utime(path, (arrival * 60 + 1e9, arrival * 60 + 1e9))
    got = cs.credits_landed_per_hour(spark, str(tmp_path), str(tmp_path / "out"), batch_bytes)
    assert bag(got) == bag(cs.credits_landed_per_hour(spark, f"{data_root}/sf0.01", str(tmp_path / "whole")))
    assert sum(r.rows for r in got.collect()) == len(rows)
    emitted = spark.read.parquet(str(tmp_path / "out" / "hours")).collect()
    by_batch = Counter(r.batch_id for r in emitted)
    assert len(by_batch) == (4 if batch_bytes == 1 else 1)
    # Only the newest hour is still open; the last file brings hours that had been passed over.
    assert {r.window_start for r in emitted} == {r.window_start for r in got.collect()} - {max(r.window_start for r in got.collect())}


def test_stream_person_movies_restart(spark, tables_dir, tmp_path):
    out = str(tmp_path / "pm-restart")
    first = bag(cs.stream_person_movies(spark, tables_dir, out))
    assert bag(cs.stream_person_movies(spark, tables_dir, out)) == first
