"""Raw-file parsing, ingest, upserts and the incremental index against plain-Python versions."""

from collections import Counter
from datetime import datetime, timezone

import brute
import pytest

from nestflow import appended
from nestflow.versioned import read_latest
from nestflow.plans import deliveries

BOM = "﻿"


def split_csv(text, sep):
    """Complete records of CSV text as lists of cells (quotes removed), plus leftover text."""
    records, cells, cell, i, n = [], [], [], 0, len(text)
    start = 0
    quoted_open = False
    while i < n:
        ch = text[i]
        if ch == '"' and not cell:
            j = i + 1
            buf = []
            while True:
                k = text.find('"', j)
                if k < 0:
                    quoted_open = True
                    break
                if k + 1 < n and text[k + 1] == '"':
                    buf.append(text[j : k + 1])
                    j = k + 2
                    continue
                buf.append(text[j:k])
                i = k + 1
                break
            if quoted_open:
                break
            cell = ["\x00Q" + "".join(buf)]
            continue
        if ch == sep:
            cells.append("".join(cell))
            cell = []
            i += 1
            continue
        if ch == "\n" or (ch == "\r" and i + 1 < n and text[i + 1] == "\n"):
            cells.append("".join(cell))
            records.append(cells)
            cells, cell = [], []
            i += 1 if ch == "\n" else 2
            start = i
            continue
        cell.append(ch)
        i += 1
    leftover = text[start:]
    out = [[None if c in ("", "\x00Q") else (c[2:] if c.startswith("\x00Q") else c) for c in r] for r in records]
    return out, leftover


def parse_file(content, sep):
    text = content[1:] if content.startswith(BOM) else content
    if sep is None:
        first = text.split("\n", 1)[0]
        c, s = first.find(","), first.find(";")
        sep = ";" if s >= 0 and (c < 0 or s < c) else ","
    return split_csv(text, sep)


def expected_records(files_rows, sep):
    out = []
    for f in files_rows:
        recs, _ = parse_file(f["content"], sep)
        if not recs:
            continue
        header = recs[0]
        if not all(k in header for k in ("cast", "crew", "id")):
            continue
        ix = {k: header.index(k) for k in ("id", "cast", "crew")}
        for no, r in enumerate(recs[1:], 1):
            get = lambda k: r[ix[k]] if ix[k] < len(r) else None
            out.append((f["path"], no, get("id"), get("cast"), get("crew")))
    return out


@pytest.fixture(scope="module")
def raw_files(tables_dir):
    return brute.load(tables_dir, "credit_files")


def test_ingest_credit_files(spark, tables_dir, raw_files, tmp_path):
    want = Counter(expected_records(raw_files, None))
    out = str(tmp_path / "ingest")
    got = deliveries.ingest_credit_files(spark, tables_dir, out)
    assert Counter(tuple(r) for r in got.collect()) == want
    quarantined = {r.path for r in read_latest(spark, f"{out}/quarantine").collect()}
    counts = {r.path: r.records for r in read_latest(spark, f"{out}/file_counts").collect()}
    for f in raw_files:
        recs, leftover = parse_file(f["content"], None)
        bad_header = not recs or not all(k in recs[0] for k in ("cast", "crew", "id"))
        assert (f["path"] in quarantined) == bool(bad_header or leftover)
        assert counts[f["path"]] == max(len(recs) - 1, 0)


def current_versions(tables_dir, raw_files):
    versions = [(r["movie_id"], r["cast"], r["crew"], r["dumped_at"]) for r in brute.load(tables_dir, "credits")]
    times = {f["path"]: f["modified_at"] for f in raw_files}
    versions += [(m, c, w, times[p]) for p, _, m, c, w in expected_records(raw_files, None)]
    best = {}
    for m, c, w, t in versions:
        key = (t, brute.null_low(c), brute.null_low(w))
        if m not in best or key > best[m][0]:
            best[m] = (key, (m, c, w, t))
    return [v[1] for v in best.values()]


def utc(x):
    return x.replace(tzinfo=timezone.utc) if isinstance(x, datetime) and x.tzinfo is None else x


def test_merge_and_refresh(spark, tables_dir, raw_files, tmp_path):
    want = current_versions(tables_dir, raw_files)
    got = deliveries.merge_credit_deliveries(spark, tables_dir, str(tmp_path / "store"))
    assert Counter(tuple(utc(x) for x in r) for r in got.collect()) == Counter(want)
    rows = [{"movie_id": m, "cast": c, "crew": w} for m, c, w, _ in want]
    movies = brute.person_movies(brute.edges(rows))
    idx = deliveries.refresh_person_indexes(spark, tables_dir, str(tmp_path / "refresh"))
    assert {r.person_id: list(r.movie_ids) for r in idx.collect()} == movies
    again = deliveries.refresh_person_indexes(spark, tables_dir, str(tmp_path / "refresh"))
    assert {r.person_id: list(r.movie_ids) for r in again.collect()} == movies


@pytest.mark.parametrize("stop_after", [0, 1, 2, 3])
def test_refresh_catches_up_after_a_stop(spark, tmp_path, monkeypatch, stop_after):
    # Made up for the test: movie m1 loses person 1 and m2 is new in the second delivery.
    def delivery(day, **casts):
        rows = [(m, str([{"id": i, "name": "N"} for i in ids]), "[]", datetime(2026, 1, day)) for m, ids in casts.items()]
        return spark.createDataFrame(rows, "movie_id string, cast string, crew string, version_at timestamp")

    store, write, writes = str(tmp_path), appended.write_version, []

    def stopping(*args, **kwargs):
        if len(writes) == stop_after:
            raise InterruptedError
        writes.append(write(*args, **kwargs))
        return writes[-1]

    first, second = delivery(1, m1=[1, 2], m3=[3]), delivery(2, m1=[2], m2=[1])
    for stopped in (first, second):
        writes.clear()
        monkeypatch.setattr(appended, "write_version", stopping)
        if stop_after < 3:
            with pytest.raises(InterruptedError):
                deliveries.refresh_index(spark, store, stopped)
        monkeypatch.setattr(appended, "write_version", write)
        index = deliveries.refresh_index(spark, store, stopped)
    assert {r.person_id: r.movie_ids for r in index.collect()} == {1: ["m2"], 2: ["m1"], 3: ["m3"]}


def test_a_delivery_writes_only_what_it_changes(spark, tmp_path):
    # Made up for the test: 50 movies, of which the second delivery changes one.
    def delivery(day, **casts):
        rows = [(m, str([{"id": i, "name": "N"} for i in ids]), "[]", datetime(2026, 1, day)) for m, ids in casts.items()]
        return spark.createDataFrame(rows, "movie_id string, cast string, crew string, version_at timestamp")

    store = str(tmp_path)
    deliveries.refresh_index(spark, store, delivery(1, **{f"m{i}": [i, i + 1] for i in range(50)}))
    index = deliveries.refresh_index(spark, store, delivery(2, m7=[7, 99]))
    written = {t: appended.read_appended(spark, f"{store}/{t}", after=1).collect() for t in ("versions", "links", "person_movies")}
    assert {r.movie_id for r in written["versions"] + written["links"]} == {"m7"}
    assert {r.person_id for r in written["person_movies"]} == {7, 8, 99}
    found = {r.person_id: r.movie_ids for r in index.collect()}
    assert (found[7], found[8], found[99]) == (["m6", "m7"], ["m8"], ["m7"]) and len(found) == 52


def test_upsert_is_idempotent(spark, tables_dir, tmp_path):
    store = str(tmp_path / "idem")
    delivery = deliveries.credits_delivery(spark, tables_dir)
    once = sorted(tuple(r) for r in deliveries.upsert_versions(spark, store, delivery).collect())
    twice = sorted(tuple(r) for r in deliveries.upsert_versions(spark, store, delivery).collect())
    assert once == twice


def partner_records(f):
    """Records of one partner file, read character by character."""
    text, sep, quote, escape = f["content"], f["separator"], f["quote"], f["escape"]
    records, cells, i = [], [], 0
    while i < len(text):
        cell, quoted = "", text[i] == quote
        if quoted:
            i += 1
            while not (text[i] == quote and not (escape == quote and text[i + 1] == quote)):
                i += text[i] == escape and text[i + 1] in (quote, escape)
                cell += text[i]
                i += 1
            i += 1
        else:
            while text[i] != sep and text[i] != "\n" and text[i : i + 2] != "\r\n":
                cell += text[i]
                i += 1
        cells.append(None if cell == f["null_marker"] or not (cell or quoted) else cell)
        if text[i] != sep:
            if cells != [None] or quoted:
                records.append(cells)
            cells = []
            i += text[i] == "\r"
        i += 1
    at = [records[0].index(name) for name in ("id", "cast", "crew")]
    return [(f["path"], no, *[r[k] if k < len(r) else None for k in at]) for no, r in enumerate(records[1:], 1)]


def test_a_table_of_one_version_is_read_without_shuffling_it(spark, tmp_path):
    store = f"{tmp_path}/versions"
    rows = [("m1", "a", "b", 1), ("m2", "c", "d", 1), ("m2", "e", "f", 2), (None, "g", "h", 1)]
    columns = "movie_id string, cast string, crew string, version_at int"
    current = deliveries.upsert_versions(spark, store, spark.createDataFrame(rows, columns))
    assert "Exchange" not in current._jdf.queryExecution().toString()
    assert sorted(map(tuple, current.collect())) == [("m1", "a", "b", 1), ("m2", "e", "f", 2)]
    later = spark.createDataFrame([("m1", "a", "c", 1), ("m2", "z", "z", 1), ("m3", "i", "j", 0)], columns)
    current = deliveries.upsert_versions(spark, store, later)
    assert sorted(map(tuple, current.collect())) == [("m1", "a", "c", 1), ("m2", "e", "f", 2), ("m3", "i", "j", 0)]
