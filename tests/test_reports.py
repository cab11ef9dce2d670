"""Quality, people and movie reports checked against plain-Python versions on small tables."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute
import pytest

from pyspark.sql import functions as F

from nestflow.plans import analytics, quality


@pytest.fixture(scope="module")
def credits(tables_dir):
    return brute.load(tables_dir, "credits")


@pytest.fixture(scope="module")
def parsed(credits):
    return brute.cells(credits)


def both_ok(parsed):
    return [(r, a, b) for r, a, b in parsed if a is not None and b is not None]


def _norm(x):
    if isinstance(x, list):
        return tuple(_norm(v) for v in x)
    if isinstance(x, datetime) and x.tzinfo is None:
        return x.replace(tzinfo=timezone.utc)
    return x


def as_set(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def spark_rows(df):
    return as_set([list(r) for r in df.collect()])


COLS = ["movie_id", "cast", "crew", "src_file", "dumped_at", "landed_at"]


def test_repeated_credit_rows(spark, tables_dir, credits):
    c = Counter(tuple(r[k] for k in COLS) for r in credits)
    want = [(k[0], k[3], k[4], k[5], n) for k, n in c.items() if n >= 2]
    assert spark_rows(quality.repeated_credit_rows(spark, tables_dir)) == as_set(want)


def test_latest_movie_records(spark, tables_dir, credits):
    best = {}
    for r in credits:
        key = (r["dumped_at"], r["landed_at"], brute.null_low(r["cast"]), brute.null_low(r["crew"]))
        if r["movie_id"] not in best or key > best[r["movie_id"]][0]:
            best[r["movie_id"]] = (key, r)
    want = [tuple(v[1][k] for k in COLS) for v in best.values()]
    assert spark_rows(quality.latest_movie_records(spark, tables_dir)) == as_set(want)


def test_quarantine_and_quality_by_file(spark, tables_dir, parsed):
    want = [
        (r["movie_id"], r["src_file"], r["landed_at"], a is not None, b is not None)
        for r, a, b in parsed
        if a is None or b is None
    ]
    assert spark_rows(quality.quarantine_unreadable_records(spark, tables_dir)) == as_set(want)
    per = defaultdict(lambda: [0, set(), 0, 0, 0, 0])
    for r, a, b in parsed:
        p = per[r["src_file"]]
        p[0] += 1
        p[1].add(r["movie_id"])
        if a is None or b is None:
            p[2] += 1
            continue
        ds = brute.dicts(a) + brute.dicts(b)
        p[3] += len(ds)
        p[4] += sum(1 for d in ds if brute.person_id(d) is None)
        p[5] += sum(1 for d in ds if brute.person_name(d) is None)
    want_q = [(f, p[0], len(p[1]), p[2], p[3], p[4], p[5]) for f, p in per.items()]
    assert spark_rows(quality.credit_quality_by_file(spark, tables_dir)) == as_set(want_q)


def test_late_credit_rows(spark, tables_dir, credits):
    want = [
        (r["movie_id"], r["src_file"], r["dumped_at"], r["landed_at"],
         (r["landed_at"] - r["dumped_at"]) / timedelta(hours=1))
        for r in credits
        if r["landed_at"] - r["dumped_at"] > timedelta(hours=24)
    ]
    got = quality.late_credit_rows(spark, tables_dir).collect()
    assert len(got) == len(want)
    g = sorted((r.movie_id, _norm(r.landed_at), round(r.lag_hours, 6)) for r in got)
    w = sorted((m, la, round(h, 6)) for m, _, _, la, h in want)
    assert g == w


def test_invalid_person_ids(spark, tables_dir, parsed):
    want = []
    for r, a, b in parsed:
        for side, cell in (("cast", a), ("crew", b)):
            if cell is None:
                continue
            for d in brute.dicts(cell):
                if brute.person_id(d) is None:
                    want.append((r["movie_id"], side, brute.raw_id(d), brute.person_name(d)))
    assert spark_rows(quality.invalid_person_ids(spark, tables_dir)) == as_set(want)


def test_credit_id_conflicts(spark, tables_dir, parsed):
    g = defaultdict(set)
    for r, a, b in both_ok(parsed):
        for d in brute.dicts(a) + brute.dicts(b):
            cid = brute.text_or_none(d.get("credit_id"))
            if cid is not None:
                g[cid].add((r["movie_id"], brute.person_id(d)))
    want = [
        (cid, len({m for m, _ in s}), len({p for _, p in s if p is not None}))
        for cid, s in g.items()
        if len(s) >= 2
    ]
    assert spark_rows(quality.credit_id_conflicts(spark, tables_dir)) == as_set(want)


def test_spelling_conflicts_and_namesakes(spark, tables_dir, credits):
    film = brute.filmography(brute.edges(credits))
    by_id = defaultdict(dict)
    for (pid, name), movies in film.items():
        if pid is not None and name is not None:
            by_id[pid][name] = len(movies)
    want = [(pid, n, c) for pid, d in by_id.items() if len(d) >= 2 for n, c in d.items()]
    assert spark_rows(quality.person_spelling_conflicts(spark, tables_dir)) == as_set(want)
    idx = brute.name_index(film)
    want_n = [(n, ids, len(ids)) for n, ids in idx.items() if len(ids) >= 2]
    assert spark_rows(quality.namesakes(spark, tables_dir)) == as_set(want_n)


def side_rows(parsed):
    for r, a, b in both_ok(parsed):
        for side, cell in (("cast", a), ("crew", b)):
            for d in brute.dicts(cell):
                yield r, side, d


def test_person_credit_counts(spark, tables_dir, parsed):
    cast, crew = defaultdict(set), defaultdict(set)
    for r, side, d in side_rows(parsed):
        pid = brute.person_id(d)
        if pid is not None:
            (cast if side == "cast" else crew)[pid].add(r["movie_id"])
    ids = set(cast) | set(crew)
    want = [(p, len(cast[p]), len(crew[p]), len(cast[p] | crew[p])) for p in ids]
    assert spark_rows(analytics.person_credit_counts(spark, tables_dir)) == as_set(want)


def test_top_people_by_movies(spark, tables_dir, credits):
    edges = brute.edges(credits)
    movies = brute.person_movies(edges)
    names = brute.person_names(brute.filmography(edges))
    order = sorted(movies, key=lambda p: (-len(movies[p]), p))[:100]
    want = [(i + 1, p, names[p], len(movies[p])) for i, p in enumerate(order)]
    got = [tuple(r) for r in analytics.top_people_by_movies(spark, tables_dir).orderBy("rank").collect()]
    assert got == want


def test_movie_credit_counts(spark, tables_dir, credits):
    best = {}
    for r in credits:
        key = (r["dumped_at"], r["landed_at"], brute.null_low(r["cast"]), brute.null_low(r["crew"]))
        if r["movie_id"] not in best or key > best[r["movie_id"]][0]:
            best[r["movie_id"]] = (key, r)
    want = []
    for _, r in best.values():
        a, b = brute.read_cell(r["cast"]), brute.read_cell(r["crew"])
        if a is None or b is None:
            continue
        ca = {brute.person_id(d) for d in brute.dicts(a)} - {None}
        cb = {brute.person_id(d) for d in brute.dicts(b)} - {None}
        want.append((r["movie_id"], len(ca), len(cb), len(ca & cb), len(brute.dicts(b))))
    assert spark_rows(analytics.movie_credit_counts(spark, tables_dir)) == as_set(want)


def test_cast_crew_overlap(spark, tables_dir, parsed):
    want = set()
    for r, a, b in both_ok(parsed):
        ca = {brute.person_id(d) for d in brute.dicts(a)}
        cb = {brute.person_id(d) for d in brute.dicts(b)}
        want |= {(r["movie_id"], p) for p in ca & cb if p is not None}
    assert spark_rows(analytics.cast_crew_overlap(spark, tables_dir)) == as_set(want)


def test_crew_jobs_and_roles(spark, tables_dir, parsed):
    credits_, people = Counter(), defaultdict(set)
    roles = defaultdict(lambda: [False, set()])
    for r, side, d in side_rows(parsed):
        pid = brute.person_id(d)
        if side == "crew":
            key = (brute.text_or_none(d.get("department")), brute.text_or_none(d.get("job")))
            credits_[key] += 1
            if pid is not None:
                people[key].add(pid)
        if pid is None:
            continue
        role = roles[(pid, r["movie_id"])]
        if side == "cast":
            role[0] = True
        elif brute.text_or_none(d.get("job")) is not None:
            role[1].add(d["job"])
    want = [(k[0], k[1], n, len(people[k])) for k, n in credits_.items()]
    assert spark_rows(analytics.crew_jobs_by_department(spark, tables_dir)) == as_set(want)
    want_r = [(p, m, v[0], sorted(v[1])) for (p, m), v in roles.items()]
    assert spark_rows(analytics.role_filmography(spark, tables_dir)) == as_set(want_r)
    docs = defaultdict(lambda: [set(), []])
    for r, side, d in side_rows(parsed):
        pid = brute.person_id(d)
        if pid is not None and brute.person_name(d) is not None:
            docs[pid][0].add(d["name"])
    for (p, m), v in roles.items():
        docs[p][1].append((m, v[0], tuple(sorted(v[1]))))
    want_d = {p: (sorted(v[0]), sorted(v[1])) for p, v in docs.items()}
    got = {
        r.person_id: (list(r.names), [(x.movie_id, x.in_cast, tuple(x.jobs)) for x in r.movies])
        for r in analytics.export_person_documents(spark, tables_dir).collect()
    }
    assert got == want_d


def test_activity_versions_and_snapshot(spark, tables_dir, credits):
    span = defaultdict(lambda: [None, None, set()])
    versions = defaultdict(lambda: defaultdict(set))
    first_landed = {}
    for r in credits:
        versions[r["movie_id"]][r["dumped_at"]]
        a, b = brute.people(r["cast"]), brute.people(r["crew"])
        if a is None or b is None:
            continue
        for p in a + b:
            pid = None if p is None else p[0]
            if pid is None:
                continue
            s = span[pid]
            s[0] = r["dumped_at"] if s[0] is None else min(s[0], r["dumped_at"])
            s[1] = r["dumped_at"] if s[1] is None else max(s[1], r["dumped_at"])
            s[2].add(r["movie_id"])
            versions[r["movie_id"]][r["dumped_at"]].add(pid)
            k = (pid, r["movie_id"])
            first_landed[k] = min(first_landed.get(k, r["landed_at"]), r["landed_at"])
    want = [(p, s[0], s[1], len(s[2])) for p, s in span.items()]
    assert spark_rows(analytics.person_activity_span(spark, tables_dir)) == as_set(want)
    want_v = []
    for m, vs in versions.items():
        times = sorted(vs)
        for prev, cur in zip(times, times[1:]):
            want_v.append((m, cur, sorted(vs[cur] - vs[prev]), sorted(vs[prev] - vs[cur])))
    assert spark_rows(analytics.movie_version_changes(spark, tables_dir)) == as_set(want_v)
    cutoff = datetime(2026, 4, 1, tzinfo=timezone.utc)
    new = defaultdict(list)
    for (pid, m), t in first_landed.items():
        if t >= cutoff:
            new[pid].append(m)
    want_s = [(p, sorted(ms)) for p, ms in new.items()]
    assert spark_rows(analytics.index_snapshot_diff(spark, tables_dir)) == as_set(want_s)


def test_movie_credit_timeline(spark, tables_dir, parsed):
    versions = defaultdict(lambda: [0, False, None, None])
    for r, a, b in parsed:
        v = versions[(r["movie_id"], r["dumped_at"])]
        v[0] += 1
        if a is not None and b is not None:
            v[1] = True
            na, nb = len(brute.dicts(a)), len(brute.dicts(b))
            v[2] = na if v[2] is None else max(v[2], na)
            v[3] = nb if v[3] is None else max(v[3], nb)
    by_movie = defaultdict(list)
    for (m, t), v in versions.items():
        by_movie[m].append((t, v))
    want = [
        (m, i + 1, t, v[0], v[1], v[2], v[3])
        for m, vs in by_movie.items()
        for i, (t, v) in enumerate(sorted(vs, key=lambda x: x[0]))
    ]
    assert spark_rows(quality.movie_credit_timeline(spark, tables_dir)) == as_set(want)


def test_version_credit_diff_by_role(spark, tables_dir):
    versions = {}
    for r, cast, crew in brute.cells(brute.load(tables_dir, "credits") + brute.load(tables_dir, "credit_revisions")):
        if cast is None or crew is None:
            continue
        held = versions.setdefault(r["movie_id"], {}).setdefault(r["dumped_at"], {})
        for side, cell, key in (("cast", cast, "character"), ("crew", crew, "job")):
            for d in brute.dicts(cell):
                i = d.get("id")
                if type(i) is int and abs(i) < 1 << 31:
                    held.setdefault((side, i), set()).update([d[key]] if isinstance(d.get(key), str) else [])
    want = {}
    for movie, times in versions.items():
        order = sorted(times)
        for before, now in zip(order, order[1:]):
            for who in times[before].keys() & times[now].keys():
                if times[before][who] != times[now][who]:
                    want[(movie, _norm(now).timestamp(), *who)] = (sorted(times[before][who]), sorted(times[now][who]))
    got = analytics.version_credit_diff_by_role(spark, tables_dir).withColumn("version_at", F.unix_micros("version_at") / 1e6)
    assert want and {tuple(r)[:4]: tuple(r)[4:] for r in got.collect()} == want
