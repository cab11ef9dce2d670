"""Request reports, forgiving name matching and graph jobs against plain-Python versions."""

import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import brute
import numpy as np
import pytest
from nestflow.plans import names, requests, sketches


@pytest.fixture(scope="module")
def credits(tables_dir):
    return brute.load(tables_dir, "credits")


@pytest.fixture(scope="module")
def reqs(tables_dir):
    return brute.load(tables_dir, "name_requests")


@pytest.fixture(scope="module")
def edges(credits):
    return brute.edges(credits)


def utc(x):
    return x.replace(tzinfo=timezone.utc) if isinstance(x, datetime) and x.tzinfo is None else x


def bag(rows):
    return Counter(tuple(tuple(v) if isinstance(v, list) else utc(v) for v in r) for r in rows)


def spark_bag(df):
    return bag([list(r) for r in df.collect()])


def known_names(edges):
    return {n for _, p, n in edges if p is not None and n is not None}


def test_client_sets_and_latest(spark, tables_dir, reqs):
    sets = defaultdict(set)
    latest = {}
    for r in reqs:
        sets[r["client_id"]]
        if r["person_name"] is not None:
            sets[r["client_id"]].add(r["person_name"])
        k = (r["requested_at"], r["request_id"])
        if r["client_id"] not in latest or k > latest[r["client_id"]][0]:
            latest[r["client_id"]] = (k, r["person_name"])
    assert spark_bag(requests.group_to_set(spark, tables_dir)) == bag([(c, sorted(s)) for c, s in sets.items()])
    assert spark_bag(requests.key_value_table(spark, tables_dir)) == bag([(c, v[1]) for c, v in latest.items()])
    inv = defaultdict(set)
    for c, v in latest.items():
        if v[1] is not None:
            inv[v[1]].add(c)
    assert spark_bag(requests.invert_index(spark, tables_dir)) == bag([(n, sorted(c)) for n, c in inv.items()])


def test_exact_match_reports(spark, tables_dir, reqs, edges):
    known = known_names(edges)
    want = [(r["request_id"], r["person_name"]) for r in reqs if r["person_name"] not in known]
    assert spark_bag(requests.unmatched_name_requests(spark, tables_dir)) == bag(want)
    days = defaultdict(lambda: [0, 0])
    for r in reqs:
        d = days[r["requested_at"].astimezone(timezone.utc).date()]
        d[0] += 1
        d[1] += r["person_name"] in known
    want_d = [(day, n, m, m / n) for day, (n, m) in days.items()]
    assert spark_bag(requests.daily_lookup_hit_rate(spark, tables_dir)) == bag(want_d)


def test_client_top_names_and_sessions(spark, tables_dir, reqs):
    counts = defaultdict(Counter)
    by_client = defaultdict(list)
    for r in reqs:
        by_client[r["client_id"]].append(r)
        if r["person_name"] is not None:
            counts[r["client_id"]][r["person_name"]] += 1
    want = []
    for c, cnt in counts.items():
        name, n = min(cnt.items(), key=lambda kv: (-kv[1], kv[0]))
        want.append((c, name, n))
    assert spark_bag(requests.client_top_names(spark, tables_dir)) == bag(want)
    sessions = []
    for c, rows in by_client.items():
        rows.sort(key=lambda r: (r["requested_at"], r["request_id"]))
        cur = [rows[0]]
        for r in rows[1:]:
            if r["requested_at"] - cur[-1]["requested_at"] > timedelta(minutes=30):
                sessions.append((c, cur))
                cur = []
            cur.append(r)
        sessions.append((c, cur))
    want_s = [
        (c, s[0]["requested_at"], s[-1]["requested_at"], len(s), len({r["person_name"] for r in s} - {None}))
        for c, s in sessions
    ]
    assert spark_bag(requests.request_sessions(spark, tables_dir)) == bag(want_s)


def test_frequent_requested_names(spark, tables_dir, reqs):
    n = len(reqs)
    cnt = Counter(r["person_name"] for r in reqs if r["person_name"] is not None)
    got = {r.person_name: r.requests for r in requests.frequent_requested_names(spark, tables_dir).collect()}
    for name, c in cnt.items():
        if c >= 0.01 * n:
            assert name in got
    for name, est in got.items():
        assert cnt[name] >= 0.009 * n
        assert abs(est - cnt[name]) <= 0.01 * cnt[name]


def plain_normal_form(s):
    s = s.replace("%20", " ")
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return " ".join(s.casefold().split())


def spellings(edges):
    return {(p, n) for _, p, n in edges if p is not None and n is not None}


def test_normalized_lookup_and_tokens(spark, tables_dir, reqs, edges):
    by_key = defaultdict(set)
    for p, n in spellings(edges):
        k = plain_normal_form(n)
        if k:
            by_key[k].add(p)
    want = []
    for r in reqs:
        if r["person_name"] is None:
            continue
        k = plain_normal_form(r["person_name"])
        want.extend((r["request_id"], p) for p in by_key.get(k, ()) if k)
    assert spark_bag(names.normalized_name_lookup(spark, tables_dir)) == bag(want)
    tokens = defaultdict(set)
    for p, n in spellings(edges):
        for t in plain_normal_form(n).replace("-", " ").split(" "):
            if t:
                tokens[t].add(p)
    assert spark_bag(names.name_token_index(spark, tables_dir)) == bag([(t, sorted(ps)) for t, ps in tokens.items()])


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_name_lookup(spark, tables_dir, reqs, edges):
    keys = defaultdict(set)
    for p, n in spellings(edges):
        keys[plain_normal_form(n)].add(p)
    matched = {k for k in keys if k}
    want = {}
    for r in reqs:
        if r["person_name"] is None:
            continue
        q = plain_normal_form(r["person_name"])
        if q in matched or len(q) < 5:
            continue
        for k, ps in keys.items():
            if abs(len(k) - len(q)) > 2:
                continue
            d = levenshtein(q, k)
            if d <= 2:
                for p in ps:
                    key = (r["request_id"], p)
                    want[key] = min(want.get(key, 9), d)
    got = {(r.request_id, r.person_id): r.distance for r in names.fuzzy_name_lookup(spark, tables_dir).collect()}
    assert got == want


def links(edges):
    return {(p, m) for m, p, _ in edges if p is not None}


def neighbours(lk):
    by_movie = defaultdict(set)
    for p, m in lk:
        by_movie[m].add(p)
    nb = defaultdict(set)
    for ps in by_movie.values():
        for p in ps:
            nb[p] |= ps - {p}
    return by_movie, nb


def movie_sets(edges):
    s = defaultdict(set)
    for m, p, _ in edges:
        if p is not None:
            s[m].add(p)
    return {m: ps for m, ps in s.items() if len(ps) >= 5}


def true_pairs(sets, low):
    out = {}
    ms = sorted(sets)
    for i, a in enumerate(ms):
        for b in ms[i + 1 :]:
            inter = len(sets[a] & sets[b])
            if inter:
                j = inter / len(sets[a] | sets[b])
                if j >= low:
                    out[(a, b)] = j
    return out


def test_sketches(spark, tables_dir, edges):
    ids = {p for _, p, _ in edges if p is not None}
    est = sketches.approx_distinct_people(spark, tables_dir).first().people
    assert abs(est - len(ids)) <= 0.02 * len(ids)
    per = defaultdict(set)
    for m, p, _ in edges:
        if p is not None:
            per[p].add(m)
    sizes = sorted(len(v) for v in per.values())
    q = sketches.movies_per_person_quantiles(spark, tables_dir).first()
    n = len(sizes)
    for value, pct in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        lo = sum(1 for s in sizes if s < value)
        hi = sum(1 for s in sizes if s <= value)
        assert lo / n - 0.01 <= pct <= hi / n + 0.01
    assert q.top == sizes[-1]
