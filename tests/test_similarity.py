"""Set-similarity joins on built sets with planted near-duplicates, against brute force."""

import random

from nestflow.operators.similarity import jaccard_pairs, jaccard_pairs_minhash


def build_sets():
    rng = random.Random(9)
    sets = {}
    for i in range(120):
        base = set(rng.sample(range(1, 400), rng.randint(5, 25)))
        sets[f"m{i:03d}"] = base
        if i % 3 == 0:
            twin = set(base)
            for _ in range(rng.randint(0, 6)):
                twin.discard(rng.choice(sorted(twin)))
                twin.add(rng.randint(1, 400))
            sets[f"t{i:03d}"] = twin
    for name in sets:
        if rng.random() < 0.7:
            sets[name].add(500)  # one element shared by most sets
    sets["tiny"] = {1, 2}
    return sets


def brute(sets, threshold, min_size):
    out = {}
    keys = sorted(k for k, v in sets.items() if len(v) >= min_size)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= threshold:
                out[(a, b)] = j
    return out


def test_exact_and_minhash_joins(spark):
    sets = build_sets()
    rows = [(k, e) for k, v in sets.items() for e in v] + [("m000", None)]
    pairs = spark.createDataFrame(rows, "movie_id string, person_id int")
    want = brute(sets, 0.5, 5)
    assert len(want) > 10
    got = {(r.item_a, r.item_b): r.jaccard for r in jaccard_pairs(pairs, "movie_id", "person_id", 0.5, 5).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    approx = {(r.item_a, r.item_b): r.jaccard for r in jaccard_pairs_minhash(pairs, "movie_id", "person_id", 0.5, 5).collect()}
    assert {k for k, j in want.items() if j >= 0.7} <= approx.keys() <= want.keys()
