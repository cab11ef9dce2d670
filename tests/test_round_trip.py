"""Seeded round trip: random credit records rendered as Python literals parse back to the same people."""

import random

from pyspark.sql import functions as F

from nestflow.operators.credits import read_people

# Made up for the test: name fragments chosen to stress quoting and literal detection.
PIECES = ["Ada", "O'Dara", "Jo's", '"Max"', "None", "True", "Nonell", "a\\b", ": '", "é", "李", "\xa0", "-", "x, y", "\t", "}"]


def random_name(rng):
    return "".join(rng.choice(PIECES) for _ in range(rng.randint(1, 4)))


def render_plain(person):
    # A dumper that never escapes: single quotes around the raw text.
    pid, name, extra = person
    return "{'id': %d, 'name': '%s', 'profile_path': %s}" % (pid, name, "None" if extra else "'/p.jpg'")


def plain_safe(name):
    # Text a never-escaping dump cannot delimit: a value boundary, a backslash or a control character inside.
    return "', '" not in name and "'}" not in name and "\\" not in name and "\t" not in name and not name.endswith("'")


def test_round_trip(spark):
    rng = random.Random(20260101)
    rows, want = [], []
    for i in range(400):
        people = [(rng.randint(-5, 2**31 - 1), random_name(rng), rng.random() < 0.5) for _ in range(rng.randint(0, 6))]
        as_repr = repr([{"id": p, "name": n, "profile_path": None if e else "/p.jpg"} for p, n, e in people])
        rows.append((i, "repr", as_repr))
        want.append((i, "repr", [(p, n) for p, n, _ in people]))
        plain = [p for p in people if plain_safe(p[1])]
        rows.append((i, "plain", "[" + ", ".join(render_plain(p) for p in plain) + "]"))
        want.append((i, "plain", [(p, n) for p, n, _ in plain]))
    df = spark.createDataFrame(rows, "i int, mode string, cell string")
    got = df.select("i", "mode", read_people(F.col("cell")).alias("p")).collect()
    parsed = sorted((r.i, r.mode, None if r.p is None else [(x.id, x.name) for x in r.p]) for r in got)
    assert parsed == sorted(want)
