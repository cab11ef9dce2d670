"""The edge build and the three person indexes, checked against plain-Python versions."""

from collections import Counter

import brute
import pytest
from literal_reader import person_id, person_name, read_cell
from pyspark.sql import functions as F

from nestflow.functions.text import PLAIN_CELL, clean_literal, drop_unusable_numbers, regular_literal
from nestflow.operators.credits import read_people
from nestflow.versioned import read_latest
from nestflow.plans import indexes


@pytest.fixture(scope="module")
def credits(tables_dir):
    return brute.load(tables_dir, "credits")


@pytest.fixture(scope="module")
def edges(credits):
    return brute.edges(credits)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def norm(rows_):
    return sorted(rows_, key=repr)


def test_credit_edges(spark, tables_dir, edges):
    got = [tuple(r) for r in indexes.credit_edges(spark, tables_dir).collect()]
    assert norm(got) == norm(edges)


def test_credit_edges_lenient(spark, tables_dir, credits):
    got = [tuple(r) for r in indexes.credit_edges_lenient(spark, tables_dir).collect()]
    assert norm(got) == norm(brute.edges(credits, lenient=True))


def test_filmography(spark, tables_dir, edges):
    got = {(r.person_id, r.person_name): list(r.movie_ids) for r in indexes.filmography(spark, tables_dir).collect()}
    assert got == brute.filmography(edges)


def test_person_names(spark, tables_dir, edges):
    got = {r.person_id: r.person_name for r in indexes.person_names(spark, tables_dir).collect()}
    assert got == brute.person_names(brute.filmography(edges))


def test_name_index(spark, tables_dir, edges):
    got = {r.person_name: list(r.person_ids) for r in indexes.name_index(spark, tables_dir).collect()}
    assert got == brute.name_index(brute.filmography(edges))


def test_person_movies(spark, tables_dir, edges):
    got = {r.person_id: list(r.movie_ids) for r in indexes.person_movies(spark, tables_dir).collect()}
    assert got == brute.person_movies(edges)


def test_lookup_people(spark, tables_dir, edges):
    names = [r["person_name"] for r in brute.load(tables_dir, "name_requests")]
    want = brute.lookup(names, brute.name_index(brute.filmography(edges)), brute.person_movies(edges))
    got = [(r.person_name, r.person_id, list(r.movie_ids)) for r in indexes.lookup_people(spark, tables_dir).collect()]
    assert norm(got) == norm(want)


def test_answer_name_requests(spark, tables_dir, edges):
    idx = brute.name_index(brute.filmography(edges))
    movies = brute.person_movies(edges)
    want = [
        (r["request_id"], r["person_name"], pid, movies[pid])
        for r in brute.load(tables_dir, "name_requests")
        for pid in idx.get(r["person_name"], [])
    ]
    got = [tuple(r[:3]) + (list(r[3]),) for r in indexes.answer_name_requests(spark, tables_dir).collect()]
    assert norm(got) == norm(want)


def test_build_person_indexes_writes_the_indexes(spark, tables_dir, edges, tmp_path):
    out = str(tmp_path / "idx")
    profiles = indexes.build_person_indexes(spark, tables_dir, out)
    first = rows(profiles.select("person_id", "person_name"))
    film = brute.filmography(edges)
    names = brute.person_names(film)
    movies = brute.person_movies(edges)
    assert {r.person_id: r.person_name for r in read_latest(spark, f"{out}/person_names").collect()} == names
    assert {r.person_name: list(r.person_ids) for r in read_latest(spark, f"{out}/name_index").collect()} == (
        brute.name_index(film)
    )
    assert {r.person_id: list(r.movie_ids) for r in read_latest(spark, f"{out}/person_movies").collect()} == movies
    spellings = {}
    for pid, name in film:
        if pid is not None and name is not None:
            spellings.setdefault(pid, set()).add(name)
    got = {r.person_id: (r.person_name, list(r.names), list(r.movie_ids)) for r in profiles.collect()}
    assert got == {pid: (names[pid], sorted(spellings.get(pid, ())), movies[pid]) for pid in names}
    again = indexes.build_person_indexes(spark, tables_dir, out)
    assert rows(again.select("person_id", "person_name")) == first
    hot = "Tolvar Brennick"
    for name in (hot, hot.lower(), "nobody"):
        answer = {r.person_id: list(r.movie_ids) for r in indexes.find_person(spark, tables_dir, name, out).collect()}
        assert answer == {i: movies[i] for i in brute.name_index(film).get(name, [])}


def test_index_a_folder_of_csv_files(spark, tmp_path):
    cell = "\"[{'id': 4, 'name': 'Ines'}]\""
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"cast,crew,id\n{cell},[],m1\n{cell},[],m1\n{cell},,m2\n")
    (tmp_path / "in" / "b.csv").write_text(f"id;crew;cast\nm3;{cell};[]\n;{cell};[]\n")
    for _ in range(2):
        got = indexes.index_csv_folder(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
        assert [tuple(r) for r in got] == [(4, "Ines", ["Ines"], ["m1", "m3"])]
    assert indexes.find_in_indexes(spark, str(tmp_path / "out"), "Ines").first().movie_ids == ["m1", "m3"]


def test_serving_from_written_indexes(spark, tables_dir, tmp_path):
    served = indexes.serve_name_requests(spark, tables_dir, str(tmp_path / "served"))
    direct = indexes.lookup_people(spark, tables_dir)
    key = lambda r: (r.person_name, r.person_id, tuple(r.movie_ids))
    assert sorted(map(key, served.collect())) == sorted(map(key, direct.collect()))


def test_typed_credits(spark, tables_dir, credits, tmp_path):
    def value(d, key):
        number = key in ("id", "gender", "cast_id", "order")
        return person_id({"id": d.get(key)}) if number else person_name({"name": d.get(key)})

    keys = indexes.CREDIT_FIELDS[1:]
    want = Counter()
    for row in credits:
        cells = {side: read_cell(row[side]) for side in ("cast", "crew")}
        if None not in cells.values():
            want.update(
                (row["movie_id"], side, i, *[value(d, k) for k in keys]) for side, cell in cells.items() for i, d in enumerate(cell)
            )
    got = indexes.typed_credits(spark, tables_dir, str(tmp_path)).drop("dumped_at")
    assert want and Counter(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("text, regular", [
    ("[{'id': 5, 'name': 'Ana \\xe9', 'profile_path': None}, {'id': None, 'name': \"O'Hara: 'Bo'\"}]", True),
    ("[{'id': 5, 'name': 'Voice: 'Bo'', 'job': 'Rock 'n' Roll'}]", True),
    ("[]", True),
    ("[{'id': 5, 'name': 'Ana'},\n {'id': 6, 'name': 'Bo 'B' Lee'}]", True),
    ("[{'id': '5', 'name': 'Ana'}]", False),
    ("[{'id': 5, 'name': 7}]", False),
    ("[{'id': 5, 'name': 'Ana'}", False),
    ("[{'id': 5, 'name': 'Ana'}] x", False),
    ("[{'id': 99999999999, 'name': 'Ana'}]", False),
])
def test_regular_cells_are_read_without_taking_them_apart(spark, text, regular):
    # The cells are made up for this test.
    cells = spark.createDataFrame([(text,)], "cell string")
    schema = "array<struct<id:int,name:string,job:string>>"
    direct = F.from_json(regular_literal(F.col("cell")), schema)
    row = cells.select(direct.alias("direct"), F.from_json(clean_literal(F.col("cell")), schema).alias("repaired")).first()
    assert row["direct"] == (row["repaired"] if regular else None)
    assert not regular or row["direct"] is not None


def test_numbers_that_nobody_can_use_leave_a_cell_regular(spark):
    # The cells are made up for this test.
    texts = ["[{'id': '5', 'name': 'Ana'}, {'id': 6, 'name': 'Bo'}]", "[{'id': 99999999999, 'name': 'Ana'}, {'id': 6, 'name': 'Bo'}]"]
    cell = F.col("cell")
    direct = F.from_json(regular_literal(drop_unusable_numbers(cell)), "array<struct<id:int,name:string>>")
    rows = spark.createDataFrame([(t,) for t in texts], "cell string").select(direct.alias("direct"), read_people(cell).alias("people")).collect()
    assert [r["direct"] for r in rows] == [r["people"] for r in rows] == [[(None, "Ana"), (6, "Bo")]] * 2


def test_only_cells_with_bare_apostrophes_are_searched_for_them(spark):
    # The cells are made up for this test.
    texts = ["[{'id': 5, 'name': \"Ana's\", 'job': 'Art'}]", "[{'id': 5, 'name': 'Ana's', 'job': 'Art'}]"]
    rows = spark.createDataFrame([(t,) for t in texts], "cell string").select(F.col("cell").rlike(PLAIN_CELL)).collect()
    assert [r[0] for r in rows] == [True, False]
