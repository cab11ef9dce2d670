"""A small credits CSV on disk, read by both CSV readers and carried through to name lookups."""

import pytest

from nestflow.operators import credits as C
from nestflow.sources.files import read_whole_files, scan_csv_files, scan_csv_texts
from nestflow.sources.tables import read_credits

# Made up for the test: doubled quotes, a multi-line cell, None, a stray apostrophe, one person in
# several roles, namesakes, a repeated record, empty lists and a movie id with leading zeros.
GOLDEN = (
    "cast,crew,id\n"
    "\"[{'character': 'Pilot', 'id': 1, 'name': 'Ada Lin', 'profile_path': None}, {'id': 2, 'name': \"\"Sam O'Day\"\"}]\","
    "\"[{'id': 1, 'job': 'Director', 'name': 'Ada Lin'}, {'id': 1, 'job': 'Writer', 'name': 'Ada Lin'}]\",10\n"
    "\"[{'id': 3, 'name': 'Ada Lin'},\n {'id': 2, 'name': 'Sam O'Day'}]\",[],9\n"
    "[],\"[{'id': 1, 'name': 'Ada Lin'}]\",007\n"
    "[],\"[{'id': 1, 'name': 'Ada Lin'}]\",007\n"
    "[],[],11\n"
)


@pytest.fixture(scope="module")
def golden_dir(tmp_path_factory):
    d = tmp_path_factory.mktemp("golden")
    (d / "part-1.csv").write_text(GOLDEN, encoding="utf-8")
    return str(d)


def check_pipeline(spark, raw):
    edges = C.credit_edges(raw)
    assert sorted((r.movie_id, r.person_id) for r in edges.collect()) == sorted(
        [("10", 1), ("10", 2), ("9", 3), ("9", 2), ("007", 1), ("007", 1)]
    )
    film = C.filmography(edges)
    assert {(r.person_id, r.person_name): list(r.movie_ids) for r in film.collect()} == {
        (1, "Ada Lin"): ["007", "10"], (2, "Sam O'Day"): ["10", "9"], (3, "Ada Lin"): ["9"]
    }
    assert {r.person_id: r.person_name for r in C.person_names(film).collect()} == {1: "Ada Lin", 2: "Sam O'Day", 3: "Ada Lin"}
    assert {r.person_name: list(r.person_ids) for r in C.name_index(film).collect()} == {"Ada Lin": [1, 3], "Sam O'Day": [2]}
    assert {r.person_id: list(r.movie_ids) for r in C.person_movies(film).collect()} == {
        1: ["007", "10"], 2: ["10", "9"], 3: ["9"]
    }
    names = spark.createDataFrame([("Ada Lin",), ("ada lin",), ("Nobody",)], "person_name string")
    got = sorted((r.person_name, r.person_id, tuple(r.movie_ids)) for r in C.lookup_people(names, C.name_index(film), C.person_movies(film)).collect())
    assert got == [("Ada Lin", 1, ("007", "10")), ("Ada Lin", 3, ("9",))]


def test_spark_csv_reader(spark, golden_dir):
    raw = scan_csv_files(spark, golden_dir, schema="cast string, crew string, id string")
    assert raw.count() == 5
    check_pipeline(spark, raw.withColumnRenamed("id", "movie_id"))


def test_per_file_text_reader(spark, golden_dir):
    files = read_whole_files(spark, golden_dir)
    assert files.first().length == len(GOLDEN.encode("utf-8"))
    raw = scan_csv_texts(spark, golden_dir)
    assert raw.count() == 5
    check_pipeline(spark, raw)


def test_reordered_header_is_rejected_by_spark_reader(spark, tmp_path):
    (tmp_path / "x.csv").write_text("id,cast,crew\n5,[],[]\n", encoding="utf-8")
    df = scan_csv_files(spark, str(tmp_path), schema="cast string, crew string, id string")
    with pytest.raises(Exception):
        df.collect()
    text = scan_csv_texts(spark, str(tmp_path)).collect()
    assert [(r.movie_id, r.cast, r.crew) for r in text] == [("5", "[]", "[]")]
