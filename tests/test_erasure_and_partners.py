"""Erased people, name suggestions and files sent back to partners, against plain Python."""

import glob
import re
from collections import Counter, defaultdict
from urllib.parse import unquote

import brute
import pytest
from literal_reader import people, read_cell
from pyspark.sql import functions as F
from test_files_and_deliveries import partner_records

from nestflow.functions.names import normal_form
from nestflow.plans import erasure, names, partners


def without(text, person):
    """The cell cut at the breaks between its dicts, less those of ``person``."""
    read = read_cell(text)
    if read is None:
        return None if text and re.search(rf"(?<![0-9]){person}(?![0-9])", text) else text
    gone = [d is not None and str(d.get("id")) == str(person) for d in read]
    written = re.split(r"(?<=\}),\s*(?=\{)", text.strip()[1:-1])
    if not any(gone):
        return text
    assert len(written) == len(read)
    return "[" + ", ".join(w for w, g in zip(written, gone) if not g) + "]"


def test_erased_person_is_gone_and_all_others_stay(spark, tables_dir, tmp_path):
    stored = brute.load(tables_dir, "credits") + brute.load(tables_dir, "credit_revisions")
    columns = ("movie_id", "cast", "crew", "src_file")
    want = Counter((r["movie_id"], without(r["cast"], 500), without(r["crew"], 500), r["src_file"]) for r in stored)
    cleaned = erasure.erase_people(spark, tables_dir, out_dir=str(tmp_path)).cache()
    assert Counter(tuple(r[c] for c in columns) for r in cleaned.collect()) == want
    assert want != Counter(tuple(r[c] for c in columns) for r in stored)
    again = cleaned.where(~F.col("cast").eqNullSafe(erasure.erase_from_cell(F.col("cast"), [500])) | ~F.col("crew").eqNullSafe(erasure.erase_from_cell(F.col("crew"), [500])))
    assert again.count() == 0


@pytest.mark.parametrize(
    "cell, left",
    [
        ("[{'id': 5, 'name': 'A'},\n {'id': '7', 'name': 'Jo's {7}'}, None]", "[{'id': 5, 'name': 'A'}, None]"),
        ("{'id': 7}", "[]"),
        ("[{'id': 77, 'name': 'Agent 7'}]", "[{'id': 77, 'name': 'Agent 7'}]"),
        ("[{'id': 1, 'more': {'id': 7}}, {'more': {'a': 'b'}, 'id': 7}]", "[{'id': 1, 'more': {'id': 7}}]"),
        ("[{'id': 7, 'na", None),
        ("[{'id': 71, 'na", "[{'id': 71, 'na"),
        ("", ""),
        (None, None),
    ],
)
def test_erased_from_odd_cells(spark, cell, left):
    row = spark.createDataFrame([(cell,)], "cell string").select(erasure.erase_from_cell(F.col("cell"), [7, 9])).first()
    assert row[0] == left


def test_name_suggestions(spark, tables_dir, tmp_path):
    edges = brute.edges(brute.load(tables_dir, "credits"))
    movies, chosen = brute.person_movies(edges), brute.person_names(brute.filmography(edges))
    begun = defaultdict(set)
    for person, name in {(p, n) for _, p, n in edges if p is not None and n is not None}:
        key = normal_form(name)
        for n in range(1, len(key) + 1):
            if key[n - 1] != " ":
                begun[key[:n]].add(person)
    want = {t: [(p, chosen[p], len(movies[p])) for p in sorted(ids, key=lambda p: (-len(movies[p]), p))[:10]] for t, ids in begun.items()}
    got = names.name_suggestions(spark, tables_dir, out_dir=str(tmp_path)).collect()
    assert len(got) == len(want) and {r.typed: [tuple(s) for s in r.suggestions] for r in got} == want


def credited(*cells):
    read = [people(c) for c in cells]
    return None if None in read else {p[0] for side in read for p in side if p and p[0] is not None}


def test_corrected_partner_files(spark, tables_dir, tmp_path):
    ours = {}
    order = lambda r: (r["dumped_at"], r["landed_at"], brute.null_low(r["cast"]), brute.null_low(r["crew"]))
    for row in brute.load(tables_dir, "credits"):
        ours[row["movie_id"]] = max(row, ours.get(row["movie_id"], row), key=order)
    want, dialects = {}, {}
    for file in brute.load(tables_dir, "partner_files"):
        theirs = defaultdict(set)
        dialects[file["path"]] = file
        for _, _, movie, cast, crew in partner_records(file):
            if movie is not None:
                theirs[movie] |= credited(cast, crew) or set()
        feed = {m: credited(ours[m]["cast"], ours[m]["crew"]) for m in theirs if m in ours}
        if wrong := sorted(m for m, ids in feed.items() if ids is not None and ids != theirs[m]):
            want[file["path"]] = [(m, ours[m]["cast"], ours[m]["crew"]) for m in wrong]
    got = partners.correct_partner_files(spark, tables_dir, str(tmp_path)).collect()
    assert want and {r.path: r.movies for r in got} == {path: len(records) for path, records in want.items()}
    for r in got:
        read = partner_records(dialects[r.path] | {"content": r.content, "null_marker": None})
        assert [record[2:] for record in read] == want[r.path]
        assert r.content.startswith("id{0}cast{0}crew\n".format(dialects[r.path]["separator"]))
    written = {}
    for path in glob.glob(f"{tmp_path}/files/v=1/path=*/*.txt"):
        with open(path, encoding="utf-8", newline="") as text:
            written[unquote(path.split("/path=")[1].split("/")[0])] = text.read()
    assert written == {r.path: r.content for r in got}
