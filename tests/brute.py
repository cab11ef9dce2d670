"""Plain-Python versions of the credit queries, for comparison on small tables.

These loop over rows on one machine; they exist only to check the Spark jobs.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

from literal_reader import _VALUE_END, people, person_id, person_name, read_cell, repair



def load(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _is_word_char(ch):
    return ch.isalnum() or ch == "_"


def normalize(text):
    """None -> null outside strings, with values delimited as the quote repair sees them."""
    if text is None:
        return None
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch == '"' or ch == "'":
            j = i + 1
            while j < n and text[j] != ch:
                j += 2 if text[j] == "\\" else 1
            j = min(j + 1, n)
            out.append(text[i:j])
            i = j
            continue
        if text.startswith(": '", i):
            m = _VALUE_END.search(text, i + 3)
            if m:
                out.append(text[i : m.end()])
                i = m.end()
                continue
        if (
            text.startswith("None", i)
            and (i == 0 or not _is_word_char(text[i - 1]))
            and (i + 4 >= n or not _is_word_char(text[i + 4]))
        ):
            out.append("null")
            i += 4
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def hexfix(text):
    if text is None:
        return None
    return re.sub(r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})", r"\1\\u00\2", text)


def clean(text):
    return None if text is None else hexfix(normalize(repair(text)))


def repair_or_none(text):
    return None if text is None else repair(text)


def replace_literals(text):
    if text is None:
        return None
    for w, r in (("None", "null"), ("True", "true"), ("False", "false")):
        text = re.sub(r"(?<![^\W])" + w + r"(?![^\W])", r, text)
    return text


def edges(credits, lenient=False):
    out = []
    for r in credits:
        a, b = people(r["cast"]), people(r["crew"])
        if a is None or b is None:
            if not lenient:
                continue
            a, b = a or [], b or []
        seen = []
        for p in a + b:
            key = (None, None) if p is None else p
            if key not in seen:
                seen.append(key)
        out.extend((r["movie_id"], pid, name) for pid, name in seen)
    return out


def filmography(edge_rows):
    g = defaultdict(set)
    for m, pid, name in edge_rows:
        g[(pid, name)].add(m)
    return {k: sorted(v) for k, v in g.items()}


def _name_key(name):
    return (name is not None, name or "")


def person_names(film):
    best = {}
    for (pid, name), movies in film.items():
        if pid is None:
            continue
        key = (len(movies), _name_key(name))
        if pid not in best or key > best[pid][0]:
            best[pid] = (key, name)
    return {pid: v[1] for pid, v in best.items()}


def name_index(film):
    g = defaultdict(set)
    for (pid, name) in film:
        if pid is not None and name is not None:
            g[name].add(pid)
    return {k: sorted(v) for k, v in g.items()}


def person_movies(edge_rows):
    g = defaultdict(set)
    for m, pid, _ in edge_rows:
        if pid is not None:
            g[pid].add(m)
    return {k: sorted(v) for k, v in g.items()}


def lookup(names, idx, movies):
    out = []
    for name in sorted({n for n in names if n is not None}):
        for pid in idx.get(name, []):
            out.append((name, pid, movies[pid]))
    return out


def cells(credits):
    """Per row: (row, cast dicts or None, crew dicts or None)."""
    return [(r, read_cell(r["cast"]), read_cell(r["crew"])) for r in credits]


def dicts(cell):
    return [d for d in cell if d is not None]


def text_or_none(v):
    return v if isinstance(v, str) else None


def raw_id(d):
    if "id" not in d or d["id"] is None:
        return None
    v = d["id"]
    return v if isinstance(v, str) else str(v)


def null_low(v):
    return (v is not None, v if v is not None else "")
