"""A plain-Python reading of credit cells, used as an independent check of the Spark parser.

It scans each cell character by character, escapes stray apostrophes in
single-quoted values, and hands the text to ``ast.literal_eval``.  It runs on
one machine and is meant for small test tables only.
"""

from __future__ import annotations

import ast
import re

_VALUE_END = re.compile(r"'(?=, '|\})")
_BARE = re.compile(r"(?<!\\)'")
_INT32 = (-(2**31), 2**31 - 1)


def repair(text: str) -> str:
    out = []
    i, n = 0, len(text)
    while i < n:
        ch = text[i]
        if ch == '"':
            j = i + 1
            while j < n and text[j] != '"':
                j += 2 if text[j] == "\\" else 1
            j = min(j + 1, n)
            out.append(text[i:j])
            i = j
            continue
        if text.startswith(": '", i):
            m = _VALUE_END.search(text, i + 3)
            if m:
                out.append(": '" + _BARE.sub(r"\\'", text[i + 3 : m.start()]) + "'")
                i = m.end()
                continue
        out.append(ch)
        i += 1
    return "".join(out)


def _has_bool(v) -> bool:
    if isinstance(v, bool):
        return True
    if isinstance(v, dict):
        return any(_has_bool(k) or _has_bool(x) for k, x in v.items())
    if isinstance(v, (list, tuple, set)):
        return any(_has_bool(x) for x in v)
    return False


def read_cell(text):
    """Return the list of dicts in a cell, or None when the cell is unreadable."""
    if text is None:
        return None
    try:
        value = ast.literal_eval(repair(text))
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if isinstance(value, dict):
        value = [value]
    if not isinstance(value, list) or _has_bool(value):
        return None
    if any(x is not None and not isinstance(x, dict) for x in value):
        return None
    return value


def person_id(d):
    v = d.get("id")
    if type(v) is int and _INT32[0] <= v <= _INT32[1]:
        return v
    return None


def person_name(d):
    v = d.get("name")
    return v if isinstance(v, str) else None


def people(text):
    """(id, name) pairs of a cell in order, None for an unreadable cell."""
    cell = read_cell(text)
    if cell is None:
        return None
    return [None if d is None else (person_id(d), person_name(d)) for d in cell]
