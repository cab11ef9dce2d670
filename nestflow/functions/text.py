"""Column expressions that turn Python-literal cells into text Spark's JSON reader accepts.

Feeds dump ``cast`` and ``crew`` as Python ``repr`` of a list of dicts, sometimes
from a dumper that never escapes apostrophes.  Three repairs make that text
readable by ``from_json`` (which already accepts single-quoted strings):

* ``repair_quotes``: escape stray apostrophes inside single-quoted values;
* ``normalize_nulls``: rewrite ``None`` outside strings to ``null``;
* ``translate_hex_escapes``: rewrite Python's ``\\xNN`` escapes to ``\\u00NN``.

Everything here is a Spark built-in expression (regex extraction, higher-order
``transform``, ``array_join``), so it runs inside the JVM with no Python worker.
Patterns are Java regular expressions; quantifiers are possessive so long cells
(tens of kilobytes) never make the regex engine backtrack or recurse deeply.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted string with backslash escapes; an unterminated one runs to the end.
DOUBLE_QUOTED = r'"(?:[^"\\]++|\\(?s:.)?)*+(?:"|\z)'
# A single-quoted string with backslash escapes; an unterminated one runs to the end.
SINGLE_QUOTED = r"'(?:[^'\\]++|\\(?s:.)?)*+(?:'|\z)"
# A single-quoted dict value: from ": '" to the first later "'" followed by ", '" or "}".
QUOTED_VALUE = r": '(?s:.)*?'(?=, '|\})"
# Splits a cell into double-quoted strings, values, and runs of other text.
CELL_TOKEN = "(?s)" + DOUBLE_QUOTED + "|" + QUOTED_VALUE + r"""|[^":]++|."""
# Splits text outside values into single-quoted strings and other runs.
PLAIN_TOKEN = "(?s)" + SINGLE_QUOTED + r"|[^']++"
# An apostrophe with no backslash right before it.
BARE_APOSTROPHE = r"(?<!\\)'"
# A whole word: not preceded or followed by a letter, digit or underscore.
WORD_EDGE_BEFORE = r"(?<![\p{L}\p{N}_])"
WORD_EDGE_AFTER = r"(?![\p{L}\p{N}_])"
# A \xNN escape that is not itself escaped (an even run of backslashes may precede it).
HEX_ESCAPE = r"(?<!\\)((?:\\\\)*+)\\x([0-9a-fA-F]{2})"
# Splits text into \U escapes of valid characters, other escapes, and runs of other text.
LONG_ESCAPE_TOKEN = r"(?s)\\(?:U(?:000[0-9a-fA-F]|0010)[0-9a-fA-F]{4}|.)?|[^\\]++"

# What most cells are: a list of flat dicts as Python writes them, whose numbers are short and stand where numbers belong.
_NUMBER_KEY = "(?:id|cast_id|gender|order)'"
_NUMBER = r"(?:-?(?:0|[1-9]\d{0,8}+)|None)"
# A number that is quoted or beyond 32 bits, after its key.
_UNUSABLE_NUMBER = rf"('{_NUMBER_KEY}: )(?:'\d++'|[3-9]\d{{9}}|[1-9]\d{{10,}}+)(?=, '|\}})"
_ESCAPED = r"\\(?:x[0-9a-fA-F]{2}|u[0-9a-fA-F]{4}|[nrt\\]|'(?!, '|\}|:))"
_DOUBLE = r'"(?:[^"\\:\x00-\x1f]++|:(?! None))*+"'
# An apostrophe that the feed left bare in a string must not stand where a string could begin or end.
_INNER_APOSTROPHE = r"'(?!, '|\}|:)(?<!(?:\{|': |, |\\)')"


def _cell_pattern(*inner: str) -> str:
    """Java pattern of such a list; ``inner`` lists what single-quoted strings may hold besides plain characters."""
    single = rf"'(?:{'|'.join([r"[^'\\\x00-\x1f]++", *inner])})*+'(?=, '|\}})"
    pair = rf"'(?:{_NUMBER_KEY}: {_NUMBER}|(?!{_NUMBER_KEY})[a-z_]++': (?:{single}|{_DOUBLE}|None))"
    return rf"\A\[(?:\{{(?:{pair}(?:, (?=')|(?=\}})))*+\}}(?:,[ \n]++(?=\{{)|(?=\])))*+\]\z"


# Cells without a bare apostrophe, which need no search for one, and those that may have some.
PLAIN_CELL = _cell_pattern(_ESCAPED)
REGULAR_CELL = _cell_pattern(_ESCAPED, _INNER_APOSTROPHE)


def whole_word(word: str) -> str:
    """Java pattern matching ``word`` as a whole word."""
    return WORD_EDGE_BEFORE + word + WORD_EDGE_AFTER


def _tokens(col: Column, pattern: str) -> Column:
    return F.regexp_extract_all(col, F.lit(pattern), 0)


def _is_value(tok: Column) -> Column:
    return tok.startswith(": '")


def repair_quotes(col: Column) -> Column:
    """Backslash-escape apostrophes strictly inside single-quoted dict values.

    A value runs from ``: '`` to the first later ``'`` followed by ``, '`` or
    ``}``; double-quoted strings are skipped.  Already escaped apostrophes are
    left alone, so the repair is idempotent.  Null stays null.
    """

    def fix(tok: Column) -> Column:
        inner = tok.substr(F.lit(4), F.length(tok) - F.lit(4))
        escaped = F.regexp_replace(inner, F.lit(BARE_APOSTROPHE), F.lit(r"\\'"))
        return F.when(_is_value(tok), F.concat(F.lit(": '"), escaped, F.lit("'"))).otherwise(tok)

    return F.array_join(F.transform(_tokens(col, CELL_TOKEN), fix), "")


def _outside_strings(col: Column, rewrite) -> Column:
    """Apply ``rewrite`` to the parts of ``col`` outside quoted strings and values."""

    def plain(tok: Column) -> Column:
        return F.when(tok.startswith("'"), tok).otherwise(rewrite(tok))

    def top(tok: Column) -> Column:
        keep = _is_value(tok) | tok.startswith('"')
        inner = F.array_join(F.transform(_tokens(tok, PLAIN_TOKEN), plain), "")
        return F.when(keep, tok).otherwise(inner)

    return F.array_join(F.transform(_tokens(col, CELL_TOKEN), top), "")


def normalize_nulls(col: Column) -> Column:
    """Rewrite the whole word ``None`` to ``null`` wherever it is outside quoted text.

    Strings are single- or double-quoted with backslash escapes, and a dict value
    ends where ``repair_quotes`` says it does, so a stray apostrophe does not end
    it.  A name such as ``'Ray None'`` is left as is.
    """
    return _outside_strings(col, lambda t: F.regexp_replace(t, F.lit(whole_word("None")), F.lit("null")))


def translate_hex_escapes(col: Column) -> Column:
    r"""Rewrite each unescaped ``\xNN`` escape to the JSON form ``\u00NN``."""
    return F.regexp_replace(col, F.lit(HEX_ESCAPE), F.lit(r"$1\\u00$2"))


def translate_long_escapes(col: Column) -> Column:
    r"""Replace each ``\UNNNNNNNN`` escape, which JSON lacks, by its character or the form ``\uNNNN``."""

    def fix(tok: Column) -> Column:
        digits = tok.substr(3, 8)
        character = F.when(digits.startswith("0000"), F.concat(F.lit("\\u"), digits.substr(5, 4))).otherwise(
            F.decode(F.unhex(digits), "UTF-32")
        )
        return F.when(tok.startswith("\\U") & (F.length(tok) == 10), character).otherwise(tok)

    fixed = F.array_join(F.transform(_tokens(col, LONG_ESCAPE_TOKEN), fix), "")
    return F.when(col.contains("\\U"), fixed).otherwise(col)


def escape_tabs(col: Column) -> Column:
    """Escape tabs inside double-quoted strings and dict values, where JSON allows no raw ones."""

    def fix(tok: Column) -> Column:
        text = _is_value(tok) | tok.startswith('"')
        return F.when(text, F.replace(tok, F.lit("\t"), F.lit("\\t"))).otherwise(tok)

    fixed = F.array_join(F.transform(_tokens(col, CELL_TOKEN), fix), "")
    return F.when(col.contains("\t"), fixed).otherwise(col)


def replace_rules(col: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ``(pattern, replacement)`` rules in order, each to the previous result.

    Patterns are Java regular expressions and replacements may use ``$n`` groups.
    No rules leaves the column unchanged; null stays null.
    """
    out = col
    for pattern, replacement in rules:
        out = F.regexp_replace(out, F.lit(pattern), F.lit(replacement))
    return out


def clean_literal(col: Column) -> Column:
    """The full repair: quotes, then ``None``, then hex escapes (the order matters)."""
    return translate_hex_escapes(normalize_nulls(repair_quotes(col)))


def regular_literal(col: Column) -> Column:
    """``clean_literal`` for cells of the form ``REGULAR_CELL``, without taking them apart; null for all others."""
    text = F.replace(col, F.lit("': None"), F.lit("': null"))
    text = F.when(col.rlike(PLAIN_CELL), text).when(
        col.rlike(REGULAR_CELL), F.regexp_replace(text, F.lit(_INNER_APOSTROPHE), F.lit(r"\\'"))
    )
    # As the element of a list, the text is computed once, however often it is used.
    fixed = F.transform(F.array(text), lambda t: F.when(t.contains("\\x"), translate_hex_escapes(t)).otherwise(t))
    return F.get(fixed, F.lit(0))


def drop_unusable_numbers(col: Column) -> Column:
    """Write ``None`` for the numbers of a cell that are quoted or beyond 32 bits, which no reader can use."""
    return F.regexp_replace(col, F.lit(_UNUSABLE_NUMBER), F.lit("$1None"))
