"""Removal of people from stored credits, raw text included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.text import DOUBLE_QUOTED, QUOTED_VALUE, SINGLE_QUOTED, whole_word
from nestflow.operators import credits as C
from nestflow.operators.nested import read_json
from nestflow.session import scratch_path
from nestflow.sources.tables import read_credits, read_table
from nestflow.versioned import write_version

# What a dict may hold besides other dicts; values end where the quote repair says they do.
DICT_TEXT = "|".join([DOUBLE_QUOTED, QUOTED_VALUE, SINGLE_QUOTED, r"""[^"':{}]++""", ":"])
INNER_DICT = r"\{(?:" + DICT_TEXT + r")*+\}"
# One element of a credit cell as written: a dict, whose values may be dicts, or a missing record.
ELEMENT = r"\{(?:" + DICT_TEXT + "|" + INNER_DICT + r")*+\}|" + whole_word("(?:None|null)")


def erase_from_cell(cell: Column, person_ids: Sequence[int]) -> Column:
    """A raw cast or crew cell without the dicts of ``person_ids``, numbers or quoted.

    The other dicts stay as they were written, and a cell without such a dict stays as it is.  A cell that
    names one of the ids but can't be read, or can't be cut into its dicts, becomes null: no repair made
    later may bring the person back.
    """
    ids = [str(int(p)) for p in person_ids]
    if not ids:
        return cell
    read = read_json(C.repaired(cell), "array<struct<id:string>>")
    written = F.regexp_extract_all(cell, F.lit(ELEMENT), F.lit(0))

    def rewrite(both: Column) -> Column:
        pairs = F.arrays_zip(both["read"].alias("read"), both["written"].alias("written"))
        kept = F.filter(pairs, lambda p: ~F.coalesce(p["read"]["id"].isin(ids), F.lit(False)))
        text = F.concat(F.lit("["), F.array_join(F.transform(kept, lambda p: p["written"]), ", "), F.lit("]"))
        return F.when(F.size(both["read"]) == F.size(both["written"]), F.when(F.size(kept) == F.size(pairs), cell).otherwise(text))

    # As the element of a list, both readings are made once, and only for cells that name an id.
    rewritten = F.get(F.transform(F.array(F.struct(read.alias("read"), written.alias("written"))), rewrite), F.lit(0))
    named = cell.rlike(r"(?<![0-9])(?:" + "|".join(ids) + r")(?![0-9])")
    return F.when(named, rewritten).otherwise(cell)


def erase_people(spark: SparkSession, tables_dir: str, person_ids: Sequence[int] = (500,), out_dir: str | None = None) -> DataFrame:
    """Remove people who asked to be forgotten from all stored credits and revisions, and write the cleaned rows.

    Every row stays, repeats included.  No index built from the result finds these ids, and all other ids keep
    their credits.  The table is written under ``out_dir``, or a fresh folder in the session's checkpoint folder.
    """
    rows = read_credits(spark, tables_dir).unionByName(read_table(spark, tables_dir, "credit_revisions"))
    cleaned = rows.withColumns({side: erase_from_cell(F.col(side), person_ids) for side in ("cast", "crew")})
    return spark.read.parquet(write_version(cleaned, f"{out_dir or scratch_path(spark, 'erased')}/credits"))
