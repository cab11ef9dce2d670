"""Name normal forms for forgiving lookups.

A requested name and a credited spelling match loosely when their normal forms
are equal: ``%20`` read as a space, Unicode NFKD decomposition with combining
marks dropped, Unicode case folding, white space runs (no-break space
included) collapsed to one space, and the ends trimmed.

Spark SQL has no Unicode normalization or case folding function, so this is
a vectorized (Arrow-batched) pandas UDF.  Callers apply it to distinct names
only, which keeps the Python work proportional to the vocabulary rather than
to the number of rows.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Ship this module's code with the UDF itself, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_form(name: str | None) -> str | None:
    """The normal form of one name (see the module docstring)."""
    if name is None:
        return None
    text = name.replace("%20", " ")
    text = "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch))
    text = text.casefold()
    return " ".join(text.split())


@pandas_udf(StringType())
def _normal_form_udf(names: pd.Series) -> pd.Series:
    return names.map(normal_form, na_action="ignore")


def name_key(col: Column | str) -> Column:
    """Column of normal forms; null stays null."""
    return _normal_form_udf(F.col(col) if isinstance(col, str) else col)


def name_tokens(key: Column) -> Column:
    """The non-empty words of a normal form, split at spaces and hyphens."""
    return F.filter(F.split(key, "[ -]"), lambda t: t != "")
