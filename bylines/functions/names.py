"""Spelling keys for finding variant spellings of one name.

The key of a string is its Unicode NFC form, lower-cased with Unicode default
case mapping, with white space removed at both ends and every inner run of
white space collapsed to one U+0020.  Spark has no Unicode normalisation
function, so the key is a vectorised pandas UDF.  Callers apply it to distinct
values after aggregating, so the Python work is bounded by the vocabulary
(bylines, departments, sites), not by the number of articles.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters with the Unicode White_Space property, as a regex class.
WHITE_SPACE_CLASS = (
    "[\\u0009-\\u000D\\u0020\\u0085\\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)

_RUNS = re.compile(WHITE_SPACE_CLASS + "+")

# The key runs in Python workers: ship this module's code with the function
# so that executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_key_python(value: str | None) -> str | None:
    """The spelling key of one string (``None`` stays ``None``)."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", value).lower()
    return _RUNS.sub(" ", folded).strip(" ")


@F.pandas_udf(T.StringType())
def _name_key_udf(values: pd.Series) -> pd.Series:
    return values.map(name_key_python, na_action="ignore")


def name_key(col: Column | str) -> Column:
    """Spelling key column of a string column (see the module docstring)."""
    return _name_key_udf(F.col(col) if isinstance(col, str) else col)
