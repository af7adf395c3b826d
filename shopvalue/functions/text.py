"""Case- and accent-insensitive text keys.

Two tag names are the same when they are equal after full Unicode case folding and
removal of accents (canonical decomposition, combining marks dropped). Spaces and
all other characters still count. Spark has no built-in full case folding
(``ß`` folds to ``ss``) nor decomposition, so the key is computed by a vectorised
pandas UDF: one Arrow batch at a time, inside the tasks that hold the rows.

Spellings of one name differ less: in case, in how accents are stored and in white space.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so Python workers need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_text(value: str) -> str:
    """Case-folded, decomposed text without combining marks."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", value).casefold())
    return "".join(ch for ch in folded if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def fold_key(name: Column) -> Column:
    """The comparison key of a name; null stays null."""
    return _fold_series(name)


def tidy_text(value: str) -> str:
    """Composed text without outer white space and with single spaces inside."""
    return " ".join(unicodedata.normalize("NFC", value).split())


@F.pandas_udf(T.StructType().add("tidy", T.StringType()).add("folded", T.StringType()))
def tidied(values: pd.Series) -> pd.DataFrame:
    """The tidied text, and the same in full case folding; both null for null."""
    tidy = values.map(tidy_text, na_action="ignore")
    return pd.DataFrame({"tidy": tidy, "folded": tidy.map(str.casefold, na_action="ignore")})
