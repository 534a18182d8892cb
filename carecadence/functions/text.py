"""Name normalisation, the one step Spark has no built-in for (Unicode NFKC).

The helper module is pickled by value, so executors need only the standard
library to run it, not this package.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(r"\s+")


def normalise_name(text: str | None) -> str | None:
    """NFKC, full case folding, trimmed, whitespace runs collapsed to one space."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text).casefold().strip()
    return _SPACES.sub(" ", folded)


def _normalise_series(names: pd.Series) -> pd.Series:
    return names.map(normalise_name, na_action="ignore")


normalised_name = F.pandas_udf(_normalise_series, T.StringType())

cloudpickle.register_pickle_by_value(sys.modules[__name__])
