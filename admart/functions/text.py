"""Search-term text normalisation.

Users type the same term with different case, spacing and accent forms
(composed or decomposed).  Reports that merge such variants key them by a
normalised term: Unicode NFC, lower-cased, trimmed, inner white space runs
collapsed to one space.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_text(value: str | None) -> str | None:
    """Plain-Python form of the normalisation (used per Arrow batch)."""
    if value is None:
        return None
    folded = unicodedata.normalize("NFC", value).lower()
    return " ".join(folded.split())


@pandas_udf(StringType())
def _normalize_batch(values: pd.Series) -> pd.Series:
    # Spark has no built-in Unicode normalisation, so NFC runs here, one Arrow
    # batch at a time.
    return values.map(normalize_text, na_action="ignore")


def normalize_term(term: Column) -> Column:
    """Normalised search term (NULL stays NULL)."""
    return _normalize_batch(term)
