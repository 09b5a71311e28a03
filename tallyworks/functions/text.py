"""Text normalization for string comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName

# Spark has no function for Unicode normalization, but it ships the ICU library for its collations.
_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text, normalize it to NFC, and collapse and trim whitespace."""
    lowercased = F.lower(text)
    composed = F.java_method(
        F.lit(_NORMALIZER), F.lit("compose"), lowercased, F.lit(False)
    )
    collapsed = F.regexp_replace(composed, r"\p{IsWhite_Space}+", " ")
    return F.when(lowercased.isNotNull(), F.trim(collapsed))
