"""Filter predicates shared by the reports."""

from __future__ import annotations

import math
import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.functions.columns import ColumnOrName, as_column


def all_not_null(*columns: ColumnOrName) -> Column:
    """True if none of the columns is null. Unlike ``dropna`` it is pushed down to the scan."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def is_number(column: ColumnOrName) -> Column:
    """True unless the value is null or NaN."""
    return as_column(column).isNotNull() & ~F.isnan(column)


def is_finite(column: ColumnOrName) -> Column:
    """True for finite numbers. Spark orders NaN above infinity, so the bounds exclude it too."""
    return (as_column(column) > -math.inf) & (as_column(column) < math.inf)


def equals_ignoring_case(column: ColumnOrName, text: str) -> Column:
    """True if the strings are equal when lowercased. Whitespace and accents are significant."""
    return F.lower(column) == F.lower(F.lit(text))


def matches_pattern(column: ColumnOrName, pattern: str) -> Column:
    """True if the string matches a case-sensitive LIKE pattern.

    Spark evaluates most patterns as regular expressions. Prefiltering on the pattern's longest
    literal substring is far cheaper, eliminates most rows and is pushed down to the scan.
    """
    longest_literal = max(re.split(r"\\.|[%_]", pattern), key=len)
    return as_column(column).contains(longest_literal) & as_column(column).like(pattern)
