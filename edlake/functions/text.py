"""Text helpers: NA tokens, Unicode trimming, lenient numbers and labels.

All helpers return ``Column`` expressions built from Spark built-ins, so they
stay inside whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact, untrimmed, case-sensitive tokens that a CSV export uses for a missing
# value (the pandas ``read_csv`` default NA list).
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Lower-cased, trimmed admission-flag spellings and the label each gives.
POSITIVE_FLAGS: tuple[str, ...] = ("admission", "1", "true", "yes")
NEGATIVE_FLAGS: tuple[str, ...] = ("not admission", "0", "false", "no")

# Plain decimal text: optional sign, digits with an optional point, optional
# exponent. Rejects hex floats, type suffixes (12d, 3f), inf and NaN.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# The Unicode White_Space characters: tab to carriage return, space, next
# line, no-break space, ogham space, en quad to hair space, line and
# paragraph separators, narrow no-break space, medium mathematical space
# and ideographic space.
UNICODE_SPACES = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_ANY_SPACE_RUN = r"(?U)\s+"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: str | Column, tokens: Sequence[str] = NA_TOKENS) -> Column:
    """NULL when the value is exactly one of ``tokens``; else the value."""
    c = col_of(c)
    return F.when(~c.isin(list(tokens)), c)


def unicode_trim(c: str | Column) -> Column:
    """Strip leading and trailing Unicode whitespace; keeps case and inner
    text. A character-set trim, much cheaper than a Unicode regex."""
    return F.trim(col_of(c), F.lit(UNICODE_SPACES))


def name_key(c: str | Column) -> Column:
    """Case- and spacing-insensitive key: lower-case, one space per blank run."""
    squeezed = F.regexp_replace(F.lower(col_of(c)), _ANY_SPACE_RUN, " ")
    return F.regexp_replace(squeezed, r"^ | $", "")


def plain_double(c: str | Column) -> Column:
    """Trimmed plain decimal text as a double, else NULL (never an error)."""
    # Text beyond the range of doubles would become infinity. Few values have
    # blanks around them, and trimming costs more than the rest.
    return F.coalesce(*[F.when(t.rlike(PLAIN_DECIMAL) & (F.abs(t.try_cast("double")) < float("inf")), t.try_cast("double"))
                        for t in (col_of(c), unicode_trim(c))])


def admission_label(c: str | Column) -> Column:
    """Map a raw admission flag to 1, 0 or NULL after trim and lower-case."""
    s = F.lower(unicode_trim(c))
    return (
        F.when(s.isin(list(POSITIVE_FLAGS)), F.lit(1))
        .when(s.isin(list(NEGATIVE_FLAGS)), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def category_or_missing(c: str | Column, missing_label: str | None = "nan") -> Column:
    """Unicode-trimmed category text; NULL becomes ``missing_label``."""
    t = unicode_trim(c)
    if missing_label is None:
        return t
    return F.coalesce(t, F.lit(missing_label))


def is_missing_category(c: str | Column) -> Column:
    """True for NULL and for any casing or padding of the text 'nan'."""
    c = col_of(c)
    return c.isNull() | (F.lower(F.trim(c)) == "nan")
