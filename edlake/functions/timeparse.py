"""Wall-clock timestamp parsing with an ordered list of formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from edlake.functions.text import col_of

# Formats tried in order; the first that fits the whole text wins.
TIMESTAMP_FORMATS: tuple[str, ...] = (
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy H:mm:ss",
    "M/d/yyyy h:mm:ss a",
    "M/d/yyyy H:mm",
)


def shape_of(fmt: str) -> str:
    """A regular expression every text that ``fmt`` accepts matches (digit
    counts are left open, so it never rejects what the parser accepts).

    Tried before the parse, it skips formats that cannot fit, which spares
    the parser a thrown and caught exception per failed attempt. Covers
    the pattern letters y, M, d, H, h, m, s and a; other characters must
    appear literally.
    """
    out, i = [], 0
    while i < len(fmt):
        ch = fmt[i]
        j = i
        while j < len(fmt) and fmt[j] == ch:
            j += 1
        run = j - i
        if ch == "y":
            out.append(r"[+-]?[0-9]+")
        elif ch in "MdHhms":
            out.append(r"[0-9]+")
        elif ch == "a":
            out.append(r"[AaPp][Mm]")
        elif ch.isalpha():
            raise ValueError(f"pattern letter {ch!r} has no shape")
        else:
            out.append(re_escape(ch * run))
        i = j
    return "^" + "".join(out) + "$"


def re_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def parse_wall_clock(c: str | Column, formats: Sequence[str] = TIMESTAMP_FORMATS) -> Column:
    """Parse text into ``timestamp_ntz``; text that fits no format, or names
    an impossible date, gives NULL.

    ``try_to_timestamp`` interprets the text in the session zone and the cast
    to ``timestamp_ntz`` reads it back in the same zone, so the wall-clock
    value survives exactly when the session zone has no daylight-saving gaps;
    :func:`edlake.config.prepare_session` pins it to UTC.
    """
    c = col_of(c)
    attempts = [F.when(c.rlike(shape_of(f)), F.try_to_timestamp(c, F.lit(f))) for f in formats]
    return F.coalesce(*attempts).cast("timestamp_ntz")


def combine_date_time(date_col: str | Column, time_col: str | Column) -> Column:
    """``date + ' ' + time``; NULL when either part is NULL."""
    return F.concat(col_of(date_col), F.lit(" "), col_of(time_col))
