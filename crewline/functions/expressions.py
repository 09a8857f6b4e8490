"""Column expressions: version order, time parsing, labels and list membership.

Everything here is a built-in Spark expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A time of day with a one- or two-digit hour 0-23 and two-digit minutes and seconds.
LOOSE_TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
# A time of day written exactly HH:mm:ss.
PADDED_TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def newest_first(date: str | Column = "UPDATE_DATE", time: str | Column = "UPDATE_TIME",
                 missing_is_newest: bool = True) -> list[Column]:
    """Sort order that puts a key's newest version first.

    Versions compare on the update date, then on the update time as text. By default a missing
    date outranks every date and a missing time outranks every time on its date, which is how
    the text stamp ``"<date> <time>"`` orders when a missing part is written ``NA``. With
    ``missing_is_newest=False`` missing parts sort last instead.
    """
    d, t = _col(date), _col(time)
    if missing_is_newest:
        return [d.desc_nulls_first(), t.desc_nulls_first()]
    return [d.desc_nulls_last(), t.desc_nulls_last()]


def stamp_ties(date: str | Column = "UPDATE_DATE", time: str | Column = "UPDATE_TIME") -> list[Column]:
    """The stamp columns themselves, for grouping rows that share a stamp."""
    return [_col(date), _col(time)]


def stamp_key(date: str | Column = "UPDATE_DATE", time: str | Column = "UPDATE_TIME") -> Column:
    """A struct whose maximum is the newest stamp, in the order of ``newest_first``."""
    return F.struct(_col(date).isNull(), _col(date), _col(time).isNull(), _col(time))


def version_stamp(date: str | Column = "UPDATE_DATE", time: str | Column = "UPDATE_TIME") -> Column:
    """Date written yyyy-MM-dd, a space, then the time as stored; a missing part is written ``NA``."""
    d = F.coalesce(F.date_format(_col(date), "yyyy-MM-dd"), F.lit("NA"))
    t = F.coalesce(_col(time).cast("string"), F.lit("NA"))
    return F.concat(d, F.lit(" "), t)


def hour_of_day(time: str | Column) -> Column:
    """Hour 0-23 of a ``H:mm:ss`` or ``HH:mm:ss`` text; null for null or any other form.

    The text is matched before anything is cast, so malformed values never fail the job.
    """
    t = _col(time)
    return F.when(t.rlike(LOOSE_TIME_PATTERN),
                  F.regexp_extract(t, r"^([0-9]{1,2}):", 1).cast("int")).cast("int")


def valid_padded_time(time: str | Column) -> Column:
    """True when the text is exactly ``HH:mm:ss`` with a valid hour, minute and second."""
    return _col(time).rlike(PADDED_TIME_PATTERN)


def seconds_of_day(time: str | Column) -> Column:
    """Seconds since midnight of ``H:mm:ss`` or ``HH:mm:ss`` text; null for null or any other form."""
    t = _col(time)
    parts = [F.substring(F.lpad(t, 8, "0"), start, 2).cast("int") for start in (1, 4, 7)]
    return F.when(t.rlike(LOOSE_TIME_PATTERN), parts[0] * 3600 + parts[1] * 60 + parts[2])


def fill_null(c: str | Column, value) -> Column:
    """Replace null with a constant."""
    return F.coalesce(_col(c), F.lit(value))


def in_list(c: str | Column, values: Iterable) -> Column:
    """Exact membership; null when the value is null."""
    return _col(c).isin(list(values))


def not_in_list(c: str | Column, values: Iterable) -> Column:
    """True unless the value is listed; a null value is kept (never listed)."""
    return ~F.coalesce(_col(c).isin(list(values)), F.lit(False))


def case_label(branches: Sequence[tuple[Column, object]], default) -> Column:
    """First true test wins; a test that is null counts as not true and falls through."""
    if not branches:
        return F.lit(default)
    expr = None
    for test, label in branches:
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(default))


def month_label(date: str | Column) -> Column:
    """yyyy-MM text of a date; null for a null date."""
    return F.date_format(_col(date), "yyyy-MM")


def date_offset(date: str | Column, days: int) -> Column:
    """The date shifted by whole days (negative goes back); null for a null date."""
    return F.date_add(_col(date), F.lit(int(days)))
