"""Column expressions that type, clean and enrich landed text.

Every function takes and returns a ``Column`` built only from Spark built-ins,
so whole tables are transformed inside whole-stage codegen with no Python on
the row path.  Parsers are lenient: text that does not have the expected shape
gives NULL, never an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import schemas

ColumnLike = Column | str

# Shapes accepted by the lenient parsers.
INT_TEXT = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_TEXT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *\z"
ISO_DATE_PREFIX = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?\z"
DAY_MONTH_YEAR = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DAY_MONTH_YY = r"^[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: ColumnLike) -> Column:
    """Integer text with an optional sign and surrounding spaces, else NULL.

    ``'2.0'``, ``'N/A'`` and values outside the INT range give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), F.trim(c).try_cast("int"))


def parse_decimal(c: ColumnLike) -> Column:
    """Decimal text with a point as separator, as DOUBLE, else NULL.

    A comma decimal (``'0,50'``) or a currency prefix (``'S/ 0.50'``) is NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).try_cast("double"))


def parse_iso_date(c: ColumnLike) -> Column:
    """Year-month-day with one- or two-digit month and day, optionally followed
    by a space or ``T`` and anything (a time); NULL unless a real date."""
    c = _col(c)
    y = F.regexp_extract(c, ISO_DATE_PREFIX, 1)
    m = F.regexp_extract(c, ISO_DATE_PREFIX, 2)
    d = F.regexp_extract(c, ISO_DATE_PREFIX, 3)
    text = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(c.rlike(ISO_DATE_PREFIX), F.try_to_date(text, "yyyy-MM-dd"))


def parse_day_month_year(c: ColumnLike) -> Column:
    """Exactly ``dd/MM/yyyy`` with two-digit day and month; NULL unless a real
    date (``'5/6/2025'`` and ``'00/00/0000'`` are NULL)."""
    c = _col(c)
    return F.when(c.rlike(DAY_MONTH_YEAR), F.try_to_date(c, "dd/MM/yyyy"))


def parse_day_month_yy(c: ColumnLike) -> Column:
    """Exactly ``dd-MM-yy``; the year is 2000 plus ``yy``."""
    c = _col(c)
    return F.when(c.rlike(DAY_MONTH_YY), F.try_to_date(c, "dd-MM-yy"))


def trim_text(c: ColumnLike) -> Column:
    """Removes leading and trailing spaces; tabs and inner spaces stay."""
    return F.trim(_col(c))


def normalize_code(c: ColumnLike) -> Column:
    """Trims spaces and upper-cases: invoices and customer types."""
    return F.upper(F.trim(_col(c)))


def normalize_name(c: ColumnLike) -> Column:
    """Trims spaces, lower-cases, then upper-cases the first character and every
    character after a space.  A hyphen or apostrophe does not start a word."""
    return F.initcap(F.trim(_col(c)))


def decode_status(
    code: ColumnLike,
    labels: Mapping[int, str] = schemas.STATUS_LABELS,
    default: str = schemas.STATUS_DEFAULT,
) -> Column:
    """Maps an integer status code to its label; anything else is ``default``."""
    code = _col(code)
    expr = None
    for value, label in labels.items():
        expr = (F.when(code == value, label) if expr is None else expr.when(code == value, label))
    return expr.otherwise(default) if expr is not None else F.lit(default)


def split_customer_code(code: ColumnLike) -> tuple[Column, Column]:
    """Splits ``<customer id>-<document number>`` on every hyphen.

    Returns the first piece as an INT customer id (NULL unless integer text)
    and the second piece, untrimmed, as the document number (NULL when there
    is no hyphen).  Later pieces are ignored.
    """
    parts = F.split(_col(code), "-")
    return parse_int(F.get(parts, 0)), F.get(parts, 1)


def pad_document(c: ColumnLike, width: int = schemas.DOCUMENT_WIDTH) -> Column:
    """Left-pads with zeros to ``width``; longer values stay whole."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def classify_document(c: ColumnLike) -> Column:
    """Document type from a padded document number.

    Length 8 is ``DNI``; length 11 starting ``10`` is ``RUC10`` and starting
    ``20`` is ``RUC20``; anything else, NULL included, is the text ``NULL``.
    """
    c = _col(c)
    n = F.length(c)
    return (
        F.when(n == 8, "DNI")
        .when((n == 11) & c.startswith("10"), "RUC10")
        .when((n == 11) & c.startswith("20"), "RUC20")
        .otherwise(schemas.DOCUMENT_UNKNOWN)
    )


def full_name(given: ColumnLike, family: ColumnLike) -> Column:
    """Joins two names with a space; NULL if either is NULL."""
    return F.concat(_col(given), F.lit(" "), _col(family))


def days_open(
    status: ColumnLike,
    ordered: ColumnLike,
    as_of: _dt.date,
    open_statuses: Sequence[str] = schemas.OPEN_STATUSES,
) -> Column:
    """Days from the order date to ``as_of`` for open orders, else NULL."""
    return F.when(
        _col(status).isin(list(open_statuses)), F.datediff(F.lit(as_of), _col(ordered))
    )


def aging_bucket(
    days: ColumnLike,
    buckets: Sequence[tuple[int, str]] = schemas.AGING_BUCKETS,
    overflow: str = schemas.AGING_OVERFLOW,
) -> Column:
    """Buckets a day count by inclusive upper bounds; NULL stays NULL."""
    days = _col(days)
    expr = F.when(days.isNull(), F.lit(None).cast("string"))
    for bound, label in buckets:
        expr = expr.when(days <= bound, label)
    return expr.otherwise(overflow)


def period_key(date: ColumnLike) -> Column:
    """The month of a date as ``yyyyMM`` text."""
    return F.date_format(_col(date), "yyyyMM")


def cutoff_period(as_of: _dt.date, months_back: int = schemas.LOOKBACK_MONTHS) -> str:
    """The month ``months_back`` before the as-of month, as ``yyyyMM``."""
    month = as_of.year * 12 + (as_of.month - 1) - months_back
    return f"{month // 12:04d}{month % 12 + 1:02d}"


def cutoff_period_col(as_of: ColumnLike, months_back: int = schemas.LOOKBACK_MONTHS) -> Column:
    """Column form of :func:`cutoff_period` for a DATE column."""
    return F.date_format(F.add_months(F.trunc(_col(as_of), "MM"), -months_back), "yyyyMM")


def line_subtotal(units: ColumnLike, price: ColumnLike) -> Column:
    """Units times unit price as an unrounded DOUBLE; offers give no discount."""
    return _col(units).cast("double") * _col(price)


def store_from_filename(name: ColumnLike) -> Column:
    """The store is the file name up to its first dot."""
    return F.substring_index(_col(name), ".", 1)


def base_name(path: ColumnLike) -> Column:
    """The text after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)


def utc_date(ts: ColumnLike) -> Column:
    """The UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def utc_month(ts: ColumnLike) -> Column:
    """The UTC month of a TIMESTAMP as ``yyyyMM``."""
    return period_key(utc_date(ts))


def is_blank(c: ColumnLike) -> Column:
    """Non-NULL text that is empty or only spaces and tabs."""
    c = _col(c)
    return c.isNotNull() & c.rlike(r"^[ \t]*\z")
