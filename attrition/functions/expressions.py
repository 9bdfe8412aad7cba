"""Scalar column expressions.

Everything here returns a ``Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and works the
same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a label keeps: ASCII letters, digits, underscore, whitespace.
_NOT_LABEL_CHAR = r"[^A-Za-z0-9_\s]"

# Caption that precedes a class name on the dashboard's pie chart.
CAPTION_PREFIX = "Prédiction "

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(c: Column | str) -> Column:
    """Remove every character that is not an ASCII letter, digit, ``_`` or whitespace."""
    return F.regexp_replace(_col(c), _NOT_LABEL_CHAR, "")


def lowercase(c: Column | str) -> Column:
    """Lower-case without trimming."""
    return F.lower(_col(c))


def normalize_label(c: Column | str) -> Column:
    """The scorer's label cleaning: strip punctuation, then lower-case; null stays null."""
    return lowercase(strip_punctuation(c))


def label_class(normalized: Column | str) -> Column:
    """1 for a normalised ``true``, 0 for ``false``, null for anything else."""
    n = _col(normalized)
    return F.when(n == "true", F.lit(1)).when(n == "false", F.lit(0)).cast("int")


def trim_blanks(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def yes_flag(c: Column | str, ignore_case: bool = False) -> Column:
    """1 when the plan text means yes, else 0; null gives 0.

    By default only the exact text ``yes`` counts, as the scorer has always
    done.  With ``ignore_case`` the text is trimmed and lower-cased first.
    """
    text = _col(c)
    if ignore_case:
        text = F.lower(trim_blanks(text))
    return F.when(text == "yes", F.lit(1)).otherwise(F.lit(0)).cast("int")


def prediction_label(c: Column | str) -> Column:
    """Class number to text: 0 is ``False``, 1 is ``True``, anything else ``Unknown``."""
    p = _col(c)
    return F.when(p == 0, F.lit("False")).when(p == 1, F.lit("True")).otherwise(F.lit("Unknown"))


def churn_indicator(c: Column | str) -> Column:
    """1 when the stored prediction is exactly ``True``, else 0 (null included)."""
    return F.when(_col(c) == "True", F.lit(1)).otherwise(F.lit(0)).cast("int")


def class_probability(c: Column | str, index: int = 1) -> Column:
    """Zero-based element of a probability array; null when missing or too short."""
    return F.get(_col(c), index)


def class_caption(c: Column | str, prefix: str = CAPTION_PREFIX) -> Column:
    """Display caption of a class: the prefix, then the class text or ``None`` for null."""
    return F.concat(F.lit(prefix), F.coalesce(_col(c), F.lit("None")))


def is_nan_safe(c: Column | str) -> Column:
    """True when a value is NaN; false for null and for non-float values."""
    return F.coalesce(F.isnan(_col(c)), F.lit(False))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to its UTC hour, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
