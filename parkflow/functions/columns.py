"""Scalar rules as Spark Column expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first, as they appear in order-line descriptions.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]

# Shop order status to CRM status code.
ORDER_STATUS_CODES = {10: 2, 20: 1, 30: 690970000, 35: 690970001, 40: 690970002}

# Shop gender values to the CRM gender code; anything else stays unset.
GENDER_CODES = {"M": 1, "Male": 1, "F": 2, "Female": 2}

# Case type flags in the order their names are listed in a label.
CASE_TYPE_ORDER = [("enquiry", "Enquiry"), ("complaint", "Complaint"),
                   ("suggestion", "Suggestion"), ("compliment", "Compliment")]

# Report label shortening, applied in this order, case-sensitive.
LABEL_SHORTENINGS = [("Adult", "A"), ("Child", "C"), ("Senior", "S")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_null(c: Column | str) -> Column:
    """Trimmed text, with empty text as null."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def clean_email(c: Column | str) -> Column:
    """Email lower-cased and trimmed; blank as null. Emails are matched on this."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))


def positive_or_null(c: Column | str) -> Column:
    """The value when > 0, else null (unset: a zero never overwrites)."""
    c = _col(c)
    return F.when(c > 0, c)


def map_codes(c: Column | str, mapping: Mapping) -> Column:
    """Look a value up in a fixed code mapping; values not listed give null."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def stable_guid(text: Column | str) -> Column:
    """MD5 of the UTF-8 text laid out as a GUID whose first three groups are byte-reversed.

    This is the id a .NET ``new Guid(md5bytes)`` gives, so ids made here match ids
    made by the CRM side for the same text.
    """
    h = F.md5(_col(text))

    def byte(i: int) -> Column:
        return F.substring(h, 2 * i + 1, 2)

    return F.concat(
        byte(3), byte(2), byte(1), byte(0), F.lit("-"),
        byte(5), byte(4), F.lit("-"),
        byte(7), byte(6), F.lit("-"),
        F.substring(h, 17, 4), F.lit("-"), F.substring(h, 21, 12))


def subscriber_hash(email: Column | str) -> Column:
    """Mailing-list member key: lower-case hex MD5 of the normalized email."""
    return F.md5(F.lower(F.trim(_col(email))))


def age_years(dob: Column | str, as_of: Column | str) -> Column:
    """Age as the year of (0001-01-01 + days lived) minus 1.

    Elapsed days are laid on a calendar that starts at year 1, so near a birthday
    the result can differ from the true age; this matches the CRM's figure.
    """
    days = F.datediff(_col(as_of), _col(dob))
    return F.when(days >= 0, F.year(F.date_add(F.lit("0001-01-01").cast("date"), days)) - 1)


def convert_zone(ts: Column | str, zone: str, to_local: bool = True) -> Column:
    """UTC to a named zone's wall clock (``to_local``) or back."""
    return F.from_utc_timestamp(_col(ts), zone) if to_local else F.to_utc_timestamp(_col(ts), zone)


def undated_sentinel(c: Column | str) -> Column:
    """The 1900-01-01 'no date' sentinel as null."""
    c = _col(c)
    return F.when(F.to_date(c) != F.lit("1900-01-01").cast("date"), c)


def format_date(c: Column | str, with_time: bool = False) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss" if with_time else "yyyy-MM-dd")


def month_name(c: Column | str) -> Column:
    """English month name of a date."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.month(_col(c)))


def shorten_labels(c: Column | str, pairs: Sequence[tuple[str, str]] = LABEL_SHORTENINGS) -> Column:
    """Ordered, case-sensitive literal replacements, no trimming."""
    c = _col(c)
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c


def case_type_label(flags: Mapping[str, Column]) -> Column:
    """Names of the set case type flags joined with ', ' in the fixed order; '' if none."""
    return F.concat_ws(", ", *[F.when(flags[key], F.lit(name)) for key, name in CASE_TYPE_ORDER])


def first_by_order(value: Column, *order: Column) -> Column:
    """Aggregate: ``value`` of the row that is least by ``order`` (a total order).

    A partial (map-side) aggregate, so a hot key is combined before the shuffle.
    """
    return F.min_by(value, F.struct(*order))
