"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Devanagari digits zero to nine, and their ASCII counterparts.
DEVANAGARI_DIGITS = "०१२३४५६७८९"
ASCII_DIGITS = "0123456789"

# Bikram Sambat month names as used in folder names, in calendar order from
# baisakh; the fiscal year starts with shrawan.
BS_MONTHS = (
    "baisakh", "jestha", "asar", "shrawan", "bhadra", "asoj",
    "kartik", "mangsir", "poush", "magh", "falgun", "chaitra",
)

# Report topics that have a cleaner, and every topic a landing folder may hold.
REPORT_TOPICS = ("budget_expense", "quadrimester_expense", "local_activities")
ALL_TOPICS = REPORT_TOPICS + ("health_employee_details",)

# Any run of white space, Unicode separators (such as the no-break space) included.
WHITESPACE_RUN = r"[\s\p{Z}]+"
# The same characters one by one, for trimming, which needs no search through the text.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                               0x205F, 0x3000]))
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
PLAIN_WHOLE = r"^-?[0-9]+$"
# The number in a text that holds nothing else but outer white space.
LONE_DECIMAL = r"^[\s\p{Z}]*(-?[0-9]+(?:\.[0-9]+)?)[\s\p{Z}]*\z"
LONE_WHOLE = r"^[\s\p{Z}]*(-?[0-9]+)[\s\p{Z}]*\z"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(c: Column | str) -> Column:
    """Devanagari digits become ASCII; every other character stays."""
    return F.translate(col_(c), DEVANAGARI_DIGITS, ASCII_DIGITS)


def strip_outer_whitespace(c: Column | str) -> Column:
    return F.btrim(col_(c), F.lit(WHITESPACE))


def squash_whitespace(c: Column | str) -> Column:
    """Each run of Unicode white space becomes one space, then trimmed."""
    return strip_outer_whitespace(F.regexp_replace(col_(c), WHITESPACE_RUN, " "))


def _amount_characters(c: Column | str, drop_brackets: bool) -> Column:
    dropped = ",()" if drop_brackets else ","
    return F.translate(col_(c), DEVANAGARI_DIGITS + dropped, ASCII_DIGITS)


def amount_text(c: Column | str, drop_brackets: bool = False) -> Column:
    """Cell text reduced to the characters of a number.

    Devanagari digits become ASCII, commas (and with ``drop_brackets`` the
    characters ``(`` and ``)``) are removed, outer white space is trimmed.
    """
    return strip_outer_whitespace(_amount_characters(c, drop_brackets))


def is_blank(c: Column | str) -> Column:
    """True for null cells and cells holding only white space."""
    c = col_(c)
    return c.isNull() | (strip_outer_whitespace(c) == F.lit(""))


def parse_amount(c: Column | str, scale: str = "decimal(20,2)", drop_brackets: bool = False,
                 negative: bool = False) -> Column:
    """Cell text as a decimal, or as a whole number for ``bigint``; null for blank or unparsable text.

    Bracketed amounts lose their brackets and stay positive unless
    ``negative`` asks for the accounting sign.
    """
    # The text is named once only: a sheet row has up to ten amounts, and Java leaves very long methods uncompiled.
    number = F.regexp_extract(_amount_characters(c, drop_brackets), LONE_WHOLE if scale == "bigint" else LONE_DECIMAL, 1)
    value = number.try_cast(scale)
    if drop_brackets and negative:
        bracketed = strip_outer_whitespace(ascii_digits(c)).rlike(r"^\(.*\)$")
        value = F.when(bracketed, -value).otherwise(value)
    return value


def amount_reject_reason(c: Column | str, scale: str = "decimal(20,2)",
                         drop_brackets: bool = False) -> Column:
    """Why a cell cannot be read as an amount; null when it can or is blank."""
    text = amount_text(c, drop_brackets)
    return (
        F.when(is_blank(c), F.lit(None).cast("string"))
        .when(~text.rlike(PLAIN_WHOLE if scale == "bigint" else PLAIN_DECIMAL), F.lit("not_a_number"))
        .when(text.try_cast(scale).isNull(), F.lit("out_of_range"))
    )


def is_surely_amount(c: Column | str, scale: str = "decimal(20,2)") -> Column:
    """True for cells that one look shows to be readable amounts, or empty; others may still be.

    Spares most cells the closer look of :func:`amount_reject_reason`.  Only numbers with
    room to spare in ``scale`` count, as rounding may add a digit.
    """
    digit = f"[0-9{DEVANAGARI_DIGITS}]"
    if scale == "bigint":
        room, fraction = 18, ""
    else:
        precision, places = map(int, scale[len("decimal("):-1].split(","))
        room, fraction = precision - places - 1, rf"(?:\.{digit}{{1,15}})?"
    c = col_(c)
    return c.isNull() | c.rlike(rf"^(?:-?{digit}[,0-9{DEVANAGARI_DIGITS}]{{0,{room - 1}}}{fraction})?\z")


def devanagari_fiscal_year(c: Column | str) -> Column:
    """First Devanagari ``YYYY/YY`` in a text as ASCII ``YYYY-YY``; else null."""
    d = "[०-९]"
    raw = F.regexp_extract(col_(c), f"({d}{{4}}/{d}{{2}})", 1)
    ascii_ = ascii_digits(raw)
    return F.when(raw != "", F.concat(F.substring(ascii_, 1, 4), F.lit("-"), F.substring(ascii_, 6, 2)))


def banner_fiscal_year(c: Column | str) -> Column:
    """First ``NNNN/NN`` of a banner, digits made ASCII first, as ``NNNN-NN``."""
    t = ascii_digits(c)
    pat = r"([0-9]{4})/([0-9]{2})"
    return F.when(t.rlike(pat), F.concat(F.regexp_extract(t, pat, 1), F.lit("-"), F.regexp_extract(t, pat, 2)))


def banner_period(c: Column | str) -> tuple[Column, Column]:
    """Start and end of the first ``date-date`` pair of a banner, as BS text.

    BS dates are never turned into calendar dates: day 32 is valid.
    """
    t = ascii_digits(c)
    pat = r"([0-9]{4}/[0-9]{2}/[0-9]{2})[\s\p{Z}]*-[\s\p{Z}]*([0-9]{4}/[0-9]{2}/[0-9]{2})"
    found = t.rlike(pat)
    return (F.when(found, F.regexp_extract(t, pat, 1)), F.when(found, F.regexp_extract(t, pat, 2)))


def month_no(c: Column | str) -> Column:
    """Position 1-12 of a BS month name from baisakh; null when unknown."""
    pos = F.array_position(F.array(*[F.lit(m) for m in BS_MONTHS]), col_(c)).cast("int")
    return F.when(pos > 0, pos)


def fiscal_month(c: Column | str) -> Column:
    """Position 1-12 of a BS month within the fiscal year, shrawan first."""
    m = month_no(c)
    return ((m + 8) % 12 + 1).cast("int")


def leading_year(c: Column | str) -> Column:
    """Leading four-digit year of a fiscal-year label, for ordering."""
    return F.regexp_extract(col_(c), r"^([0-9]{4})", 1).try_cast("int")


def path_part(c: Column | str, n: int) -> Column:
    """The n-th ``/``-separated part of a path (1-based); null if it has fewer."""
    return F.try_element_at(F.split(col_(c), "/"), F.lit(n))


def has_topic(path: Column | str, topic: str) -> Column:
    """Whether a landing path belongs to a topic.  The plain search spares most other paths the split."""
    return col_(path).contains(f"/{topic}/") & (path_part(path, 3) == topic)


def path_depth(c: Column | str) -> Column:
    return F.size(F.split(col_(c), "/"))


def classify_period(period: Column | str) -> tuple[Column, Column]:
    """Folder name as ``(year, month)``: a year contains ``-``; a month is a known name."""
    p = col_(period)
    year = F.when(p.contains("-"), p)
    month = F.when(p.isin(*BS_MONTHS), p)
    return year, month


def file_type(file_name: Column | str) -> Column:
    """``json`` by suffix, otherwise ``xlsx``."""
    return F.when(col_(file_name).endswith(".json"), F.lit("json")).otherwise(F.lit("xlsx"))


def landing_path(city: Column | str, topic: Column | str, period: Column | str,
                 file_name: Column | str) -> Column:
    """``landing/{city}/{topic}/{period}/{file_name}``."""
    return F.concat_ws("/", F.lit("landing"), col_(city), col_(topic), col_(period), col_(file_name))


def unwrap_viewer_url(c: Column | str) -> Column:
    """Text after the last ``src=``, or all of it when absent; not URL-decoded."""
    return F.substring_index(col_(c), "src=", -1)


def portal_date(c: Column | str) -> Column:
    """First ``Mon DD YYYY`` in a text as a date; null when absent or impossible."""
    pat = r"\b(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{2}) ([0-9]{4})\b"
    c = col_(c)
    found = c.rlike(pat)
    return F.when(found, F.try_to_date(F.regexp_extract(c, pat, 0), "MMM dd yyyy"))


def danda_fiscal_year(c: Column | str) -> Column:
    """``०८१।०८२`` notation (after digits become ASCII): ``2081-82``."""
    t = ascii_digits(c)
    pat = r"([0-9]{3})।([0-9]{3})"
    return F.when(t.rlike(pat), F.concat(F.lit("2"), F.regexp_extract(t, pat, 1), F.lit("-"),
                                         F.substring(F.regexp_extract(t, pat, 2), 2, 2)))


def brackets_fiscal_year(c: Column | str) -> Column:
    """``(२०७८-०७९)`` notation (after digits become ASCII): ``2078-79``."""
    t = ascii_digits(c)
    pat = r"\(([0-9]{4})-([0-9]{3})\)"
    return F.when(t.rlike(pat), F.concat(F.regexp_extract(t, pat, 1), F.lit("-"),
                                         F.substring(F.regexp_extract(t, pat, 2), 2, 2)))


def content_digest(c: Column | str) -> Column:
    """Lower-case hexadecimal SHA-256 of binary content."""
    return F.sha2(col_(c), 256)


def is_plain_integer(c: Column | str) -> Column:
    return ascii_digits(c).rlike(r"^[0-9]+$")
