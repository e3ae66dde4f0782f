"""Column expressions for text cleaning.

All helpers return ``Column`` objects built from Spark built-ins, so they run
inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole values that the feeds use to mean "missing"; compared case-sensitively.
NULL_WORDS = ["", "nan", "None", "null", "NaN"]

# Marker used when a text carries none of the lexicon's themes.
NO_TOPIC = "General / No clear topic"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Strip leading and trailing Unicode white space (tabs and newlines too)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def null_words(c, words=NULL_WORDS) -> Column:
    """NULL when the whole value is one of ``words``; otherwise the value."""
    c = _col(c)
    return F.when(~c.isin(list(words)), c)


def strip_and_null(c, words=NULL_WORDS) -> Column:
    return null_words(strip_ws(c), words)


def blank_to_null(c) -> Column:
    """NULL for NULL or empty text, as Python's ``or`` treats ``""``."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def is_blank(c) -> Column:
    """True for NULL or a value that is empty after stripping white space."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def strip_html(c) -> Column:
    """Tags removed (replaced by nothing), white-space runs collapsed, trimmed.

    Entities such as ``&amp;`` are kept; NULL stays NULL.
    """
    no_tags = F.regexp_replace(_col(c), r"<[^>]*>", "")
    return strip_ws(F.regexp_replace(no_tags, r"(?U)\s+", " "))


def clean_text(c) -> Column:
    """Lower-cased text reduced to ``a-z``, digits, ``áéíóúñü`` and single spaces.

    NULL gives ``""``; tags and every other character become a space.
    """
    t = F.lower(F.coalesce(_col(c), F.lit("")))
    t = F.regexp_replace(t, r"<[^>]+>", " ")
    t = F.regexp_replace(t, r"(?U)[^a-z0-9áéíóúñü\s]", " ")
    t = F.regexp_replace(t, r"(?U)\s+", " ")
    return strip_ws(t)


def capitalize_letter_runs(c) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``old norse`` gives ``Old Norse`` and ``serbo-croatian`` ``Serbo-Croatian``,
    as Python's ``str.title`` does.
    """
    chars = F.split(F.lower(_col(c)), "")
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.element_at(chars, i).rlike(r"^\p{L}$"), F.upper(ch)
        ).otherwise(ch),
    )
    return F.when(_col(c).isNotNull(), F.array_join(titled, ""))


def split_trimmed(c, sep: str = ",", keep_empty: bool = False) -> Column:
    """Split on ``sep`` and strip outer white space from each piece."""
    parts = F.transform(F.split(_col(c), sep), lambda p: strip_ws(p))
    if keep_empty:
        return parts
    return F.filter(parts, lambda p: p != F.lit(""))


def join_non_empty(arr, sep: str = ", ") -> Column:
    """Join the non-NULL, non-empty elements; NULL when ``arr`` is NULL or empty."""
    arr = _col(arr)
    kept = F.filter(arr, lambda x: x.isNotNull() & (x != F.lit("")))
    return F.when(F.size(arr) > 0, F.array_join(kept, sep))


def join_filtered_or_null(arr, sep: str = ", ") -> Column:
    """Join the non-empty elements; NULL when none is left."""
    kept = F.filter(_col(arr), lambda x: x.isNotNull() & (x != F.lit("")))
    return F.when(F.size(kept) > 0, F.array_join(kept, sep))


def strict_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` exactly; anything else (or an impossible day) is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)


def title_case_topic(c) -> Column:
    """``coming_of_age`` to ``Coming Of Age``: underscores as spaces, words capitalised."""
    return capitalize_letter_runs(F.regexp_replace(_col(c), "_", " "))
