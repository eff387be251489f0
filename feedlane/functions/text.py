"""Text rules of the post feed: placeholders, abbreviated counts, save paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder texts the posting service writes when a value is unavailable,
# per column.  A value *containing* one of them (case-sensitive) is a
# placeholder, so 'An Untitled sketch' counts for the description.
PLACEHOLDERS: dict[str, tuple[str, ...]] = {
    "title": ("No Title Data Available",),
    "description": ("No description available", "Untitled"),
    "poster_name": ("User Info Error",),
    "follower_count": ("User Info Error",),
    "tag_list": ("N,o, ,T,a,g,s, ,A,v,a,i,l,a,b,l,e",),
    "image_src": ("Image src error.",),
}

# An abbreviated count: sign, ASCII digits, optional fraction, one optional
# k/m/b suffix in any case.  Surrounding spaces are trimmed first.
_COUNT_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?[kKmMbB]?\z"
_COUNT_MANTISSA = r"^([+-]?[0-9]+(\.[0-9]+)?)"


def is_placeholder(column: str, c: Column | None = None) -> Column:
    """True when the value contains one of its column's placeholders."""
    c = F.col(column) if c is None else c
    flags = [c.contains(p) for p in PLACEHOLDERS.get(column, ())]
    if not flags:
        return F.lit(False)
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return F.coalesce(out, F.lit(False))


def null_placeholder(column: str, c: Column | None = None) -> Column:
    """The value, or NULL when it contains its column's placeholder.

    Empty strings are kept: only the documented placeholder texts are
    treated as missing.
    """
    c = F.col(column) if c is None else c
    if column not in PLACEHOLDERS:
        return c
    return F.when(~is_placeholder(column, c), c)


def replace_all(c: Column, rules: list[tuple[str, str]]) -> Column:
    """Apply regex replacements in order, each to every match."""
    for pattern, replacement in rules:
        c = F.regexp_replace(c, pattern, replacement)
    return c


def null_placeholders(df: DataFrame) -> DataFrame:
    """``df`` with every placeholder column's placeholder values set to NULL."""
    present = {name: null_placeholder(name) for name in PLACEHOLDERS if name in df.columns}
    return df.withColumns(present) if present else df


def follower_count_number(c: Column) -> Column:
    """Abbreviated count text ('875', '12k', '1.5M', '3B') as a DOUBLE.

    The suffix is applied by shifting the decimal exponent of the text and
    parsing once ('1.005k' -> '1.005e3' -> 1005.0), never by multiplying two
    doubles, which would give 1004.9999....  Anything else is NULL.
    """
    t = F.trim(c)
    suffix = F.lower(F.substring(t, -1, 1))
    exponent = (
        F.when(suffix == "k", F.lit("3"))
        .when(suffix == "m", F.lit("6"))
        .when(suffix == "b", F.lit("9"))
        .otherwise(F.lit("0"))
    )
    mantissa = F.regexp_extract(t, _COUNT_MANTISSA, 1)
    number = F.concat(mantissa, F.lit("e"), exponent).try_cast("double")
    return F.when(t.rlike(_COUNT_SHAPE), number)


def saturate_int(c: Column) -> Column:
    """A DOUBLE truncated toward zero and clamped to the 32-bit range."""
    return (
        F.when(c.isNull(), F.lit(None).cast("int"))
        .when(c >= F.lit(2147483647.0), F.lit(2147483647))
        .when(c <= F.lit(-2147483648.0), F.lit(-2147483648))
        .otherwise(c.cast("int"))
    )


def save_path(c: Column) -> Column:
    """The save location from its first '/' to the end of that line.

    'Local save in /data/art' -> '/data/art'; text without '/' gives '';
    NULL stays NULL.
    """
    return F.regexp_extract(c, r"(/[^\r\n]*)", 1)


def full_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, NULL parts skipped, untrimmed."""
    return F.concat_ws(" ", first, last)


def tags_of(tag_list: Column) -> Column:
    """The distinct tags of a comma-separated list, without surrounding white space; none for NULL and placeholder lists."""
    listed = F.coalesce(null_placeholder("tag_list", tag_list), F.lit(""))
    stripped = F.transform(F.split(listed, ","), lambda tag: F.regexp_replace(tag, r"^\s+|\s+$", ""))
    return F.array_distinct(F.filter(stripped, lambda tag: tag != ""))
