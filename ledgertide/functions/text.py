"""Text rules of the sync jobs: blank tests, defaults, NULL handling and id prefixes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character that is not Java whitespace. Java whitespace is space, tab, line feed,
# vertical tab, form feed, carriage return, U+001C..U+001F and the Unicode space, line
# and paragraph separators except the no-break spaces U+00A0, U+2007 and U+202F.
NOT_WHITESPACE = r"\P{javaWhitespace}"


def is_blank(c: Column) -> Column:
    """True for NULL, empty or whitespace-only text (tab and U+3000 count, U+00A0 does not)."""
    return c.isNull() | ~c.rlike(NOT_WHITESPACE)


def is_not_blank(c: Column) -> Column:
    """Negation of :func:`is_blank`; never NULL."""
    return ~is_blank(c)


def blank_default(c: Column, default: Column | str) -> Column:
    """``default`` when ``c`` is blank, else ``c`` exactly."""
    fallback = default if isinstance(default, Column) else F.lit(default)
    return F.when(is_blank(c), fallback).otherwise(c)


def blank_to_null(c: Column) -> Column:
    """NULL when ``c`` is blank, else ``c`` exactly (padding and U+00A0 kept)."""
    return F.when(is_not_blank(c), c)


def null_as_text(c: Column) -> Column:
    """The four-letter text 'null' where ``c`` is NULL, as text splicing writes it."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def prefixed(prefix: str, c: Column) -> Column:
    """``prefix`` followed by ``c`` exactly; NULL stays NULL."""
    return F.concat(F.lit(prefix), c)
