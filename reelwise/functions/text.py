"""Text helpers: genre lists, release years, fixed-width padding, report lines
and character-set decoding of raw lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_genres(genres: Column | str) -> Column:
    """Array of the single genres in a pipe-separated list.

    Elements are trimmed, empty ones dropped and repeats within one list
    collapsed; case is kept. Null gives null and '' an empty array, so
    ``explode`` yields no rows for either.
    """
    parts = F.split(_c(genres), "[|]", -1)
    trimmed = F.transform(parts, lambda g: F.trim(g))
    return F.array_distinct(F.filter(trimmed, lambda g: g != F.lit("")))


def raw_genre_elements(genres: Column | str) -> Column:
    """The pipe-separated elements exactly as written (no trimming), repeats collapsed."""
    return F.array_distinct(F.split(_c(genres), "[|]", -1))


def release_year(title: Column | str) -> Column:
    """Four-digit year in the parentheses that end a title, ignoring trailing blanks."""
    year = F.regexp_extract(F.rtrim(_c(title)), r"\(([0-9]{4})\)\z", 1)
    return F.when(year != F.lit(""), year.cast("int"))


def unpad(col: Column | str) -> Column:
    """Remove fixed-width padding: trailing blanks only; null stays null."""
    return F.rtrim(_c(col))


def date_text(col: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text; null stays null."""
    return F.date_format(_c(col), "yyyy-MM-dd")


def decimal_text(col: Column | str, scale: int = 6) -> Column:
    """A number rounded half-up to ``scale`` decimals with every digit shown."""
    return _c(col).cast(f"decimal(38,{scale})").cast("string")


def views_line(views: Column | str, movie_id: Column | str, title: Column | str) -> Column:
    """``views##movie_id:::title``; a null title is written as empty text."""
    return F.concat(_c(views).cast("string"), F.lit("##"), _c(movie_id).cast("string"),
                    F.lit(":::"), F.coalesce(_c(title), F.lit("")))


def mean_line(mean: Column | str, movie_id: Column | str, title: Column | str) -> Column:
    """``mean##movie_id:::title`` with the mean shown to six decimals."""
    return F.concat(decimal_text(mean), F.lit("##"), _c(movie_id).cast("string"),
                    F.lit(":::"), F.coalesce(_c(title), F.lit("")))


def segment_line(occupation: Column | str, band: Column | str, ranked: Column | str) -> Column:
    """``occupation:::age_band##ranked_list``."""
    return F.concat(F.coalesce(_c(occupation), F.lit("")), F.lit(":::"),
                    F.coalesce(_c(band), F.lit("")), F.lit("##"),
                    F.coalesce(_c(ranked), F.lit("")))


def decode_line(line: Column | str, file_name: Column | str, line_no: Column | str) -> Column:
    """Decode a raw line in its file's character set.

    Files whose name contains ``.latin1.`` are ISO-8859-1, all others UTF-8.
    A byte-order mark is removed from a file's first line and one trailing
    carriage return from every line; nothing else changes.
    """
    raw = _c(line)
    text = F.when(_c(file_name).contains(".latin1."), F.decode(raw, "ISO-8859-1")) \
        .otherwise(F.decode(raw, "UTF-8"))
    text = F.when(_c(line_no) == 1, F.regexp_replace(text, "^\ufeff", "")).otherwise(text)
    return strip_one_cr(text)


def strip_one_cr(text: Column | str) -> Column:
    """Remove one trailing carriage return, if present."""
    text = _c(text)
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def digits_to(col: Column | str, type_name: str) -> Column:
    """Text of ASCII digits as ``type_name``; other text, or a value that does
    not fit the type, gives null."""
    col = _c(col)
    return F.when(col.rlike(r"^[0-9]+\z"), col.try_cast(type_name))
