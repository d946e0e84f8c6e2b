"""Text splitting expressions: lines, single-space words, whitespace tokens and
character bigrams."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tessera.functions.util import as_col

# Java's \s class: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"


def split_lines(text) -> Column:
    """Cut text at '\\n'; a trailing '\\n' yields a final empty line and an
    empty text yields one empty line. Carriage returns stay in the line."""
    return F.split(as_col(text), "\n", -1)


def split_words(text) -> Column:
    """Split at single space characters the way ``String.split(" ")`` does.

    An empty text gives ``['']``; a text made only of spaces gives ``[]``;
    otherwise trailing spaces are dropped and the text is cut at every space,
    so leading and doubled spaces produce empty words. Tabs and other
    whitespace are not separators."""
    t = as_col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def line_words(text) -> Column:
    """Words of a multi-line text: cut into lines first, then split each line
    with :func:`split_words`."""
    return F.flatten(F.transform(split_lines(text), lambda line: split_words(line)))


def tokenize_lower(text) -> Column:
    """Lower-case and cut at each whitespace character; empty pieces dropped."""
    return F.filter(F.split(F.lower(as_col(text)), WHITESPACE_PATTERN, -1), lambda tok: tok != "")


def char_bigrams(text) -> Column:
    """Overlapping two-code-point slices. One code point gives the text itself
    as the single bigram; an empty text gives an empty array.

    The pattern consumes one code point per match and captures the next two
    in a look-ahead, so matches always start on code-point boundaries (also
    for characters outside the Basic Multilingual Plane)."""
    t = as_col(text)
    return (
        F.when(F.char_length(t) == 1, F.array(t))
        .otherwise(F.regexp_extract_all(t, F.lit("(?s)(?=(..))."), 1))
    )
