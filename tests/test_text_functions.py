"""Splitting, tokenising and bigram expressions on hand-made edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.text import char_bigrams, line_words, split_lines, split_words, tokenize_lower


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


def _java_split_space(text):
    """String.split(" ") as the JVM does it: trailing empty words dropped,
    and an input that is all separators gives nothing."""
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_words_matches_java_split(spark):
    # Made-up texts covering each spacing case.
    cases = ["", "   ", "a", " a", "a ", "a  b", "  lead and trail  ", "tab\tinside", "x\ny", "Free free FREE",
             "café café", "中文 字", "emoji 😀 ok"]
    assert _apply(spark, cases, split_words) == [_java_split_space(c) for c in cases]


def test_line_words_cut_lines_first(spark):
    assert _apply(spark, ["a b\n\nc  \n   "], line_words) == [["a", "b", "", "c"]]


def test_split_lines_keeps_trailing_empty_line_and_carriage_returns(spark):
    assert _apply(spark, ["a\r\nb\n", "", "one"], split_lines) == [["a\r", "b", ""], [""], ["one"]]


def test_tokenize_lower_drops_empty_pieces(spark):
    assert _apply(spark, ["  Hello\tWORLD\n\x0bx\x0cy\rz  ", "", "   ", "Free, now!"], tokenize_lower) == [
        ["hello", "world", "x", "y", "z"], [], [], ["free,", "now!"]]


def test_tokenize_lower_ignores_ascii_case(spark):
    text = "Call NOW to Win a prize"
    assert _apply(spark, [text, text.upper()], tokenize_lower)[0] == _apply(spark, [text.upper()], tokenize_lower)[0]


def test_char_bigrams_by_code_point(spark):
    cases = ["", "a", "ab", "abc", "a b", "x\ny", "😀", "a😀b", "中文字"]
    expected = [[], ["a"], ["ab"], ["ab", "bc"], ["a ", " b"], ["x\n", "\ny"], ["😀"], ["a😀", "😀b"],
                ["中文", "文字"]]
    assert _apply(spark, cases, char_bigrams) == expected
