"""Pairs of texts that are one typing error apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """One row per text and signature: the hash of the text itself and of each
    text that dropping one character gives."""
    text = F.col(text_col)
    size = F.length(text)
    shorter = F.transform(
        F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
        lambda i: F.xxhash64(F.concat(F.substring(text, F.lit(1), i - 1),
                                      F.substring(text, i + 1, size))))
    return df.select("*", F.explode(F.array_distinct(
        F.array_append(shorter, F.xxhash64(text)))).alias("__signature"))


def one_error_apart(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` beside rows of ``right`` whose texts turn into each
    other by inserting, deleting or replacing exactly one character.

    Two such texts always share a signature, so an equality join finds every
    pair and the edit distance only confirms it.  Both inputs hold distinct
    rows and no common column name."""
    pairs = _with_signatures(left, left_col).join(_with_signatures(right, right_col), "__signature")
    near = F.levenshtein(F.col(left_col), F.col(right_col), 1) == 1
    return pairs.where(near).drop("__signature").distinct()
