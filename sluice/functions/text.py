"""Cutting text lines into tokens at single spaces.

A line is split at every U+0020; trailing empty tokens are dropped, so a line of spaces
gives no token and an empty line gives one empty token, while leading or doubled spaces
give empty tokens inside the line. Tabs, punctuation and case stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tokens(line: Column) -> Column:
    """The array of tokens of ``line``."""
    trimmed = F.rtrim(line, F.lit(" "))
    return F.when((trimmed == "") & (line != ""), F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))


def explode_tokens(df: DataFrame, line_col: str = "line", keep=("line_id",), with_pos: bool = False) -> DataFrame:
    """One row per token; ``pos`` is its 0-based position when ``with_pos``."""
    keep_cols = [F.col(c) for c in keep]
    if with_pos:
        return df.select(*keep_cols, F.posexplode(tokens(F.col(line_col))).alias("pos", "token"))
    return df.select(*keep_cols, F.explode(tokens(F.col(line_col))).alias("token"))


def explode_words(df: DataFrame, line_col: str = "line", keep=()) -> DataFrame:
    """One row per non-empty token, as column ``word``."""
    return (
        df.select(*[F.col(c) for c in keep], F.explode(tokens(F.col(line_col))).alias("word"))
        .filter(F.col("word") != "")
    )
