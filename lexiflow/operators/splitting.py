"""From text lines to words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.text import raw_pieces, split_words, token_runs, word_pieces


def explode_words(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("rec_id",),
                  with_position: bool = False, pos_col: str = "word_pos") -> DataFrame:
    """One row per kept word of every line, repeats included; a null line gives nothing.

    With ``with_position`` the words of a line are numbered 1, 2, ... in line order.
    The split runs in the same stage as the scan; nothing is shuffled.
    """
    if with_position:
        return (lines.select(*keep, F.posexplode(word_pieces(line_col)).alias("_pos", "word"))
                .where(F.col("word") != "")
                .select(*keep, (F.col("_pos") + 1).cast("int").alias(pos_col), "word"))
    return lines.select(*keep, F.explode(word_pieces(line_col)).alias("word")).where(F.col("word") != "")


def explode_tokens(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("rec_id",)) -> DataFrame:
    """One row per raw piece (not yet stripped to letters) with its 1-based position."""
    return (lines.select(*keep, F.posexplode(token_runs(line_col)).alias("_pos", "token"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("token_pos"), "token"))


def split_tokens(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("rec_id",)) -> DataFrame:
    """The ordered list of raw pieces of each non-null line, with the splitter's edge rules."""
    return lines.where(F.col(line_col).isNotNull()).select(*keep, raw_pieces(line_col).alias("tokens"))


def words_per_line(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ("rec_id",)) -> DataFrame:
    """Number of words each line yields; a null line yields 0."""
    return lines.select(*keep, F.coalesce(F.size(split_words(line_col)), F.lit(0)).cast("long").alias("n_words"))
