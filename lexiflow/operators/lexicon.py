"""The lexicon: from raw ``form,lemma,category[,...]`` lines to one entry per form.

Resolution rules:

* a line is cut at every comma and trailing empty fields are dropped;
* a line left with fewer than three fields is skipped, silently;
* fields one to three are form, lemma and category exactly as written;
* per form, the accepted line with the highest line number wins, for lemma and
  category together, even when its lemma or category is unusable.

Deduplication comes before filtering: a last line with a blank lemma or an
unsupported category removes the form from tagging even if an earlier line for
the same form was usable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.fields import lexicon_fields
from lexiflow.functions.text import is_not_blank

# Parts of speech the tagger keeps: nouns, adjectives and verbs.
TAGGED_CATEGORIES = ("NOM", "ADJ", "VER")

# Raw lexicon bytes up to which the resolved lexicon is broadcast to every task.
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def split_fields(lines: DataFrame) -> DataFrame:
    """``line_no, n_fields, form, lemma, category`` for every line; absent fields are null."""
    f = lexicon_fields("line")
    return (lines.select("line_no", f.alias("_f"))
            .select("line_no", F.size("_f").cast("int").alias("n_fields"),
                    F.get("_f", 0).alias("form"), F.get("_f", 1).alias("lemma"),
                    F.get("_f", 2).alias("category")))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Lines with at least three fields: ``line_no, form, lemma, category``."""
    return split_fields(lines).where(F.col("n_fields") >= 3).drop("n_fields")


def resolve(lines: DataFrame) -> DataFrame:
    """One row per form: ``form, lemma, category, line_no`` of its last accepted line."""
    return (accepted_lines(lines).groupBy("form")
            .agg(F.max_by(F.struct("lemma", "category", "line_no"), "line_no").alias("w"))
            .select("form", "w.lemma", "w.category", "w.line_no"))


def is_usable(categories: Sequence[str] = TAGGED_CATEGORIES) -> Column:
    """Whether an entry tags: non-blank lemma and category, category exactly one of ``categories``."""
    return is_not_blank("lemma") & is_not_blank("category") & F.col("category").isin(list(categories))


def usable(entries: DataFrame, categories: Sequence[str] = TAGGED_CATEGORIES) -> DataFrame:
    """Entries that tag, by :func:`is_usable`."""
    return entries.where(is_usable(categories))


def taggable_forms(lines: DataFrame, categories: Sequence[str] = TAGGED_CATEGORIES) -> DataFrame:
    """The effective dictionary: usable entries whose form a split word (``[a-z]+``) can equal."""
    return (usable(resolve(lines), categories).where(F.col("form").rlike("^[a-z]+\\z"))
            .select("form", "lemma", "category"))


def unmatchable_forms(lines: DataFrame) -> DataFrame:
    """Winning entries that no split word can equal: empty forms or forms with a character outside a-z."""
    return (resolve(lines).where(~F.col("form").rlike("^[a-z]+\\z"))
            .select("form", "line_no", "lemma", "category"))


def rejects(lines: DataFrame, categories: Sequence[str] = TAGGED_CATEGORIES) -> DataFrame:
    """Every line that does not end up tagging, with the first reason that applies.

    ``short`` (under three fields), ``shadowed`` (a later accepted line has the
    same form), ``blank`` (it wins with a blank lemma or category) or
    ``unsupported`` (it wins with another category). The winner of each form is
    found by an aggregate and joined back on the form, which is unique per row
    of the winners table.
    """
    fields = split_fields(lines)
    winners = (fields.where(F.col("n_fields") >= 3).groupBy("form")
               .agg(F.max("line_no").alias("win_line_no")))
    reason = (F.when(F.col("n_fields") < 3, "short")
              .when(F.col("line_no") != F.col("win_line_no"), "shadowed")
              .when(~(is_not_blank("lemma") & is_not_blank("category")), "blank")
              .when(~F.col("category").isin(list(categories)), "unsupported"))
    return (fields.join(winners, "form", "left")
            .select("line_no", "form", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def conflicts(lines: DataFrame) -> DataFrame:
    """Forms whose accepted lines carry more than one distinct (lemma, category) pair."""
    return (accepted_lines(lines).groupBy("form")
            .agg(F.count("*").cast("int").alias("n_lines"),
                 F.count_distinct(F.struct("lemma", "category")).cast("int").alias("n_variants"),
                 F.max_by(F.struct("lemma", "category"), "line_no").alias("w"))
            .where(F.col("n_variants") > 1)
            .select("form", "n_lines", "n_variants", "w.lemma", "w.category"))


def summary(lines: DataFrame) -> DataFrame:
    """Per resolved category value: number of forms and of distinct lemmas."""
    return (resolve(lines).groupBy("category")
            .agg(F.count("*").alias("n_forms"), F.count_distinct("lemma").alias("n_lemmas")))


def raw_size_bytes(lines: DataFrame) -> int:
    """Bytes of lexicon text, an upper bound on the size of any table resolved from it."""
    row = lines.agg(F.sum(F.octet_length("line") + F.lit(16)).alias("b")).first()
    return int(row["b"] or 0)


@dataclass
class Lexicon:
    """A resolved lexicon ready for lookups.

    ``entries`` has one row per form (``form, lemma, category, line_no``);
    ``tagging`` keeps the entries that tag. ``broadcastable`` records whether
    the raw lexicon was measured small enough to ship to every task; beyond the
    limit, lookups become shuffle joins (and word counts are pre-aggregated
    before them, so a hot word never lands whole in one task).
    """

    entries: DataFrame
    tagging: DataFrame
    broadcastable: bool
    categories: tuple = TAGGED_CATEGORIES

    def side(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.broadcastable else df


def load(lines: DataFrame, categories: Sequence[str] = TAGGED_CATEGORIES,
         broadcast_limit_bytes: int = DEFAULT_BROADCAST_LIMIT_BYTES) -> Lexicon:
    """Resolve ``lines`` and decide, from a measured size, how lookups will join."""
    entries = resolve(lines)
    tagging = usable(entries, categories).select("form", "lemma", "category")
    return Lexicon(entries, tagging, raw_size_bytes(lines) <= broadcast_limit_bytes, tuple(categories))


def materialize(lexicon: Lexicon, folder: str) -> Lexicon:
    """Write the resolved lexicon once and read it back, so a long-running stream
    does not resolve it again on every micro-batch."""
    path = f"{folder}/lexicon_entries"
    lexicon.entries.write.mode("overwrite").parquet(path)
    entries = lexicon.entries.sparkSession.read.parquet(path)
    tagging = usable(entries, lexicon.categories).select("form", "lemma", "category")
    return Lexicon(entries, tagging, lexicon.broadcastable, lexicon.categories)
