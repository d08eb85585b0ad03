"""Giving words back the accented letters that splitting deleted.

The candidates of a word are the lower-cased lexicon forms that splitting turns into it. Where there
are several, texts teach which one is written between which neighbours. Every combination of a word and its
neighbours is decided once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import lower_text, split_words, strip_non_letters, token_runs
from lexiflow.operators import lexicon
from lexiflow.session import written

OFFSETS_PER_CHUNK = 1 << 20
# How far what was never seen beside a neighbour is held against a form.
TRUST = 0.9
CONTEXT = ["word", "before", "after"]


def candidates(lexicon_lines: DataFrame) -> DataFrame:
    """``word, forms``: the different lower-cased forms that give each word, in order."""
    forms = lexicon.accepted_lines(lexicon_lines).select(lower_text("form").alias("form")).distinct()
    words = forms.select("form", split_words("form").alias("ws")).where(F.size("ws") == 1)
    return words.groupBy(F.col("ws")[0].alias("word")).agg(F.array_sort(F.collect_list("form")).alias("forms"))


def written_forms(lines: DataFrame) -> DataFrame:
    """``form, word, before, after`` for each word of the text as it is written, without the punctuation around it."""
    pieces = F.transform(token_runs("line"), lambda t: F.struct(
        F.regexp_replace(t, r"^[^\p{L}]+|[^\p{L}]+$", "").alias("form"), strip_non_letters(t).alias("word")))
    rows = lines.select(F.filter(pieces, lambda p: p["word"] != "").alias("ps"))
    around = F.transform("ps", lambda p, i: F.struct(
        p["form"].alias("form"), p["word"].alias("word"), F.coalesce(F.get("ps", i - 1)["word"], F.lit("")).alias("before"),
        F.coalesce(F.get("ps", i + 1)["word"], F.lit("")).alias("after")))
    return rows.select(F.inline(around))


def with_neighbours(words: DataFrame, chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Add the words of the records ``before`` and ``after`` each one in its partition (empty: none or no word).

    A partition is ordered in chunks of its offsets; one row for each chunk joins their ends."""
    own = words.select("rec_id", "topic_part", "rec_offset", "word", F.floor(F.col("rec_offset") / chunk).alias("chunk"))
    ends = own.groupBy("topic_part", "chunk").agg(
        F.min_by(F.coalesce("word", F.lit("")), "rec_offset").alias("first"), F.max_by(F.coalesce("word", F.lit("")), "rec_offset").alias("last"))
    across, inside = Window.partitionBy("topic_part").orderBy("chunk"), Window.partitionBy("topic_part", "chunk").orderBy("rec_offset")
    ends = ends.select("topic_part", "chunk", F.lag("last", 1, "").over(across).alias("earlier"), F.lead("first", 1, "").over(across).alias("later"))
    word = F.coalesce("word", F.lit(""))
    placed = own.withColumns({"before": F.lag(word).over(inside), "after": F.lead(word).over(inside)}).join(ends, ["topic_part", "chunk"])
    return placed.select("rec_id", "word", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after"))


def _choose(contexts: DataFrame, forms: DataFrame, texts: DataFrame) -> DataFrame:
    """``word, before, after, restored``: the likeliest of several forms for each context."""
    several = forms.where(F.size("forms") > 1)
    own = several.select("word", F.explode("forms").alias("form"))
    seen = written(texts.join(own, ["word", "form"]).groupBy("form", *CONTEXT).agg(F.count("*").alias("n")), "written-forms")
    options = contexts.join(own, "word")
    keys = {"alone": ["word", "form"], "left": ["word", "form", "before"], "right": ["word", "form", "after"]}
    for name, by in keys.items():
        options = options.join(seen.groupBy(*by).agg(F.sum("n").alias(name)), by, "left").fillna(0, [name])

    of_word = Window.partitionBy(*CONTEXT)

    def lift(side: str) -> Column:
        """How much oftener a neighbour stands beside this form than beside any form of the word; 1 if it never does."""
        usual = F.sum(side).over(of_word) / F.greatest(F.sum("alone").over(of_word), F.lit(1))
        return F.when((F.col("alone") > 0) & (usual > 0), F.col(side) / F.col("alone") / usual).otherwise(1.0)

    likely = F.ln(F.col("alone") + 0.5) + sum(F.ln(1 - TRUST + TRUST * lift(side)) for side in ("left", "right"))
    options = options.withColumn("unlikely", F.round(-likely, 9))
    best = F.min_by("form", F.struct("unlikely", "form"))
    return options.groupBy(*CONTEXT).agg(best.alias("restored"))


def restore_accents(words: DataFrame, lines: DataFrame, lexicon_lines: DataFrame, chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """``rec_id, word, n_candidates, restored`` for every word record with a candidate.

    ``words`` has ``rec_id, topic_part, rec_offset, word``, and ``lines`` has texts as they were written."""
    forms = written(candidates(lexicon_lines), "accented-forms")
    placed = written(with_neighbours(words, chunk).join(forms, "word"), "words-in-context")
    contexts = placed.where(F.size("forms") > 1).select(*CONTEXT).distinct()
    chosen = _choose(contexts, forms, written_forms(lines))
    several = placed.where(F.size("forms") > 1).join(chosen, CONTEXT).select("rec_id", "word", "forms", "restored")
    single = placed.where(F.size("forms") == 1).select("rec_id", "word", "forms", F.col("forms")[0].alias("restored"))
    return single.unionAll(several).select("rec_id", "word", F.size("forms").alias("n_candidates"), "restored")
