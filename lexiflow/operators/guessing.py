"""Guessing the part of speech and the lemma of words the lexicon lacks.

Both models are learned from the lexicon's own usable entries whose form a
split word can equal (lower-case ASCII letters), with plain Spark aggregations:

* categories: for every form ending of 1 to ``max_suffix`` letters, how often
  each category carries it; a word gets the majority category of its longest
  ending seen at least ``min_support`` times (else the overall majority);
* lemmas: every (form, lemma) pair gives a rewrite rule "drop ``strip`` from the
  end, append ``add``" (the parts after their longest common prefix), recorded
  for the form's endings that contain ``strip``; a word takes the most frequent
  rule of its longest ending that has one.

Evaluation holds out a deterministic share of the forms (by hash), learns from
the rest and measures exact-match accuracy on the held-out forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_SUFFIX = 4
DEFAULT_MIN_SUPPORT = 3
DEFAULT_CONTEXT = 2


def _ending_rows(df: DataFrame, word: str, max_len: int, keep: list[str]) -> DataFrame:
    n = F.explode(F.sequence(F.lit(1), F.least(F.length(word), F.lit(max_len)))).alias("n")
    rows = df.where(F.length(word) > 0).select(*keep, word, n)
    return rows.withColumn("ending", F.expr(f"substring({word}, -n, n)"))


def learn_categories(entries: DataFrame, max_suffix: int = DEFAULT_MAX_SUFFIX,
                     min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """``n, ending, category, support, confidence`` per ending seen ``min_support`` times."""
    rows = _ending_rows(entries, "form", max_suffix, ["category"])
    per = rows.groupBy("n", "ending", "category").agg(F.count("*").alias("c"))
    model = per.groupBy("n", "ending").agg(
        F.max_by("category", F.struct("c", F.negative(F.hash("category")))).alias("category"),
        F.max("c").alias("best"), F.sum("c").alias("support"))
    return (model.where(F.col("support") >= min_support)
            .select("n", "ending", "category", "support", (F.col("best") / F.col("support")).alias("confidence")))


def majority_category(entries: DataFrame) -> DataFrame:
    """One row: the most common category of the entries."""
    return (entries.groupBy("category").agg(F.count("*").alias("c"))
            .orderBy(F.desc("c"), "category").limit(1).select("category"))


def guess_categories(words: DataFrame, model: DataFrame, fallback: DataFrame,
                     max_suffix: int = DEFAULT_MAX_SUFFIX) -> DataFrame:
    """``words`` plus ``guessed_category, matched_suffix, confidence`` from the longest known ending."""
    rows = _ending_rows(words.select("word").distinct(), "word", max_suffix, [])
    hits = (rows.join(model, ["n", "ending"])
            .groupBy("word").agg(F.max_by(F.struct("ending", "category", "confidence"), "n").alias("g")))
    # The fallback is one category, read once as a literal.
    first = fallback.select("category").first()
    fb = F.lit(first["category"] if first else None).cast("string")
    return (words.join(hits, "word", "left")
            .select(*words.columns,
                    F.coalesce("g.category", fb).alias("guessed_category"),
                    F.col("g.ending").alias("matched_suffix"),
                    F.col("g.confidence").alias("confidence")))


def _lcp_len(a: str, b: str) -> Column:
    """Length of the longest common prefix of two string columns."""
    n = F.least(F.length(a), F.length(b))
    same = F.expr(f"size(filter(sequence(1, greatest(1, least(length({a}), length({b})))), "
                  f"i -> substring({a}, 1, i) = substring({b}, 1, i)))")
    return F.when(n > 0, same).otherwise(F.lit(0))


def learn_lemma_rules(entries: DataFrame, context: int = DEFAULT_CONTEXT) -> DataFrame:
    """``ending, strip, add, support``: rewrite rules with the form endings they were seen with.

    An ending holds the stripped part plus up to ``context`` letters before it.
    """
    lcp = _lcp_len("form", "lemma")
    rules = (entries.select("form", "lemma", lcp.alias("p"))
             .select("form", F.expr("substring(form, p + 1)").alias("strip"),
                     F.expr("substring(lemma, p + 1)").alias("add")))
    lo = F.greatest(F.length("strip"), F.lit(1))
    hi = F.least(F.length("strip") + F.lit(context), F.length("form"))
    with_n = rules.where(hi >= lo).select("strip", "add", "form", F.explode(F.sequence(lo, hi)).alias("n"))
    return (with_n.withColumn("ending", F.expr("substring(form, -n, n)"))
            .groupBy("n", "ending", "strip", "add").agg(F.count("*").alias("support")))


def suggest_lemmas(words: DataFrame, rules: DataFrame, max_ending: int = DEFAULT_MAX_SUFFIX + DEFAULT_CONTEXT
                   ) -> DataFrame:
    """``words`` plus ``suggested_lemma, rule_strip, rule_add, support``.

    Rules that would leave an empty lemma are not applied; a word no rule fits keeps itself.

    Per ending, the most supported rule wins. Only a rule that strips the whole
    ending and adds nothing can be inapplicable, and only to a word equal to
    that ending, so the rules are first reduced to two per ending: the best of
    all and the best of the others. Each word ending then meets one row, however
    many rules share the ending.
    """
    rule = F.struct("strip", "add", "support")
    key = F.struct("support", F.negative(F.hash("strip", "add")))
    erases = (F.length("strip") == F.col("n")) & (F.col("add") == F.lit(""))
    per_ending = (rules.where(F.col("strip").isNotNull() & F.col("add").isNotNull())
                  .groupBy("n", "ending")
                  .agg(F.max_by(rule, key).alias("_any"),
                       F.max_by(F.when(~erases, rule), F.when(~erases, key)).alias("_keeps")))
    rows = _ending_rows(words.select("word").distinct(), "word", max_ending, [])
    fitting = (rows.join(per_ending, ["n", "ending"])
               .select("word", "n", F.when(F.length("word") == F.col("n"), F.col("_keeps"))
                       .otherwise(F.col("_any")).alias("r"))
               .where(F.col("r").isNotNull()))
    best = fitting.groupBy("word").agg(F.max_by("r", F.struct("n", "r.support", F.negative(F.hash("r.strip", "r.add"))))
                                       .alias("r"))
    joined = words.join(best, "word", "left")
    lemma = F.concat(F.expr("substring(word, 1, length(word) - coalesce(length(r.strip), 0))"),
                     F.coalesce("r.add", F.lit("")))
    return joined.select(*words.columns, lemma.alias("suggested_lemma"),
                         F.col("r.strip").alias("rule_strip"), F.col("r.add").alias("rule_add"),
                         F.col("r.support").alias("support"))


def holdout_split(entries: DataFrame, test_share_percent: int = 10) -> tuple[DataFrame, DataFrame]:
    """Deterministic (train, test) split of entries by a hash of the form."""
    bucket = F.pmod(F.xxhash64("form"), F.lit(100))
    return entries.where(bucket >= test_share_percent), entries.where(bucket < test_share_percent)


def category_accuracy(entries: DataFrame, test_share_percent: int = 10, **kw) -> DataFrame:
    """One row: ``n_test, accuracy, majority_accuracy`` of the category guesser on held-out forms."""
    train, test = holdout_split(entries, test_share_percent)
    guessed = guess_categories(test.select(F.col("form").alias("word"), F.col("category").alias("truth")),
                               learn_categories(train, **kw), majority_category(train))
    # The majority class is one row; an equi-join on it marks the test forms it gets right.
    major = majority_category(train).select(F.col("category").alias("_major"), F.lit(1.0).alias("_hit"))
    return (guessed.join(F.broadcast(major), F.col("truth") == F.col("_major"), "left")
            .agg(F.count("*").alias("n_test"),
                 F.avg((F.col("guessed_category") == F.col("truth")).cast("double")).alias("accuracy"),
                 F.avg(F.coalesce("_hit", F.lit(0.0))).alias("majority_accuracy")))


def lemma_accuracy(entries: DataFrame, test_share_percent: int = 10, **kw) -> DataFrame:
    """One row: ``n_test, accuracy, identity_accuracy`` of the lemma suggester on held-out forms."""
    train, test = holdout_split(entries, test_share_percent)
    suggested = suggest_lemmas(test.select(F.col("form").alias("word"), F.col("lemma").alias("truth")),
                               learn_lemma_rules(train, **kw))
    return suggested.agg(
        F.count("*").alias("n_test"),
        F.avg((F.col("suggested_lemma") == F.col("truth")).cast("double")).alias("accuracy"),
        F.avg((F.col("word") == F.col("truth")).cast("double")).alias("identity_accuracy"))
