"""Jobs that propose a category or a lemma for split words the lexicon lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import guessing, lexicon
from lexiflow.plans.corpus import unknown_words
from lexiflow.sources.tables import read_table


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon.taggable_forms(read_table(spark, data_dir, "lexicon_lines"))


def _lacking(spark: SparkSession, data_dir: str) -> DataFrame:
    return (unknown_words(spark, data_dir).where(F.col("reason") == "no_form")
            .select("word", "occurrences"))


def guess_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split words with no lexicon form, their count and a guessed category from their ending."""
    train = _training(spark, data_dir)
    return guessing.guess_categories(_lacking(spark, data_dir), guessing.learn_categories(train),
                                     guessing.majority_category(train))


def suggest_lemmas_for_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split words with no lexicon form, their count and a lemma proposed by learned rewrite rules."""
    rules = guessing.learn_lemma_rules(_training(spark, data_dir))
    return guessing.suggest_lemmas(_lacking(spark, data_dir), rules)


def category_guess_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the category guesser against the majority-class baseline."""
    return guessing.category_accuracy(_training(spark, data_dir))


def lemma_suggestion_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the lemma suggester against copying the word."""
    return guessing.lemma_accuracy(_training(spark, data_dir))
