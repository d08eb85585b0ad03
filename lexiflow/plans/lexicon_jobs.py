"""Jobs over the lexicon file (``lexicon_lines``: one row per raw line, numbered)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.operators import lexicon
from lexiflow.plans.sql_parts import LEXICON_CTE, nonblank
from lexiflow.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon_lines")


def split_lexicon_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line cut into fields: ``line_no, n_fields, form, lemma, category``."""
    return lexicon.split_fields(_lines(spark, data_dir))


SPLIT_LEXICON_FIELDS_SQL = f"WITH {LEXICON_CTE}\nSELECT line_no, n_fields, form, lemma, category FROM lex_split"


def drop_short_lexicon_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with at least three fields, as written."""
    return lexicon.accepted_lines(_lines(spark, data_dir))


DROP_SHORT_LEXICON_ROWS_SQL = f"WITH {LEXICON_CTE}\nSELECT line_no, form, lemma, category FROM lex_accepted"


def resolve_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per form from its last accepted line, unusable values kept."""
    return lexicon.resolve(_lines(spark, data_dir))


RESOLVE_LEXICON_SQL = f"WITH {LEXICON_CTE}\nSELECT form, lemma, category, line_no FROM lex_resolved"


def lexicon_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not end up tagging, with the first reason that applies."""
    return lexicon.rejects(_lines(spark, data_dir))


LEXICON_REJECTS_SQL = f"""WITH {LEXICON_CTE},
win AS (SELECT form, max(line_no) AS win_line_no FROM lex_accepted GROUP BY form)
SELECT s.line_no, s.form,
  CASE WHEN s.n_fields < 3 THEN 'short'
       WHEN s.line_no <> w.win_line_no THEN 'shadowed'
       WHEN NOT ({nonblank('s.lemma')} AND {nonblank('s.category')}) THEN 'blank'
       WHEN s.category NOT IN ('NOM', 'ADJ', 'VER') THEN 'unsupported' END AS reason
FROM lex_split s LEFT JOIN win w ON s.form = w.form
WHERE reason IS NOT NULL
"""


def write_lexicon_with_rejects(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the resolved lexicon and, apart from it, the rejected lines with their reasons."""
    lines = _lines(spark, data_dir)
    lexicon.resolve(lines).write.mode("overwrite").parquet(f"{out_dir}/resolved")
    lexicon.rejects(lines).write.mode("overwrite").parquet(f"{out_dir}/rejects")


def lexicon_rejects_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report written apart from the resolved lexicon, then read back."""
    from lexiflow.session import new_work_dir
    out = new_work_dir(spark, "lexicon_rejects")
    write_lexicon_with_rejects(spark, data_dir, out)
    return spark.read.parquet(f"{out}/rejects")


def lexicon_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms whose accepted lines disagree on lemma or category, with the winner."""
    return lexicon.conflicts(_lines(spark, data_dir))


LEXICON_CONFLICTS_SQL = f"""WITH {LEXICON_CTE}
SELECT form, CAST(count(*) AS INTEGER) AS n_lines,
       CAST(count(DISTINCT (lemma, category)) AS INTEGER) AS n_variants,
       arg_max(lemma, line_no) AS lemma, arg_max(category, line_no) AS category
FROM lex_accepted GROUP BY form HAVING count(DISTINCT (lemma, category)) > 1
"""


def lexicon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms and distinct lemmas per resolved category value."""
    return lexicon.summary(_lines(spark, data_dir))


LEXICON_SUMMARY_SQL = f"""WITH {LEXICON_CTE}
SELECT category, count(*) AS n_forms, count(DISTINCT lemma) AS n_lemmas FROM lex_resolved GROUP BY category
"""


def taggable_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable entries whose form a split word can equal."""
    return lexicon.taggable_forms(_lines(spark, data_dir))


TAGGABLE_FORMS_SQL = f"""WITH {LEXICON_CTE}
SELECT form, lemma, category FROM lex_usable WHERE regexp_full_match(form, '[a-z]+')
"""


def unmatchable_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning entries whose form holds a character outside a-z, or is empty."""
    return lexicon.unmatchable_forms(_lines(spark, data_dir))


UNMATCHABLE_FORMS_SQL = f"""WITH {LEXICON_CTE}
SELECT form, line_no, lemma, category FROM lex_resolved WHERE NOT regexp_full_match(form, '[a-z]+')
"""
