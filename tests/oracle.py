"""Helpers comparing a Spark job with the DuckDB statement kept beside it."""

from __future__ import annotations

import datetime as dt
import decimal
import importlib
import math

import duckdb

TABLES = ("text_records", "word_records", "tagged_records", "control_records", "lexicon_lines")

PLAN_MODULES = ("plans.corpus", "plans.tags", "plans.words", "plans.lexicon_jobs", "plans.signals",
                "plans.topics", "plans.usage", "plans.mending", "plans.reading", "streaming.jobs")


def job_pairs() -> list[tuple[str, object, str]]:
    """(name, job, sql) for every job with a ``<NAME>_SQL`` constant beside it."""
    pairs = []
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"lexiflow.{mod_name}")
        for attr in dir(mod):
            if attr.endswith("_SQL"):
                name = attr[:-4].lower()
                if hasattr(mod, name):
                    pairs.append((name, getattr(mod, name), getattr(mod, attr)))
    return sorted(pairs, key=lambda p: p[0])


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", None) if math.isnan(v) else ("f", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 9))
    if isinstance(v, dict):
        return ("map", tuple(sorted((_norm(k), _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    return ("v", v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
