"""Credentials in texts: plain secrets, and parts that only mean something together.

Three kinds stand on their own: a value assigned to a secret's name (``assign``), a cloud
access key (``access``) and a long hexadecimal string (``hex``). Others are weak: a user
name, an endpoint or a long mixed-case token is harmless alone. A weak part is reported
when at most ``SCOPE`` characters lie between it and a part that completes it: a secret for a user name
or an endpoint, a user name, access key or endpoint for a token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.spans import covered, found, given, labelled, spans, touches

SCOPE = 200
ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
USER = r"""\b(?i:user(?:_?name)?|login|client_?id|account_?(?:id|name))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}"""
TOKEN = r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}+={0,2}(?![A-Za-z0-9+/=])"


def _near(weak: str, others: list[str], scope: int) -> Column:
    """The weak spans with at most ``scope`` characters between them and one of ``others``."""
    def linked(lines: Column) -> Column:
        return F.filter(weak, lambda w: touches([lines[k] for k in others], w["start"] - scope - 1, w["end"] + scope + 1))

    return F.when(F.size(weak) > 0, given(F.struct(*(covered(F.col(k)).alias(k) for k in others)), linked)).otherwise(F.col(weak))


def find_credentials(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """Spans of credentials in every whole text: ``doc_id, strong, linked``.

    ``strong`` holds the spans that stand alone and ``linked`` the weak ones reported for
    their company, each as ``start, kind_no, end, kind`` in code points. A null or empty text
    has none. One row comes out for each row, repeated rows included; other columns are not read.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    has = body.contains
    patterns = {"assign": (ASSIGN, has("=") | has(":")), "access": (ACCESS, has("AKIA")), "hex": (HEX, None),
                "user": (USER, has("=") | has(":")), "endpoint": (ENDPOINT, has("://")), "token": (TOKEN, None)}
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = rows.select("doc_id", "text", *(found(body, p, when).alias(k) for k, (p, when) in patterns.items()))
    rows = rows.select("doc_id", *(spans(body, p, F.col(k)).alias(k) for k, (p, _) in patterns.items()))
    long_enough = F.filter("assign", lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)
    mixed = F.filter("token", lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Z]") & s["found"].rlike("[a-z]"))
    rows = rows.withColumns({"assign": long_enough, "token": mixed})
    strong = [labelled(F.col(k), k, i) for i, k in enumerate(("assign", "access", "hex"))]
    secrets, names = ["assign", "hex"], ["access", "user", "endpoint"]
    weak = [labelled(_near(k, others, scope), k, i) for k, others, i in (("user", secrets, 3), ("endpoint", secrets, 4), ("token", names, 5))]
    return rows.select("doc_id", F.array_sort(F.concat(*strong)).alias("strong"), F.array_sort(F.concat(*weak)).alias("linked"))
