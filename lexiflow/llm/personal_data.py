"""Personal data in texts: known formats, and identifiers found by their context.

Four formats are found by pattern: e-mail addresses, IP addresses, card numbers (Luhn) and
phone numbers. The words before them then lead to identifiers of unknown format, be they
labels such as ``Tel:`` and ``customer no =`` or phrases such as ``reach me at``. The known spans
seed a graph of labels and the values that follow them. In
each round a label is trusted when most of the different values after it are known, and the
other values after a trusted label become known, until no label is newly trusted. The values found
are then reported wherever they stand, after a label or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.spans import covered, found, given, labelled, spans, touches
from lexiflow.llm.tables import Scratch

LOCAL = "A-Za-z0-9._%+-"
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A match starts where its first run of characters does, or where the last match ended, so a
# long run is read once.
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# What stands before a value that holds a digit: one to three words and a separator, or two to three words alone.
LABEL = r"""[A-Za-z]{2,20}+(?:[\x20_.][A-Za-z]{1,20}+){0,2}\x20?[:=#]\x20?["']?"""
PHRASE = r"""[A-Za-z]{1,20}+(?:\x20[A-Za-z]{1,20}+){1,2}\x20["'(<]?"""
LABELLED = rf"""(?<![A-Za-z])(?:{LABEL}|{PHRASE})(?=[A-Za-z+./-]{{0,12}}[0-9])[A-Za-z0-9+][A-Za-z0-9@_+./-]++"""
VALUE = r"""[A-Za-z0-9+][A-Za-z0-9@_+./-]*$"""
# Any run of a value's characters with a digit near its start.
TOKEN = r"(?<![A-Za-z0-9+])(?=[A-Za-z+./-]{0,12}[0-9])[A-Za-z0-9+][A-Za-z0-9@_+./-]++"
LEAST_LENGTH = 5
KINDS = ("email", "ip", "card", "phone")
LEAST_KNOWN = 3
LEAST_SHARE = 0.5


def _known(rows: DataFrame, body: Column) -> DataFrame:
    """Spans of the four formats, a column for each, of labelled values, and of what may be a value."""
    has = body.contains
    patterns = {"email": (EMAIL, has("@")), "ip": (IP, has(".")), "card": (CARD, None), "phone": (PHONE, has("+")),
                "labelled": (LABELLED, None), "token": (TOKEN, None)}
    rows = rows.select("*", *(found(body, p, when).alias(k) for k, (p, when) in patterns.items()))
    rows = rows.withColumns({k: spans(body, p, F.col(k)) for k, (p, _) in patterns.items()})

    def digits(s: Column) -> Column:
        return F.regexp_replace(s["found"], "[^0-9]", "")

    return rows.withColumns({
        "ip": F.filter("ip", lambda s: s["found"].rlike(rf"^{PART}\.{PART}\.{PART}\.{PART}$")),
        "card": F.filter("card", lambda s: F.length(digits(s)).between(13, 19) & F.call_function("luhn_check", digits(s))),
        "phone": F.filter("phone", lambda s: F.length(digits(s)).between(9, 15))})


def trusted_values(graph: DataFrame, least_known: int = LEAST_KNOWN, least_share: float = LEAST_SHARE) -> DataFrame:
    """Values that trusted labels lead to: ``value``, from rows of ``label, value, known``.

    A label is trusted with ``least_known`` different known values or more that make up
    ``least_share`` of its different values. Every round is one pass over the graph's edges; the last
    is the one that trusts no further label."""
    scratch, trusted = Scratch(graph.sparkSession), 0
    edges = scratch.keep(graph.groupBy("label", "value").agg(F.max(F.col("known").cast("int")).alias("known")), "labels")
    while True:
        labels = (edges.groupBy("label").agg(F.sum("known").alias("known"), F.count("*").alias("n"))
                  .where((F.col("known") >= least_known) & (F.col("known") >= least_share * F.col("n"))).select("label"))
        count = labels.count()
        if count == trusted:
            return edges.where("known = 1").select("value").distinct()
        trusted = count
        reached = edges.join(labels, "label", "left_semi").select("value").distinct().withColumn("reached", F.lit(1))
        edges = scratch.keep(edges.join(reached, "value", "left").select(
            "label", "value", F.greatest("known", F.coalesce("reached", F.lit(0))).alias("known")), "labels")


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: bool = False) -> DataFrame:
    """Spans of personal data in every whole text: ``doc_id, email, ip, card, phone, discovered``.

    Each column holds spans (``start, kind_no, end, kind``, in code points); ``discovered`` are
    values that trusted labels lead to, wherever they stand, unless they overlap a span of the four formats. A null or empty text has none.
    One row comes out for each row that goes in, repeated rows included. With ``keep`` the struct
    ``original`` holds all columns of ``docs`` as well.
    """
    kept = ["original"] if keep else []
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       *([F.struct(*docs.columns).alias("original")] if keep else []))
    rows = _known(rows, body)

    def value(own: Column, begin: Column, formats: Column) -> list[Column]:
        own = F.rtrim(own, F.lit("@_+./-"))  # what ends a sentence is no part of the value
        end = begin + F.length(own)
        known = touches([formats[k] for k in KINDS], begin, end)
        return [begin.alias("start"), end.alias("end"), own.alias("value"), known.alias("known")]

    def after_label(s: Column, formats: Column) -> Column:
        own = F.regexp_extract(s["found"], VALUE, 0)
        label = F.lower(F.regexp_replace(s["found"], r"""[\x20"']*""" + VALUE, ""))
        return F.struct(*value(own, s["end"] - F.length(own), formats), label.alias("label"))

    def values(formats: Column) -> Column:
        return F.struct(F.transform("labelled", lambda s: after_label(s, formats)).alias("after_labels"),
                        F.transform("token", lambda s: F.struct(*value(s["found"], s["start"], formats))).alias("tokens"))

    narrow = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", *kept, *(labelled(F.col(k), k, i).alias(k) for i, k in enumerate(KINDS)),
                         given(F.struct(*(covered(F.col(k)).alias(k) for k in KINDS)), values).alias("v")).select("*", "v.*").drop("v")
    narrow = Scratch(docs.sparkSession).keep(narrow, "personal-data")
    edges = narrow.select(F.explode("after_labels").alias("x")).select("x.label", "x.value", "x.known")
    trusted = trusted_values(edges)
    # Only texts with unknown values look for them among the trusted ones.
    unknown = F.filter("tokens", lambda x: ~x["known"] & (F.length(x["value"]) >= LEAST_LENGTH))
    narrow = narrow.withColumn("unknown", unknown).drop("after_labels", "tokens")
    plain = narrow.where(F.size("unknown") == 0)
    asked = narrow.where(F.size("unknown") > 0)
    hits = (asked.select("row", F.explode("unknown").alias("x")).select("row", "x.value", "x.start", "x.end")
            .join(trusted, "value").groupBy("row")
            .agg(F.array_sort(F.collect_list(F.struct("start", F.lit(len(KINDS)).alias("kind_no"), "end",
                                                      F.lit("discovered").alias("kind")))).alias("discovered")))
    none = F.slice(F.col("email"), 1, 0)
    asked = asked.join(hits, "row", "left").select("doc_id", *kept, *KINDS, F.coalesce("discovered", none).alias("discovered"))
    return plain.select("doc_id", *kept, *KINDS, none.alias("discovered")).unionByName(asked)


def mask(text: Column, found: Column) -> Column:
    """``text`` with each span of ``found`` replaced by its kind in angle brackets; spans that overlap
    one before them add nothing but their length."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        new = s["start"] >= state["at"]
        piece = F.concat(text.substr(state["at"] + 1, s["start"] - state["at"]), F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["out"], F.when(new, piece).otherwise("")).alias("out"))

    masked = F.aggregate(F.array_sort(found), start, step,
                         lambda state: F.concat(state["out"], text.substr(state["at"] + 1, F.length(text))))
    return F.when(F.size(found) > 0, masked).otherwise(text)
