"""The three stages of the classifier as streaming transformations and jobs.

* split: lines topic -> words topic, key kept, value one word;
* tag: words topic -> tagged topic, key the category, value the lemma;
* count and report: see :mod:`lexiflow.streaming.classifier`.

Each derived record carries the producer time of the line it came from, so
later stages can reason about time the same way whether or not they run fused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.functions.text import word_pieces
from lexiflow.operators import lexicon as lexicon_ops
from lexiflow.operators import tagging
from lexiflow.sources.topics import append_stream

# Schema of a words topic folder written by the split stage.
WORDS_TOPIC = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("word_pos", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
])

# Schema of a tagged topic folder written by the tag stage.
TAGGED_TOPIC = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("word_pos", T.IntegerType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("produced_at", T.TimestampType()),
])


def split_records(lines: DataFrame, key_col: str = "msg_key", line_col: str = "line") -> DataFrame:
    """Words of each line record in topic form: ``rec_id, word_pos, key, value, produced_at``.

    Stateless (generate, filter, project), so it runs on a stream as it does on a table.
    """
    exploded = lines.select("rec_id", F.col(key_col).alias("key"), "produced_at",
                            F.posexplode(word_pieces(line_col)).alias("_pos", "value"))
    return (exploded.where(F.col("value") != "")
            .select("rec_id", (F.col("_pos") + 1).cast("int").alias("word_pos"), "key", "value", "produced_at"))


def tag_records(words: DataFrame, lexicon: lexicon_ops.Lexicon, word_col: str = "value") -> DataFrame:
    """Tagged records in topic form: key the category, value the lemma.

    A stream-static join against the resolved lexicon; the lexicon side is
    broadcast when its measured size allows.
    """
    tagged = tagging.tag(words, lexicon, word_col)
    carry = [c for c in ("rec_id", "word_pos", "produced_at") if c in words.columns]
    return tagged.select(*carry, F.col("category").alias("key"), F.col("lemma").alias("value"))


def prepared_lexicon(spark: SparkSession, lexicon_lines: DataFrame, folder: str) -> lexicon_ops.Lexicon:
    """Resolve the lexicon once, before a stream starts, and refuse to go on without entries."""
    lex = lexicon_ops.materialize(lexicon_ops.load(lexicon_lines), folder)
    if lex.entries.limit(1).count() == 0:
        raise ValueError("the lexicon has no entries; the tagger will not start without one")
    return lex


def run_split_stage(lines: DataFrame, topic_dir: str, checkpoint: str, available_now: bool = True):
    """Append the words of a lines stream to a words topic folder."""
    return append_stream(split_records(lines), topic_dir, checkpoint, available_now)


def run_tag_stage(words: DataFrame, lexicon: lexicon_ops.Lexicon, topic_dir: str, checkpoint: str,
                  available_now: bool = True):
    """Append the tags of a words stream to a tagged topic folder."""
    return append_stream(tag_records(words, lexicon), topic_dir, checkpoint, available_now)
