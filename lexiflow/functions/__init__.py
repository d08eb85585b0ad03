"""Column expressions shared by the operators. All are Spark built-ins, so they run
inside whole-stage code generation on the executors."""

from lexiflow.functions.text import (
    BLANK_CHARS, DELIMITER_CLASS, is_blank, is_not_blank, lower_text, raw_pieces,
    split_words, strip_non_letters, token_runs, word_pieces,
)
from lexiflow.functions.fields import lexicon_fields
from lexiflow.functions.timebuckets import utc_day, utc_hour_start, utc_minute_start
