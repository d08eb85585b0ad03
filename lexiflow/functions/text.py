"""Text column functions: lower-casing, cutting lines into words, blank tests.

Splitting rules, in order:

1. lower-case the whole line (Unicode full mapping, independent of locale);
2. cut at maximal runs of delimiter characters;
3. delete every character of each piece that is not an ASCII letter
   (accented letters are deleted, not folded; apostrophes and commas vanish);
4. drop the pieces left empty.

Every step is a built-in string expression, so the work stays in the JVM and
inside generated code. No higher-order lambda or Python function is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: the ASCII whitespace of Java's \s (space, tab, LF, VT, FF, CR)
# and the punctuation @ & . ? $ + -.
DELIMITER_CLASS = "[ \\t\\n\\x0B\\f\\r@&.?$+-]"

# Whitespace in the sense of Java's Character.isWhitespace: tab to CR, the
# separators U+001C to U+001F, the space, and the Unicode space, line and
# paragraph separators except the no-break ones (U+00A0, U+2007, U+202F).
BLANK_CHARS = "\\t-\\r\\x1c-\\x20\\u1680\\u2000-\\u2006\\u2008-\\u200a\\u2028\\u2029\\u205f\\u3000"

_NON_BLANK = f"[^{BLANK_CHARS}]"


def _empty_words() -> Column:
    return F.array().cast("array<string>")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c) -> Column:
    """Unicode lower case, the same for every locale (capital I with dot becomes i plus a combining dot)."""
    # The binary collation's lower() follows the JVM's locale, that of UNICODE does not.
    return F.collate(F.lower(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def is_not_blank(c) -> Column:
    """True when the value is non-null and holds at least one non-whitespace character."""
    c = _col(c)
    return c.isNotNull() & c.rlike(_NON_BLANK)


def is_blank(c) -> Column:
    """Null, empty, or only whitespace."""
    return ~is_not_blank(c)


def strip_non_letters(c) -> Column:
    """Delete every character that is not A-Z or a-z; null stays null."""
    return F.regexp_replace(_col(c), "[^a-zA-Z]+", "")


def word_pieces(line) -> Column:
    """The words of a line in line order, plus one empty string when the line has none.

    Delimiter runs become one space, then everything but ASCII letters and that
    space is deleted, so a piece made only of other characters leaves nothing.
    Exploding this and dropping the empty string gives the words with one
    evaluation of the string work per line.
    """
    spaced = F.regexp_replace(lower_text(line), DELIMITER_CLASS + "+", " ")
    return F.split(F.trim(F.regexp_replace(spaced, "[^a-zA-Z ]+", "")), " +")


def split_words(line) -> Column:
    """The words of a line as an array, in line order; null for a null line."""
    return F.array_remove(word_pieces(line), "")


def token_runs(line) -> Column:
    """Maximal runs of non-delimiter characters of the lower-cased line, unstripped."""
    return F.regexp_extract_all(lower_text(line), F.lit("[^" + DELIMITER_CLASS[1:] + "+"), 0)


def raw_pieces(line) -> Column:
    """Pieces between delimiter runs with the edge rules of Java's ``String.split``.

    A leading delimiter gives one leading empty piece, trailing empty pieces are
    dropped, an empty line is one empty piece and a line of only delimiters has none.
    """
    lowered = lower_text(line)
    no_tail = F.regexp_replace(lowered, DELIMITER_CLASS + "+\\z", "")
    return (F.when(lowered == "", F.array(F.lit("")))
            .when(no_tail == "", _empty_words())
            .otherwise(F.split(no_tail, DELIMITER_CLASS + "+", -1)))
