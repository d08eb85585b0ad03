"""Shared pieces of the DuckDB statements that state what the batch jobs return.

DuckDB's regular expressions are RE2, so whitespace is spelled out instead of
``\\s`` (which lacks the vertical tab there) and ``\\z`` anchors the end of text.
"""

# Word delimiters and blank characters, as in lexiflow.functions.text.
DELIMS = "[ \\t\\n\\x0B\\f\\r@&.?$+-]"
NONBLANK_CLASS = "[^\\t-\\r\\x1c-\\x20\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200a}\\x{2028}\\x{2029}\\x{205f}\\x{3000}]"


def nonblank(expr: str) -> str:
    return f"({expr} IS NOT NULL AND regexp_matches({expr}, '{NONBLANK_CLASS}'))"


def word_list(line: str) -> str:
    """List of split words of ``line`` (may hold one empty string for a wordless line)."""
    spaced = f"regexp_replace(lower({line}), '{DELIMS}+', ' ', 'g')"
    letters = f"regexp_replace({spaced}, '[^a-zA-Z ]+', '', 'g')"
    return f"string_split_regex(trim({letters}, ' '), ' +')"


def words_cte(source: str = "text_records") -> str:
    """Every split word of every non-null line of ``source``, with its position
    (lines without words give one empty word, which callers drop)."""
    return f"""
line_words AS (
  SELECT rec_id, msg_key, source_file, line_no, produced_at, {word_list('line')} AS ws
  FROM {source} WHERE line IS NOT NULL
),
words AS (
  SELECT rec_id, msg_key, source_file, line_no, produced_at,
         unnest(ws) AS word, CAST(generate_subscripts(ws, 1) AS INTEGER) AS word_pos
  FROM line_words
)"""

# Lexicon: fields, accepted lines, one winner per form, and the entries that tag.
LEXICON_CTE = f"""
lex_fields AS (
  SELECT line_no,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, ',+\\z', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+\\z', ''), ',') END AS f
  FROM lexicon_lines
),
lex_split AS (
  SELECT line_no, CAST(len(f) AS INTEGER) AS n_fields, f[1] AS form, f[2] AS lemma, f[3] AS category
  FROM lex_fields
),
lex_accepted AS (SELECT line_no, form, lemma, category FROM lex_split WHERE n_fields >= 3),
lex_resolved AS (
  SELECT form, arg_max(lemma, line_no) AS lemma, arg_max(category, line_no) AS category,
         max(line_no) AS line_no
  FROM lex_accepted GROUP BY form
),
lex_usable AS (
  SELECT form, lemma, category FROM lex_resolved
  WHERE {nonblank('lemma')} AND {nonblank('category')} AND category IN ('NOM', 'ADJ', 'VER')
)"""


def words_with_lexicon(source: str = "text_records") -> str:
    return f"WITH {words_cte(source)},{LEXICON_CTE},\n"


def counted_tags_cte(table: str = "tagged_records") -> str:
    return (f"counted AS (SELECT * FROM {table} "
            f"WHERE {nonblank('category')} AND {nonblank('lemma')})")
