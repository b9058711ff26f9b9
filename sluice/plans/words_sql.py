"""DuckDB statements of what the word count jobs return, over the stored tables."""

from __future__ import annotations

# Tokens: split at single spaces with trailing empty tokens dropped (a line of spaces
# gives none, an empty line one empty token).
TOKENS = r"""
tok AS (
  SELECT line_id, file_name,
         CASE WHEN regexp_full_match(line, ' +') THEN CAST([] AS VARCHAR[])
              ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END AS t
  FROM text_lines
),
tokens AS (SELECT line_id, file_name, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token FROM tok),
words AS (SELECT line_id, file_name, token AS word FROM tokens WHERE token <> '')"""

TEXT_TOKENS = f"WITH {TOKENS} SELECT line_id, pos, token FROM tokens"
WORD_COUNT_BATCH = f"WITH {TOKENS} SELECT token AS word, count(*) AS count FROM tokens GROUP BY 1"
WORD_COUNT_RUNNING = f"WITH {TOKENS} SELECT word, count(*) AS count FROM words GROUP BY 1"
WORD_COUNT_BY_FILE = f"WITH {TOKENS} SELECT file_name, word, count(*) AS count FROM words GROUP BY 1, 2"
WORD_COUNT_TOP = f"""WITH {TOKENS}, c AS (SELECT word, count(*) AS count FROM words GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, encode(word)) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, encode(word) LIMIT 20"""

WORD_COUNT_HISTORY = f"""WITH {TOKENS}
SELECT line_id, pos, token AS word, count(*) OVER (PARTITION BY token ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS count
FROM tokens WHERE token <> ''"""

SQL = {
    "word_count_history": WORD_COUNT_HISTORY,
    "text_tokens": TEXT_TOKENS,
    "word_count_batch": WORD_COUNT_BATCH,
    "word_count_running": WORD_COUNT_RUNNING,
    "word_count_by_file": WORD_COUNT_BY_FILE,
    "word_count_top": WORD_COUNT_TOP,
}
