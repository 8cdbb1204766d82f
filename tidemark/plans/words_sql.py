"""Reference SQL (DuckDB dialect) for the word-count jobs over ``chat_lines``."""

TOKENS = """
tokens AS (
  SELECT msg_id, channel, u.token, u.pos
  FROM chat_lines,
  LATERAL (
    SELECT unnest(t) AS token, generate_subscripts(t, 1) - 1 AS pos
    FROM (SELECT CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(text, ' '), ' ') END AS t)
  ) u
)"""

WORD_COUNTS_SQL = "WITH " + TOKENS + " SELECT token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY token"

TOKENS_SQL = "WITH " + TOKENS + " SELECT msg_id, pos::INTEGER AS pos, token FROM tokens"

WORD_COUNTS_BY_CHANNEL_SQL = ("WITH " + TOKENS + " SELECT channel, token AS word, count(*)::BIGINT AS n "
                              "FROM tokens GROUP BY channel, token")

TOP_WORDS_SQL = "WITH " + TOKENS + """
SELECT word, n, rank FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word)::INTEGER AS rank
  FROM (SELECT token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY token)
) WHERE rank <= 100"""

WORD_PAIR_LINES_SQL = "WITH " + TOKENS + """
SELECT unnest(string_split('(' || word || ',' || n || ')', chr(10))) AS line FROM
  (SELECT token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY token)"""

# The file-based job reads texts as lines: a text holding a line break is several lines.
LINES = """
lines AS (SELECT msg_id, channel, unnest(string_split(text, chr(10))) AS text FROM chat_lines)"""

WORD_COUNTS_OVER_LINES_SQL = ("WITH " + LINES + ", " + TOKENS.replace("FROM chat_lines", "FROM lines") +
                              " SELECT token AS word, count(*)::BIGINT AS n FROM tokens GROUP BY token")
