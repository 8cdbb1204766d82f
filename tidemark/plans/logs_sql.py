"""Reference SQL (DuckDB dialect) for the log jobs that need no JSON validation."""

REPEATED_LINES_PER_DELIVERY_SQL = """
SELECT log_date, attempt, line, count(*)::BIGINT AS n
FROM game_log_lines GROUP BY log_date, attempt, line HAVING count(*) >= 2"""
