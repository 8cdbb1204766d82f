"""Reference SQL (DuckDB dialect) for the DNS jobs, over tables registered as views
under their own names. Used to test the Spark jobs against an independent engine."""

# Lines split at every comma, trailing empty fields dropped; field 0 and field 3.
FIELDS = """
fields AS (
  SELECT req_id, log_date, line,
         CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
  FROM dns_lines
),
parsed AS (
  SELECT req_id, log_date, line, parts[1] AS client_ip,
         CASE WHEN len(parts) >= 4 THEN parts[4] END AS target_ip,
         len(parts) AS n_fields
  FROM fields
)"""

WATCHED = FIELDS + """,
watched AS (
  SELECT p.*, w.is_hot FROM parsed p JOIN target_watchlist w ON p.target_ip = w.target_ip
),
pairs AS (
  SELECT req_id, target_ip, is_hot, regexp_extract(client_ip, '^(.*)\\.', 1) AS client_prefix
  FROM watched WHERE strpos(client_ip, '.') > 0
)"""

SCAN_DELIMITED_FIELDS_SQL = "WITH " + FIELDS + " SELECT req_id, client_ip, target_ip FROM parsed"

FILTER_KEY_IN_LIST_SQL = "WITH " + WATCHED + " SELECT req_id, client_ip, target_ip FROM watched"

SPLIT_HOT_COLD_SQL = ("WITH " + WATCHED +
                      " SELECT req_id, target_ip, CASE WHEN is_hot THEN 'hot' ELSE 'cold' END AS branch"
                      " FROM watched")

PROJECT_KEY_VALUE_SQL = "WITH " + WATCHED + " SELECT req_id, target_ip, client_prefix FROM pairs"

IP_PREFIX_SQL = ("WITH " + FIELDS + " SELECT req_id, client_ip, CASE WHEN strpos(client_ip, '.') > 0 "
                 "THEN regexp_extract(client_ip, '^(.*)\\.', 1) END AS client_prefix FROM parsed")

PREFIX_HISTOGRAM_SQL = ("WITH " + WATCHED +
                        " SELECT target_ip, client_prefix, count(*)::BIGINT AS n FROM pairs GROUP BY ALL")

DISTINCT_PREFIXES_PER_TARGET_SQL = (
    "WITH " + WATCHED + " SELECT target_ip, count(*)::BIGINT AS n_requests, "
    "count(DISTINCT client_prefix)::BIGINT AS n_prefixes FROM pairs GROUP BY target_ip"
)

SORTED_PREFIX_LISTS_SQL = (
    "WITH " + WATCHED + " SELECT target_ip, list_sort(list(client_prefix)) AS prefixes "
    "FROM pairs GROUP BY target_ip"
)

WATCHED_TARGETS_SEEN_SQL = "WITH " + WATCHED + " SELECT DISTINCT target_ip FROM pairs"

MALFORMED_LINES_SQL = "WITH " + FIELDS + """
SELECT log_date, reason, count(*)::BIGINT AS n FROM (
  SELECT log_date, CASE
    WHEN line = '' THEN 'empty'
    WHEN n_fields < 4 THEN 'short'
    WHEN strpos(client_ip, '.') = 0 THEN 'client_no_dot'
    WHEN NOT regexp_matches(target_ip, '[0-9]$') THEN 'target_no_digit'
  END AS reason FROM parsed
) WHERE reason IS NOT NULL GROUP BY ALL"""

TARGET_SHARES_SQL = "WITH " + FIELDS + """
SELECT target_ip, n, n / sum(n) OVER () AS share FROM (
  SELECT target_ip, count(*)::BIGINT AS n FROM parsed WHERE target_ip IS NOT NULL GROUP BY target_ip
)"""

HOT_TARGETS_SQL = "SELECT * FROM (" + TARGET_SHARES_SQL + ") WHERE share >= 0.05"

TOP_PREFIXES_PER_TARGET_SQL = "WITH " + WATCHED + """
SELECT target_ip, client_prefix, n, rank FROM (
  SELECT target_ip, client_prefix, n,
         row_number() OVER (PARTITION BY target_ip ORDER BY n DESC, client_prefix) :: INTEGER AS rank
  FROM (SELECT target_ip, client_prefix, count(*)::BIGINT AS n FROM pairs GROUP BY ALL)
) WHERE rank <= 10"""

ROWS_PER_WATCHED_TARGET_SQL = ("WITH " + WATCHED + " SELECT target_ip, count(*)::BIGINT AS n_rows, "
                               "1::INTEGER AS n_partitions FROM watched GROUP BY target_ip")

PER_KEY_PARTITIONS_SQL = ("WITH " + WATCHED + " SELECT target_ip, (dense_rank() OVER (ORDER BY target_ip) - 1)"
                          "::INTEGER AS partition_id, n_rows FROM (SELECT target_ip, count(*)::BIGINT AS n_rows "
                          "FROM watched GROUP BY target_ip)")

KEY_SUFFIX_PARTITIONS_SQL = "WITH " + FIELDS + """
SELECT target_ip,
       (CASE WHEN regexp_matches(target_ip, '[0-9]$') THEN CAST(right(target_ip, 1) AS INTEGER) % 4 ELSE 0 END)
         ::INTEGER AS partition_id,
       count(*)::BIGINT AS n_rows
FROM parsed WHERE target_ip IS NOT NULL GROUP BY target_ip"""
