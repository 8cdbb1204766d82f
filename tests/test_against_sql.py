"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import os

import pytest

from tests.oracle_compare import duck_rows, same_rows
from tidemark.plans import dns, dns_sql, logs, logs_sql, words, words_sql

CASES = [
    (dns.scan_delimited_fields, dns_sql.SCAN_DELIMITED_FIELDS_SQL),
    (dns.filter_key_in_list, dns_sql.FILTER_KEY_IN_LIST_SQL),
    (dns.split_hot_cold, dns_sql.SPLIT_HOT_COLD_SQL),
    (dns.project_key_value, dns_sql.PROJECT_KEY_VALUE_SQL),
    (dns.ip_prefix, dns_sql.IP_PREFIX_SQL),
    (dns.collect_by_key, dns_sql.SORTED_PREFIX_LISTS_SQL),
    (dns.histogram_by_key, dns_sql.PREFIX_HISTOGRAM_SQL),
    (dns.distinct_count_by_key, dns_sql.DISTINCT_PREFIXES_PER_TARGET_SQL),
    (dns.skew_plain_agg, dns_sql.DISTINCT_PREFIXES_PER_TARGET_SQL),
    (dns.skew_widened_agg, dns_sql.DISTINCT_PREFIXES_PER_TARGET_SQL),
    (dns.skew_isolated_agg, dns_sql.DISTINCT_PREFIXES_PER_TARGET_SQL),
    (dns.skew_tiered_agg, dns_sql.DISTINCT_PREFIXES_PER_TARGET_SQL),
    (dns.skew_salted_agg, dns_sql.DISTINCT_PREFIXES_PER_TARGET_SQL),
    (dns.skew_per_key_agg, dns_sql.DISTINCT_PREFIXES_PER_TARGET_SQL),
    (dns.skew_sticky_agg, dns_sql.DISTINCT_PREFIXES_PER_TARGET_SQL),
    (dns.distinct_keys, dns_sql.WATCHED_TARGETS_SEEN_SQL),
    (dns.dns_malformed_lines, dns_sql.MALFORMED_LINES_SQL),
    (dns.key_skew_profile, dns_sql.TARGET_SHARES_SQL),
    (dns.detect_hot_keys, dns_sql.HOT_TARGETS_SQL),
    (dns.top_prefixes_per_target, dns_sql.TOP_PREFIXES_PER_TARGET_SQL),
    (dns.repartition_hash, dns_sql.ROWS_PER_WATCHED_TARGET_SQL),
    (dns.repartition_per_key, dns_sql.PER_KEY_PARTITIONS_SQL),
    (dns.repartition_key_suffix, dns_sql.KEY_SUFFIX_PARTITIONS_SQL),
    (words.word_count, words_sql.WORD_COUNTS_SQL),
    (words.tokenize_lines, words_sql.TOKENS_SQL),
    (words.word_count_by_channel, words_sql.WORD_COUNTS_BY_CHANNEL_SQL),
    (words.top_words, words_sql.TOP_WORDS_SQL),
    (words.sink_text_pairs, words_sql.WORD_PAIR_LINES_SQL),
    (logs.duplicate_log_lines, logs_sql.REPEATED_LINES_PER_DELIVERY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    got = [tuple(r) for r in job(spark, path).collect()]
    ok, why = same_rows(got, duck_rows(path, sql))
    assert ok, why
