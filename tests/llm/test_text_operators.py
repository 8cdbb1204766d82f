"""Every text operator against a plain version, on rows that include odd ones.

All texts, credentials and pages here are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (
    language_id,
    latent_leaks,
    license_rules,
    quality_rules,
    queries,
    repeated_passages,
    secret_scan,
    sentencepiece_codec,
    simhash_dedup,
    token_counts,
    warc,
)
from tidemark.llm.components import connected_components
from tidemark.session import fresh_dir

PROSE = " ".join(f"word{i % 97}x{i % 13}" for i in range(60))
ODD = [None, "", "  \n\t ", "a", "é😀 漢字\n\nx", PROSE, PROSE, PROSE + " tail", "y " * 3000,
       "AKIA" + "B" * 16 + " token: token = abcdefgh", "Licensed under CC BY 4.0. All rights reserved", "z" * 50_000]


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, and columns called like the results."""
    rows = [(i, t, -1, "old", "old") for i, t in enumerate(ODD)] + [(5, PROSE, -1, "old", "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, N_words long, labels string, `a.b` string")


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))


def test_each_row_gets_one_result_and_empty_tables_give_none(spark, odd):
    model = sentencepiece_codec.read_model(queries.piece_file())
    pieces = token_counts.read_pieces(queries.piece_file())
    net = language_id.train([b"the", b"und"] * 9, ["en", "de"] * 9, steps=5)
    jobs = [
        lambda d: language_id.predict_language(d, net), lambda d: language_id.predict_language(d, None),
        secret_scan.scan_secrets, secret_scan.redact_secrets,
        lambda d: sentencepiece_codec.encode_pieces(d, model), quality_rules.judge_quality,
        simhash_dedup.group_near_duplicates, license_rules.scan_licenses, repeated_passages.remove_repeats,
        lambda d: token_counts.count_tokens(d, pieces),
    ]
    for job in jobs:
        result = job(odd)
        assert len({c.lower() for c in result.columns}) == len(result.columns)
        assert result.count() == odd.count()
        assert job(odd.limit(0)).count() == 0


def test_language_gradients_and_held_out_accuracy(spark, data_root):
    net = language_id.ByteNetwork.fresh(["a", "b"], np.random.default_rng(0), 5)
    net.weights = {k: v.astype(float) for k, v in net.weights.items()}
    codes, own = np.frombuffer(b" abc  bca ", np.uint8).reshape(2, 5), np.array([0, 1])
    loss = lambda: -net.position_logs(codes)[0][:, np.arange(2), own].mean()
    for name, grad in net.gradients(codes, own).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        values = []
        for step in (1e-4, -2e-4):
            net.weights[name][at] += step
            values.append(loss())
        net.weights[name][at] += 1e-4
        assert abs((values[0] - values[1]) / 2e-4 - grad[at]) < 1e-5
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def test_known_secrets_match_a_plain_scan(odd, documents):
    forms = [re.compile(secret_scan.ASSIGN.replace("(?i)", ""), re.I | re.A), re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")]
    for df in (odd, documents):
        for row in df.join(secret_scan.scan_secrets(df), "doc_id").collect():
            want = [(m.start(), m.end()) for k, form in enumerate(forms) for m in form.finditer(row.text or "")
                    if (len(m[2]) >= 6 if k == 0 else len(m[0]) >= (20, 24)[k - 1])]
            assert [(s.start, s.end) for s in row.base] == want


def test_random_strings_are_secrets_and_names_are_not(spark):
    rng = random.Random(3)
    key = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40))
    texts = [(1, f"see {key} there"), (2, "version_2024_" * 5)]
    df = spark.createDataFrame(texts, "doc_id long, text string")
    assert [r.text for r in secret_scan.redact_secrets(df).orderBy("doc_id").collect()] == ["see [secret] there", texts[1][1]]


def test_random_letters_are_secrets_and_long_words_are_not(spark):
    """The keys are made up for the test."""
    rng = random.Random(6)
    keys = ["".join(rng.choices(string.ascii_letters, k=n)) for n in (20, 24, 32, 40) for _ in range(25)]
    names = ["Donaudampfschifffahrtsgesellschaft", "internationalization", "getUserAccountSettingsFromDatabase",
             "state-of-the-art-technology", "/usr/share/applications/default", "MAXIMUM_NUMBER_OF_CONNECTIONS"]
    df = spark.createDataFrame(list(enumerate(keys + names * 20)), "doc_id long, text string")
    found = {r.doc_id for r in secret_scan.scan_secrets(df).collect() if r.extra}
    assert len(found & set(range(len(keys)))) >= 0.95 * len(keys)
    assert not found - set(range(len(keys)))


def test_pieces_equal_the_library_and_decode_to_the_text(spark, odd, documents):
    import sentencepiece

    file = queries.piece_file()
    library, model = sentencepiece.SentencePieceProcessor(model_file=file), sentencepiece_codec.read_model(file)
    rows = documents.select("text").union(odd.select("text"))
    coded = sentencepiece_codec.encode_pieces(rows, model, verify=True)
    assert coded.where("restored").count() == rows.count()
    for row in coded.select("text", "piece_ids", sentencepiece_codec.decode_pieces(F.col("piece_ids"), model).alias("back")).collect():
        assert row.back == row.text
        assert row.piece_ids == (None if row.text is None else library.encode(row.text))


def test_unigram_segmentation_takes_the_best_sum_of_scores():
    pieces = ("<unk>", "▁", "a", "b", "ab", "▁a", "ba")
    model = sentencepiece_codec.PieceModel(pieces, (0.0, -2.0, -2.0, -2.0, -2.5, -1.0, -1.5), (False,) + (True,) * 6, (), 0, False, True)
    assert [pieces[i] for i in sentencepiece_codec.Segmenter(model).encode("aba?")] == ["▁a", "ba", "<unk>"]


def test_token_counts_equal_greedy_matching(documents):
    pieces = token_counts.read_pieces(queries.piece_file())
    counter, known = token_counts.PieceCounter(pieces), set(pieces)

    def greedy(rest):
        n = 0
        while rest:
            size = next((k for k in range(len(rest), 0, -1) if rest[:k] in known), 0)
            if not size:
                return 1
            rest, n = rest[size:], n + 1
        return n

    words = {w for r in documents.collect() for w in (r.text or "").split(" ") if w} | {"漢☃x", "aaaa"}
    assert all(counter.count_word(w.encode()) == greedy("▁" + w) for w in words)


def test_archives_give_back_pages_that_hold_record_starts(spark):
    fake = warc.MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:record:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", fake * 3), (2, None, fake), (3, "a\r\nb", warc.MAGIC * 5), (4, "x", ""), (5, "x", None), (6, "é", "é" * 999), (7, "é", "é" * 999)]
    folder = fresh_dir(spark, "warc-test")
    warc.write_archives(spark.createDataFrame(pages, "k long, u string, h string"), folder, "k", "u", "h")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    for size in (old, "300b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        got = {r.record_id: r for r in warc.read_archives(spark, folder).collect()}
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
        assert len(got) == 7
        for k, _, html in pages:
            row, body = got[f"<urn:record:{k}>"], (html or "").encode()
            assert row.record_type == ("revisit" if k in (5, 7) else "response")
            assert row.payload == (b"" if k in (5, 7) else body)
            assert row.digest == "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode()


def test_quality_counts_equal_plain_counts(documents):
    for row in quality_rules.judge_quality(documents).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def made_up_data_and_prose(documents):
    """Random bytes as base64 in lines, and English documents one after the other."""
    data = base64.encodebytes(random.Random(4).randbytes(60_000))
    prose = " ".join(r.text for r in documents.where("lang = 'en' and text is not null").orderBy("doc_id").limit(60).collect())
    return data, prose.encode()


def test_encoded_data_is_not_kept_alone_or_beside_prose(documents):
    import zstandard

    compress = zstandard.ZstdCompressor(level=quality_rules.LEVEL).compress
    data, prose = made_up_data_and_prose(documents)
    for size in (300, 500, 700, 1000, 1900, 2047, 2048, 3000, 4095, 20_000):
        assert not quality_rules.compression(data[:size], compress)[2]
        assert quality_rules.compression(prose[:size], compress)[2]
    assert not quality_rules.compression(prose[:20_480] + data[:20_480], compress)[2]


def test_the_end_of_a_text_is_judged_too(documents):
    import zstandard

    compress = zstandard.ZstdCompressor(level=quality_rules.LEVEL).compress
    data, prose = made_up_data_and_prose(documents)
    for clean, bad in ((4096, 2047), (2047, 2048), (2600, 2600)):
        assert not quality_rules.compression(prose[:clean] + data[:bad], compress)[2]
        assert quality_rules.compression(prose[: clean + bad], compress)[2]


def test_near_duplicate_groups_equal_all_pairs(documents, odd):
    for df in (documents, odd):
        prints = {r.doc_id: simhash_dedup.simhash(r.text, 3) for r in df.collect()}
        group = {i: i for i in prints}
        for _ in prints:
            new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
            if new == group:
                break
            group = new
        for row in simhash_dedup.group_near_duplicates(df).collect():
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", group[row.doc_id])


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_license_labels_and_suppression():
    scan = license_rules._scanner().scan
    assert scan("GNU Lesser General Public License, version 2.1")[1:6] == (1, 2, 2, "gpl", "gpl,lgpl-2.1")
    assert scan("cc by cc by")[1:4] == (2, 0, 2)
    assert scan("Accby all right reserved")[1:6] == (0, None, None, "", "")


LICENSE_LINES = """agpl: AGPL|agpl-3: AGPL-3.0-only|agpl-3: GNU AGPL v3|lgpl: LGPL|lgpl-2.1: LGPL-2.1-or-later
lgpl-3: LGPLv3|gpl: GPL|gpl-2: GPLv2|gpl-3: GPL 3|gpl-3: GPL-3.0-only|gpl-2: GPL-2.0-or-later|gpl-3: GPL version 3
gfdl-1.3: GFDL-1.3-only|cc-by-4.0: CC-BY-4.0|cc-by-sa-3.0: CC-BY-SA-3.0|cc-by-nc-4.0: CC-BY-NC-4.0
cc-by-nd-4.0: CC-BY-ND-4.0|cc-by-nc-sa-4.0: CC-BY-NC-SA-4.0|cc-by-nc-nd-4.0: CC-BY-NC-ND-4.0|cc0-1.0: CC0-1.0
apache-2.0: Apache-2.0|apache-2.0: Apache License, Version 2.0|mpl-2.0: MPL-2.0|epl-2.0: EPL-2.0|eupl-1.2: EUPL-1.2
cddl-1.0: CDDL-1.0|cpl-1.0: CPL-1.0|bsl-1.0: BSL-1.0|bsd: BSD-3-Clause|bsd: BSD-2-Clause|bsd: 3-clause BSD|artistic-2.0: Artistic-2.0
ofl-1.1: OFL-1.1|odbl-1.0: ODbL-1.0|unlicense: Unlicense|wtfpl: WTFPL|ms-pl: MS-PL|python-2.0: PSF-2.0"""


def test_every_license_is_found_by_its_identifier_in_each_wording():
    scan = license_rules._scanner().scan
    labels = lambda text: set(scan(text)[5].split(","))
    lines = [line.split(": ", 1) for line in LICENSE_LINES.replace("\n", "|").split("|")]
    for label, name in lines:
        for text in (f"SPDX-License-Identifier: {name}", f"This is released under the {name}.", f"See {name} here"):
            assert label in labels(text), text
    for name in ("MIT", "ISC", "Zlib", "PostgreSQL", "OpenSSL", "BSD", "Apache"):
        for text in (f"SPDX-License-Identifier: {name}", f"It is licensed under {name}", f"the {name} License"):
            assert name.lower() in labels(text), text
        assert labels(f"we met at {name} today") == {""}
    assert labels("the MPL license") == {"mpl"}


def test_license_rules_need_only_words_that_all_their_matches_hold():
    for pattern, words in (("(?:the )?mit (?:open source )?licen[sc]e ", "mit"), (r"(?:gnu )?gpl ?(?:version |v ?)?3 (?!\d)", ""),
                           ("(?:is |are )?released under (?:the )?isc ", "released under isc"),
                           ("no ?deriv\\w* works? of (?:a|an) author ", "of author"), ("re(?:use )?it now ", "now")):
        assert license_rules.needed_words(pattern) == {*words.encode().split()}, pattern
    names = [line.split(": ", 1)[1] for line in LICENSE_LINES.replace("\n", "|").split("|")]
    sentences = [line.split(" ", 2)[2] for line in license_rules.SENTENCES.strip().splitlines()]
    texts = [*sentences, *names, "", "submit examples", "gplv3 and lgpl3", "mit dem Zug", "The MIT License", "GNU GPL version 3 or later",
             *(f"SPDX-License-Identifier: {n}\nThis is released under the terms of the {n} license" for n in names)]
    scanner, rules = license_rules._scanner(), license_rules.signature_rules()
    every = [(rule, re.compile(rb"(?<![^ ])(?:" + rule.pattern.encode() + rb")")) for rule in rules]
    found = 0
    for text in texts:
        words = text.encode().translate(license_rules.NORMAL).split()
        joined = b" ".join(words) + b" "
        spans = [(m.start(), m.end(), rule) for rule, pattern in every for m in pattern.finditer(joined)]
        outer = {(a, b, r) for a, b, r in spans
                 if not any(c <= a and b <= d and q.order <= r.order and (c, d, q) != (a, b, r) for c, d, q in spans)}
        assert set(scanner.detections(words, joined)) == outer, text
        found += len(outer)
    assert found > 250


def test_license_sentences_are_found_in_running_text():
    scan = license_rules._scanner().scan
    rules = [line.split(" ", 2) for line in license_rules.SENTENCES.strip().splitlines()]
    plain = [(label, words) for label, _, words in rules if not re.search(r"[^\w ]", words)]
    assert len({words for _, _, words in rules}) == len(rules) > 180 and len(plain) > 100
    inside = {}  # a sentence within a longer one is reported by the longer one's label only
    for label, words in plain:
        inside[words] = {label} | {other for other, more in plain if words != more and words in more}
        found = set(scan(f"/* Note: {words.capitalize()}. */")[5].split(","))
        assert found & inside[words], (label, words, found)
    for rule in license_rules.signature_rules():
        assert rule.keyword.strip(), rule
    assert scan("Copyright (c) 2019 Some Body. All rights reserved.")[5] == "reserved"
    assert "gpl-3" in scan("the GNU General Public License as published by the Free Software Foundation, "
                           "either version 3 of the License, or (at your option) any later version")[5].split(",")


def test_ordinary_code_has_no_license():
    scan = license_rules._scanner().scan
    for line in ("import matplotlib as mpl\nfig, ax = mpl.subplots()", "def apache_log(line): return line.split()",
                 "from artistic import style", "bsd_socket = socket.socket()", "mit_index = isc + zlib.crc32(data)"):
        assert scan(line)[5] == "", line


def test_license_phrases_equal_a_plain_search(documents, odd):
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    for df in (documents, odd):
        texts = Counter()
        for r in df.select("text").collect():
            words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
            found = [(i, label) for i in range(len(words)) for phrase, label in phrases.items()
                     if tuple(words[i : i + len(phrase)]) == phrase]
            places = [i for i, _ in found]
            texts[len(words), len(found), min(places, default=None), max(places, default=None),
                  ",".join(sorted({label for _, label in found}))] += 1
        assert Counter(map(tuple, license_rules.scan_licenses(df).select(*names).collect())) == texts


def test_texts_without_a_letter_have_no_language(spark):
    net = language_id.train([b"the", b"und"] * 9, ["en", "de"] * 9, steps=5)
    texts = [None, "", "12 ² ½ ①", "Ⅷ _ ٣", "1 a", "漢"]
    found = language_id.predict_language(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), net)
    assert [r.lang_pred == "und" for r in found.orderBy("doc_id").collect()] == [True] * 4 + [False] * 2


def test_removed_passages_equal_a_plain_search(documents, odd):
    for df in (documents, odd.dropDuplicates(["doc_id"])):
        words = {r.doc_id: (r.text or "").encode().split() for r in df.collect()}
        first = {}
        for i in sorted(words):
            for k in range(len(words[i]) - 12):
                first.setdefault(tuple(words[i][k : k + 13]), i)
        for row in repeated_passages.remove_repeats(df).collect():
            own = words[row.doc_id]
            gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < row.doc_id for j in range(13)}
            assert row.kept_text.encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)


def test_leaks_are_found_and_clean_texts_are_not(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").collect()
    texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = {(d.doc_id, i.item_id) for d in texts for i in items if i.text in (d.text or "")}
    got = {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, folder).collect()}
    assert len(want & got) >= 0.9 * len(want) and len(got - want) <= 0.1 * len(want)
    assert latent_leaks.common_length([1, 2, 3, 4], [9, 2, 1, 3, 4]) == 3


def test_items_are_found_however_often_they_are_copied_or_repeated(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(900)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passage = say(40)
    items = [say(20) for _ in range(30)] + [say(20)] * 4 + [f"{passage} {say(6)}" for _ in range(4)]
    bench = latent_leaks.read_benchmark(spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert len(bench.ids) == len(items)
    held = lambda i: [0] * (i % 3 == 0) + [30] * (i % 50 == 1) + [34] * (i % 50 == 2)
    texts = [(i, " ".join([say(100), *(items[k] for k in held(i)), say(100)])) for i in range(600)]
    found = latent_leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()
    got = {(r.doc_id, int(r.item)) for r in found}
    for i, _ in texts:
        for k in held(i):
            assert (i, k) in got
    assert not any(i % 3 and i % 50 not in (1, 2) for i, _ in got)


def test_pipeline_keeps_columns_and_only_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    assert after.columns == [*before.columns, "piece_ids"]
    assert 0 < after.count() < before.count()
    assert after.select("doc_id").distinct().count() == after.count()


def test_stages_tell_documents_with_one_id_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rng = random.Random(5)
    one, two, three = (" ".join("".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(80)) for _ in range(3))
    leak = one + " " + queries.read(spark, folder, "benchmark").first().text
    schema = "doc_id long, text string, lang string, source string, n_chars long, kept string, `a.b` string"
    table = lambda rows: spark.createDataFrame([(i, t, None, None, None, "old", "x") for i, t in rows], schema)
    left = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, table(rows), folder).collect()), key=str)
    copies = [(1, one), (1, one), (2, one), (2, two), (None, three), (4, None), (5, "")]
    assert left(corpus_pipeline.keep_one_of_near_duplicates, copies) == sorted([(1, one), (2, two), (None, three), (4, None)], key=str)
    assert left(corpus_pipeline.drop_benchmark_leaks, [(1, leak), (1, two), (None, three), (3, None)]) == sorted([(1, two), (None, three), (3, None)], key=str)
    assert left(corpus_pipeline.keep_good_text, [(1, one), (1, "y " * 99), (None, two), (3, None)]) == sorted([(1, one), (None, two)], key=str)
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, table(copies).limit(0), folder)
        assert empty.count() == 0 and empty.columns[:7] == table(copies).columns, name
