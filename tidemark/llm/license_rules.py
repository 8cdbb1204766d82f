"""License scans: ordered signature rules over a text's words.

A rule is a regular expression over the text's lower-case words, each followed by one
space. It runs only on texts that hold its keyword and all words that it needs. Rules come
in order: where detections overlap, one that lies inside the span of an equal or earlier
rule's is suppressed, so "gnu lesser general public license version 3" is not reported as
the plain GPL too.
"""

from __future__ import annotations

import functools
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.license_sentences import SENTENCES
from tidemark.llm.text import add_fields, column

# Phrases that are always reported, wherever their words stand one after the other.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

# Licenses from the most to the least specific name: label, keyword, name, versions.
LICENSES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e ", ("1", "3")),
    ("agpl", "agpl", r"(?:gnu )?agpl ?", ("1", "3")),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e ", ("2 1", "3")),
    ("lgpl", "library", r"(?:gnu )?library general public licen[sc]e ", ("2",)),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl ?", ("2 1", "2", "3")),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e ", ("1 1", "1 2", "1 3")),
    ("gpl", "general public", r"(?:gnu )?general public licen[sc]e ", ("1", "2", "3")),
    ("gpl", "gpl", r"(?:gnu )?gpl ?", ("1", "2", "3")),
    ("cc-by-nc-nd", "cc by", r"cc by nc nd ", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "cc by", r"cc by nc sa ", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "cc by", r"cc by nc ", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "cc by", r"cc by nd ", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc by", r"cc by sa ", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "cc by", r"cc by ", ("2 0", "2 5", "3 0", "4 0")),
    ("cc0", "cc0", r"cc0 ", ("1 0",)),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv\w* ", ("3 0", "4 0")),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike ", ("3 0", "4 0")),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial ", ("3 0", "4 0")),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv\w* ", ("3 0", "4 0")),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike ", ("3 0", "4 0")),
    ("cc-by", "creative commons", r"creative commons attribution ", ("3 0", "4 0")),
    ("apache", "apache", r"apache (?:software )?licen[sc]e ", ("1 0", "1 1", "2 0")),
    ("mpl", "mozilla", r"mozilla public licen[sc]e ", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", r"eclipse public licen[sc]e ", ("1 0", "2 0")),
    ("eupl", "european union", r"european union public licen[sc]e ", ("1 1", "1 2")),
    ("cddl", "common development", r"common development and distribution licen[sc]e ", ("1 0", "1 1")),
    ("cpl", "common public", r"common public licen[sc]e ", ("1 0",)),
    ("bsl", "boost", r"boost software licen[sc]e ", ("1 0",)),
    ("bsd", "bsd", r"(?:(?:new|revised|simplified|modified|original|[0234] clause) )?bsd (?:[0234] clause )?licen[sc]e ", ()),
    ("mit", "mit", r"(?:the )?mit (?:open source )?licen[sc]e ", ()),
    ("isc", "isc", r"isc licen[sc]e ", ()),
    ("zlib", "zlib", r"zlib (?:libpng )?licen[sc]e ", ()),
    ("artistic", "artistic", r"artistic licen[sc]e ", ("1 0", "2 0")),
    ("ofl", "open font", r"(?:sil )?open font licen[sc]e ", ("1 0", "1 1")),
    ("odbl", "open database", r"(?:odc )?open database licen[sc]e ", ("1 0",)),
    ("postgresql", "postgresql", r"postgresql licen[sc]e ", ()),
    ("python", "python", r"python software foundation licen[sc]e ", ("2",)),
    ("unlicense", "unlicense", r"the unlicense ", ()),
    ("wtfpl", "what the f", r"do what the f\w+ you want to public licen[sc]e ", ("2",)),
    ("ms-pl", "microsoft", r"microsoft (?:public|reciprocal) licen[sc]e ", ()),
    ("openssl", "openssl", r"openssl licen[sc]e ", ()),
)

# Short names that mean a license wherever they stand with a version or after a wording, but
# may be a name of something else alone: label, keyword, identifier, versions.
IDENTIFIERS = (
    ("apache", "apache", r"apache ", ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", r"mpl ", ("1 0", "1 1", "2 0")),
    ("epl", "epl", r"epl ", ("1 0", "2 0")),
    ("eupl", "eupl", r"eupl ", ("1 0", "1 1", "1 2")),
    ("cddl", "cddl", r"cddl ", ("1 0", "1 1")),
    ("cpl", "cpl", r"cpl ", ("1 0",)),
    ("bsl", "bsl", r"bsl ", ("1 0",)),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl ", ("1 1", "1 2", "1 3")),
    ("artistic", "artistic", r"artistic ", ("1 0", "2 0")),
    ("ofl", "ofl", r"(?:sil )?ofl ", ("1 0", "1 1")),
    ("odbl", "odbl", r"odbl ", ("1 0",)),
    ("python", "psf", r"psf ", ("2 0", "2")),
    ("bsd", "bsd", r"bsd ", ("[0-4] clause",)),
    ("bsd", "bsd", r"[0-4] clause bsd ", ()),
    ("mit", "mit", r"mit ", ("0",)),
    ("isc", "isc", r"isc ", ()),
    ("zlib", "zlib", r"zlib ", ()),
    ("postgresql", "postgresql", r"postgresql ", ()),
    ("unlicense", "unlicense", r"unlicense ", ()),
    ("wtfpl", "wtfpl", r"wtfpl ", ()),
    ("ms-pl", "ms pl", r"ms pl ", ()),
    ("ms-pl", "ms rl", r"ms rl ", ()),
    ("openssl", "openssl", r"openssl ", ()),
)
# Those that mean nothing but a license, also alone.
ALONE = {"eupl", "cddl", "gfdl", "odbl", "wtfpl", "unlicense", "ms pl", "ms rl"}

# Each license gives a rule for every wording around its name, surest first.
GRANT = r"(?:(?:is|are|be) )?(?:licen[sc]ed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?"
LATER = r"(?:only |or (?:any )?later (?:version )?)?"
WORDINGS = ((1.0, r"spdx licen[sc]e identifier "), (0.95, GRANT), (0.6, ""))


def longest_literal(pattern: str) -> str:
    """The longest run of whole words that every match of a pattern holds."""
    while (rest := re.sub(r"\([^()]*\)(?:[?*+]|\{[^}]*\})?\??", "|", pattern)) != pattern:
        pattern = rest
    return max((part.strip() for part in re.sub(r"\S*[\\\[?*+|]\S*", "|", pattern).split("|")), key=len)


def needed_words(pattern: str) -> frozenset[bytes]:
    """Words that every match of a pattern holds, each from its first to its last letter."""
    # Without the groups of whole words what stands around them is still whole; others may join it.
    whole = r"(?<![^ ])\((?:\?:)?(?:[^()|]* \|)*[^()|]* \)[?*+]?"
    while (rest := re.sub(whole, "", pattern)) != pattern:
        pattern = rest
    while (rest := re.sub(r"\([^()]*\)(?:[?*+]|\{[^}]*\})?\??", "|", pattern)) != pattern:
        pattern = rest
    pattern = re.sub(r"\S* \?\S*", "|", pattern)  # an optional space
    return frozenset(w.encode() for w in pattern.split() if not re.search(r"[^\w]", w))


@dataclass(frozen=True)
class Rule:
    """One signature. Rules with a smaller ``order`` come first."""

    order: int
    label: str
    keyword: str
    pattern: str
    score: float


@functools.cache
def signature_rules() -> tuple[Rule, ...]:
    """All rules: the sentences, then every license by wording and version."""
    found = []
    for line in SENTENCES.strip().splitlines():
        label, score, pattern = line.split(" ", 2)
        found.append((label, longest_literal(pattern), pattern + " ", float(score)))
    for label, keyword, name, versions in LICENSES:
        for score, wording in WORDINGS:
            for version in versions:
                exact = rf"{wording}{name}(?:licen[sc]e )?(?:version |v ?)?{version} (?:0 )?{LATER}"
                found.append((f"{label}-{version.replace(' ', '.')}", keyword, exact, score))
            # An optional space belongs to names that a version may follow at once.
            found.append((label, keyword, wording + name.removesuffix("?"), score * 0.9))
    for label, keyword, name, versions in IDENTIFIERS:
        for score, wording in WORDINGS:
            for version in versions:
                exact = rf"{wording}{name}(?:version |v ?)?{version} (?!\d){LATER}"
                versioned = label if "clause" in version or version == "0" else f"{label}-{version.replace(' ', '.')}"
                found.append((versioned, keyword, exact, score))
            if wording or keyword in ALONE or not versions and "clause" in name:
                found.append((label, keyword, wording + name, score * 0.9))
            found.append((label, keyword, f"{wording}{name}licen[sc]e ", score * 0.9))
    return tuple(Rule(i, *rule) for i, rule in enumerate(found))


# Every byte of a lower-cased text that belongs to no word becomes a space.
_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
NORMAL = bytes(b if b in _WORD_BYTES else 32 for b in bytes(range(256)).lower())


class Scanner:
    """Compiled rules, filed by a word that each needs so that a text runs only those it may match."""

    def __init__(self, rules: tuple[Rule, ...]):
        needed = {rule: needed_words(rule.pattern) for rule in rules}
        uses = Counter(word for words in needed.values() for word in words)
        self.by_word: dict[bytes, list[tuple[frozenset[bytes], bytes, Rule, re.Pattern]]] = {}
        for rule, words in needed.items():
            compiled = re.compile(rb"(?<![^ ])(?:" + rule.pattern.encode() + rb")")
            # The word that the fewest rules need says most; a rule that needs none is always looked at.
            rarest = min(sorted(words), key=uses.get, default=b"")
            self.by_word.setdefault(rarest, []).append((words, rule.keyword.encode(), rule, compiled))

    def detections(self, words: list[bytes], joined: bytes) -> list[tuple[int, int, Rule]]:
        """(start, end, rule) in bytes, without those inside an equal or earlier rule's span."""
        held = {b"", *words}
        found = [(m.start(), m.end(), rule)
                 for word in self.by_word.keys() & held
                 for needed, keyword, rule, pattern in self.by_word[word] if needed <= held and keyword in joined
                 for m in pattern.finditer(joined)]
        # By start and falling end, whatever may hold a span comes before it; of the spans
        # so far that reach its end, any of an earlier rule suppresses it.
        found.sort(key=lambda d: (d[0], -d[1], d[2].order))
        kept, open_spans = [], []
        for start, end, rule in found:
            open_spans = [s for s in open_spans if s[0] > start]
            if not any(s[0] >= end and s[1] <= rule.order for s in open_spans):
                kept.append((start, end, rule))
                open_spans.append((end, rule.order))
        return kept

    def scan(self, text: str | None) -> tuple:
        words = (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()
        joined = b" ".join(words) + b" "
        places, base, labels, score = [], set(), set(), 0.0
        for phrase, label in PHRASES:
            at = -1
            target = phrase.encode() + b" "
            while (at := joined.find(target, at + 1)) >= 0:
                if at == 0 or joined[at - 1] == 32:
                    places.append(at)
                    base.add(label)
                    score = max(score, 0.5)
        for _, _, rule in self.detections(words, joined):
            labels.add(rule.label)
            score = max(score, rule.score)
        first = joined.count(b" ", 0, min(places)) if places else None
        last = joined.count(b" ", 0, max(places)) if places else None
        return (len(words), len(places), first, last, ",".join(sorted(base)),
                ",".join(sorted(base | labels)), score)


@functools.cache
def _scanner() -> Scanner:
    """One set of compiled rules per Python worker."""
    return Scanner(signature_rules())


FIELDS = ("n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")
NAMES = [f.split()[0] for f in FIELDS.split(", ")]


def scan_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the license phrases and labels of each whole text.

    ``n_base`` counts the places of the fixed phrases and ``first_word``/``last_word``
    give the word they start at (null without any). Labels are distinct, sorted and
    joined by commas, empty without a finding; ``score`` is that of the surest one. A
    null text counts as an empty one. Columns called like a result are replaced.
    """

    @F.pandas_udf(FIELDS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        one = _scanner().scan
        for texts in batches:
            found = pd.DataFrame([one(t) for t in texts], columns=NAMES)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return add_fields(df, scan(column(text)), NAMES)
