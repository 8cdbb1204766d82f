"""Secret scans: known credential forms, and strings that pass for random.

Keys and tokens are drawn at random, names and paths are not. Every long string with
letters is therefore tested for randomness in the encoding its characters suggest: are the
letters of the alphabet equally frequent (chi-squared), do high and low ones alternate as
often as chance has it (runs), is a letter independent of the one before (serial
correlation)? Fisher's method makes one p-value of the three.

A string counts as ordinary once randomness is rejected. How small a p-value that takes is
set for each length class by the Benjamini-Hochberg procedure over all strings found, so
that of those taken for ordinary at most ``fdr`` are expected to be random after all.
Short strings can't be rejected as surely as long ones, and a common limit would let them
decide for all. Strings of letters alone are held against both cases, which words and names
don't mix at random; a random one in lower case only can't be told from words. Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import column, without
from tidemark.session import checkpoint

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
ASSIGNED_CHARS = 6
# Kinds in the order in which spans that start together are listed.
KINDS = (("assign", ASSIGN), ("access", "AKIA[A-Z0-9]{16,}"), ("hex", "[0-9a-f]{24,}"))

CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
# Encodings from the narrowest alphabet to the widest; the first that fits is taken.
ENCODINGS = (
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", "^[A-Z2-7]+$", string.ascii_lowercase + "234567"),
    ("letters", "^[A-Za-z]+$", string.ascii_uppercase + string.ascii_lowercase),
    ("base36", "^([0-9a-z]+|[0-9A-Z]+)$", string.digits + string.ascii_lowercase),
    ("base64", "", string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"),
)
LENGTH_CLASSES = (20, 28, 40, 64, 128, 512)
FDR = 0.01
STEPS = 20  # p-values are counted in so many classes for each power of ten
LAST = 300 * STEPS

SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,found:string>"


def find_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """All non-overlapping matches, leftmost first, with their code point offsets.

    Offsets add up the lengths of the matches and of what stands between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["gap"])
        end = begin + F.coalesce(F.char_length(piece["hit"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), piece["hit"].alias("found"))
        more = F.when(piece["hit"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), more.cast(f"array<{SPAN}>").alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pieces, start, add)["spans"]).otherwise(none)


def _tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds z (logistic approximation)."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.070566 * z * z * z, F.lit(600.0))))


def randomness(tokens: DataFrame) -> DataFrame:
    """``tokens`` (with ``found``) plus ``p_value``: the chance of a random string as uneven."""
    found = F.col("found")
    encoding = F.lit(len(ENCODINGS) - 1)
    for i in range(len(ENCODINGS) - 2, -1, -1):
        encoding = F.when(found.rlike(ENCODINGS[i][1]), i).otherwise(encoding)
    wide = F.col("encoding").isin([i for i, e in enumerate(ENCODINGS) if e[2] != e[2].lower()])
    plain = F.translate(F.when(wide, found).otherwise(F.lower(found)), "-_", "+/")
    alphabets = F.array(*(F.lit(e[2]) for e in ENCODINGS))
    size, n = F.length("alphabet").cast("double"), F.length("plain").cast("double")
    tokens = (
        tokens.withColumn("encoding", encoding).withColumn("plain", plain)
        .withColumn("alphabet", F.get(alphabets, F.col("encoding")))
        .withColumn("codes", F.transform(F.split("plain", ""), lambda c: F.instr(F.col("alphabet"), c).cast("double")))
    )
    times = F.transform(F.split("alphabet", ""), lambda c: n - F.length(F.replace("plain", c)))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
    chi = total(F.transform(times, lambda o: (o - n / size) * (o - n / size))) * size / n
    # Mean and variance of the statistic hold for short strings too.
    even = (chi - (size - 1)) / F.sqrt(2 * (size - 1) * (n - 1) / n)

    middle, codes = (size + 1) / 2, F.col("codes")
    high = F.transform(codes, lambda c: F.when(c > middle, 1.0).otherwise(0.0))
    pairs = lambda values: F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = total(F.transform(pairs(high), lambda p: F.abs(p["a"] - p["b"])))
    turns = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    spread = (size * size - 1) / 12
    serial = total(F.transform(pairs(codes), lambda p: (p["a"] - middle) * (p["b"] - middle))) / (spread * F.sqrt(n - 1))

    logs = -F.log(_tail(even)) - F.log(F.least(F.lit(1.0), 2 * _tail(F.abs(turns)))) \
        - F.log(F.least(F.lit(1.0), 2 * _tail(F.abs(serial))))
    tokens = tokens.withColumn("fisher", logs)
    x = F.col("fisher")
    return tokens.withColumn("p_value", F.exp(-x) * (1 + x + x * x / 2)).drop("plain", "alphabet", "codes", "fisher")


def length_class(found: Column) -> Column:
    return sum((F.when(F.length(found) >= n, 1).otherwise(0) for n in LENGTH_CLASSES), F.lit(0))


def _p_class(p: Column) -> Column:
    """Number of the class a p-value falls into; higher for smaller values."""
    return F.floor(F.least(-F.log10(F.greatest(p, F.lit(1e-299))) * STEPS, F.lit(LAST))).cast("int")


def rejection_limits(tokens: DataFrame, fdr: float) -> DataFrame:
    """(length_class, limit): p-value classes from ``limit`` on are rejections.

    Works on counts by length and p-value class, a table whose size is fixed.
    """
    counts = tokens.groupBy("length_class", "p_class").agg(F.count("*").alias("n"))
    sums = counts.groupBy("length_class").agg(F.collect_list(F.struct("p_class", "n")).alias("seen"), F.sum("n").alias("all"))
    above = lambda c: F.aggregate(
        F.filter("seen", lambda s: s["p_class"] >= c), F.lit(0).cast("long"), lambda a, s: a + s["n"])
    passing = F.filter("seen", lambda s: F.pow(F.lit(10.0), -s["p_class"] / STEPS) <= fdr * above(s["p_class"]) / F.col("all"))
    return sums.select("length_class", F.coalesce(F.array_min(F.transform(passing, lambda s: s["p_class"])), F.lit(LAST + 1)).alias("limit"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(df: DataFrame, text: str = "text", key: str = "doc_id", fdr: float = FDR) -> DataFrame:
    """(key, base, extra) for every row of ``df``: spans of known forms, and of random strings
    outside them.

    Spans are structs (start, rank, end, kind, found) in code points, end exclusive. A null
    text counts as an empty one. Repeated rows stay; columns other than the key are left out.
    """
    body = F.coalesce(column(text), F.lit(""))
    base = F.concat(*(find_spans(F.col("body"), pattern, kind, i) for i, (kind, pattern) in enumerate(KINDS)))
    long_enough = lambda s: (s["kind"] != "assign") | (F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= ASSIGNED_CHARS)
    spare = F.filter(find_spans(F.col("body"), CANDIDATE, "random", len(KINDS)), lambda s: s["found"].rlike("[A-Za-z]"))
    rows = df.select(column(key).alias("key"), body.alias("body")).select(
        "key", F.filter(base, long_enough).alias("base"), spare.alias("spare"))
    rows = rows.select("key", "base", F.filter("spare", lambda s: ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))).alias("spare"))
    rows = checkpoint(rows.withColumn("row", F.monotonically_increasing_id()))

    tokens = randomness(rows.select("row", F.explode("spare").alias("span")).select("row", "span", "span.found"))
    tokens = checkpoint(tokens.select("row", "span", length_class(F.col("found")).alias("length_class"),
                                      _p_class(F.col("p_value")).alias("p_class")))
    # One row for each length class, whatever the input.
    limits = F.broadcast(rejection_limits(tokens, fdr))
    random = (tokens.join(limits, "length_class").where("p_class < limit")
              .groupBy("row").agg(F.collect_list("span").alias("extra")))
    return rows.join(random, "row", "left").select(
        F.col("key").alias(key), "base", F.coalesce("extra", F.array().cast(f"array<{SPAN}>")).alias("extra"))


def digest_secrets(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts of the known forms, their digest and the list of all spans, one row per row."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        column(key), *(count(kind) for kind, _ in KINDS),
        F.sha2(_listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("base", "extra")).alias("spans"))


def redact_secrets(df: DataFrame, text: str = "text", key: str = "doc_id", mark: str = "[secret]") -> DataFrame:
    """``df`` with every span that :func:`scan_secrets` finds replaced by ``mark``.

    Rows without secrets, null texts included, stay as they are.
    """
    own, name = F.struct(column(key), F.xxhash64(column(text))), "_row_key"
    rows = df.withColumn(name, own)
    found = scan_secrets(rows, text, name).select(name, F.array_sort(F.concat("base", "extra")).alias("_spans"))
    found = found.where(F.size("_spans") > 0).dropDuplicates([name])
    start = F.struct(F.lit(1).cast("long").alias("at"), F.lit("").alias("done"))

    def replace(state: Column, span: Column) -> Column:
        # Spans may overlap: what an earlier one has covered is not put back.
        before = F.substring(column(text), state["at"].cast("int"), F.greatest(span["start"] + 1 - state["at"], F.lit(0)).cast("int"))
        joined = F.when(span["start"] + 1 >= state["at"], F.concat(state["done"], before, F.lit(mark))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"] + 1).alias("at"), joined.alias("done"))

    cleaned = F.aggregate("_spans", start, replace, lambda s: F.concat(s["done"], F.substring(column(text), s["at"].cast("int"), F.lit(2**31 - 1))))
    kept = without(df, [text])
    order = [column(c) for c in df.columns]
    return rows.join(found, name, "left").select(
        *kept, F.when(F.col("_spans").isNull(), column(text)).otherwise(cleaned).alias(text)).select(*order)
