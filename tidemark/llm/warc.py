"""WARC archives written and read by Spark.

Writing: a record is one line of Spark's text writer whose line separator is the blank
line that ends a WARC record, so any file system Spark knows can take the archives.

Reading: a task finds every place in its part of a file that looks like the start of a
record. A page may hold such text too, so a place only counts if the chain of records
gets there: each candidate names the offset where its successor must start, and pointer
jumping from the start of the file keeps the reachable ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.text import column, sent_out_if_small
from tidemark.session import checkpoint

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS_PER_FILE = 100_000
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "digest": "WARC-Payload-Digest", "full_bytes": "X-Payload-Length"}


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base 32: every 10 hex digits (40 bits) give 8 characters."""
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    return F.concat(*(
        F.translate(F.lpad(F.conv(F.substring(F.sha1(data), i, 10), 16, 32), 8, "0"), digits, BASE32)
        for i in range(1, 41, 10)))


def write_archives(df: DataFrame, folder: str, key: str, uri: str, payload: str,
                   date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> None:
    """Write a record for every row of ``df`` below ``folder``.

    ``key`` names the records. Of the rows with equal payloads of ``min_revisit_bytes`` or
    more, that with the smallest key is a response and the others are revisits, which
    refer to it, carry its digest and length and hold no payload. Repeated rows with that
    key are all responses. A null payload is empty; a null URI gives no URI header and
    line ends inside one are escaped. An empty table gives archives without records.
    """
    body = F.coalesce(column(payload).cast("binary"), F.lit(b""))
    rows = df.select(column(key).alias("key"), column(uri).cast("string").alias("uri"), body.alias("body"))
    rows = rows.withColumn("digest", sha1_base32(F.col("body")))
    firsts = (
        rows.where(F.octet_length("body") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    rows = rows.join(sent_out_if_small(firsts), "digest", "left")
    revisit = F.coalesce((F.col("key") != F.col("first")) & (F.octet_length("body") >= min_revisit_bytes), F.lit(False))
    name = lambda c: F.concat(F.lit("<urn:record:"), F.col(c).cast("string"), F.lit(">"))
    held = F.when(revisit, F.lit(b"")).otherwise(F.col("body"))
    line = lambda header, value: F.concat(F.lit(f"{header}: "), value, F.lit("\r\n"))
    escaped = F.replace(F.replace("uri", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("key")),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", escaped), F.lit("")),
        F.when(revisit, line("WARC-Refers-To", name("first"))).otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("X-Payload-Length", F.octet_length("body").cast("string")),
        F.lit("Content-Type: text/html\r\n"),
        F.lit("Content-Length: "), F.octet_length(held).cast("string"), F.lit(END),
    )
    whole = F.concat(record.cast("binary"), held).cast("string")
    (rows.select(whole.alias("value")).write.option("lineSep", END)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def _chain(places: pd.DataFrame) -> pd.DataFrame:
    """For every candidate of one file: the record it belongs to and that record's chunks."""
    places = places.sort_values("start", ignore_index=True)
    start = places["start"].to_numpy()
    # Where each candidate's successor stands in the list; the last place stands for "none".
    none = len(start)
    after = np.searchsorted(start, places["successor"].to_numpy())
    right = (after < none) & (start[np.minimum(after, none - 1)] == places["successor"].to_numpy())
    jump = np.append(np.where(right, after, none), none)
    reached = np.zeros(none + 1, bool)
    reached[0] = start[0] == 0
    while True:
        further = reached.copy()
        further[jump[reached]] = True
        if (further == reached).all():
            break
        reached, jump = further, jump[jump]
    owner = np.cumsum(reached[:none]) - 1
    places = places[owner >= 0]
    owner = owner[owner >= 0]
    record = start[reached[:none]][owner] if len(owner) else owner
    return pd.DataFrame({"file": places["file"], "start": places["start"], "record": record,
                         "chunks": np.bincount(owner)[owner] if len(owner) else owner})


def read_archives(spark: SparkSession, folder: str,
                  of_payload: Callable[[Column], dict[str, Column]] | None = None) -> DataFrame:
    """The records below ``folder``: their headers (null if absent) and their payload.

    ``of_payload`` gives the columns to derive from the payload (default: the payload
    itself, binary). They are computed where the record is read, so a digest or a length
    is all that leaves the task. The offsets of one archive, not its contents, are
    chained in one task. Bytes that no chain reaches from the start of a file are not read.
    """
    derive = of_payload or (lambda payload: {"payload": payload})
    size = F.octet_length("value").cast("long")
    header = F.substring_index("value", END, 1)
    in_file = Window.partitionBy("file").orderBy("block", "row")
    # A chunk is what follows the magic up to the next one, so offsets are sums of lengths.
    lines = spark.read.option("lineSep", MAGIC).text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value", size.alias("size"),
        F.octet_length(header).alias("head"),
        F.regexp_extract(header, r"(?m)^Content-Length: (\d{1,18})\r?$", 1).try_cast("long").alias("length"),
        *(F.nullif(F.regexp_extract(header, rf"(?m)^{name}: (.*?)\r?$", 1), F.lit("")).alias(c)
          for c, name in HEADERS.items()),
    )
    payload = lambda value: F.substring(value.cast("binary"), F.col("head") + len(END) + 1, F.col("length").cast("int"))
    derived = derive(payload(F.col("value")))
    fields = ["file", "start", "head", "length", *HEADERS]
    before = F.sum(F.col("size") + len(MAGIC)).over(in_file) - F.col("size") - 2 * len(MAGIC)

    def placed(columns: dict[str, Column], lines: DataFrame = lines) -> DataFrame:
        rows = lines.select("file", "block", "row", "size", "head", "length", *HEADERS,
                            *(c.alias(n) for n, c in columns.items()))
        return rows.withColumn("start", before).where("start >= 0")

    successor = F.col("start") + len(MAGIC) + F.col("head") + F.col("length") + 2 * len(END)
    chained = checkpoint(
        placed({}).select("file", "start", F.coalesce(successor, F.lit(-1)).alias("successor"))
        .groupBy("file").applyInPandas(_chain, "file string, start long, record long, chunks long")
    )
    whole = placed(derived).join(chained.where("chunks = 1"), ["file", "start"]).select(*HEADERS, *derived)
    # A payload that holds the magic was cut there: put its chunks together again. Only
    # files with such payloads have their contents shuffled.
    files = sent_out_if_small(chained.where("chunks > 1").select("file").distinct())
    cut = (
        placed({"value": F.col("value").cast("binary")}, lines.join(files, "file", "left_semi")).join(chained.where("chunks > 1"), ["file", "start"])
        .groupBy("file", "record")
        .agg(F.sort_array(F.collect_list(F.struct("start", "value"))).alias("parts"),
             *(F.min_by(c, "start").alias(c) for c in fields[2:]))
    )
    joined = F.array_join(F.transform("parts", lambda p: p["value"].cast("string")), MAGIC)
    mended = cut.withColumn("value", joined)
    return whole.union(mended.select(*HEADERS, *(c.alias(n) for n, c in derive(payload(F.col("value"))).items())))
