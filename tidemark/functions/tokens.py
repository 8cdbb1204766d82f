"""The word-count tokenizer: split text at single spaces, as ``String.split(" ")`` does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column) -> Column:
    """Tokens of a text, as an array.

    Splits at every single space U+0020. An empty text gives one empty token; a text
    of spaces only gives none; trailing empty tokens are dropped, while leading and
    inner ones count as ''. Tabs, U+00A0 and U+3000 do not split. Case, punctuation
    and Unicode are kept as they are.
    """
    trimmed = F.rtrim(text)
    only_spaces = (text != "") & (trimmed == "")
    return F.when(only_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))
