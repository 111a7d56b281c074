"""Words of a text as a column expression."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_words(text: Column, gap: str) -> Column:
    """The words between runs of ASCII characters that ``gap`` matches; none for an empty text.

    Splitting at the gaps takes a fraction of the time that matching the words does.
    """
    ends = "".join(chr(c) for c in range(128) if re.fullmatch(gap, chr(c)))
    body = F.btrim(text, F.lit(ends))
    return F.when(body != "", F.split(body, gap)).otherwise(F.array().cast("array<string>"))
