"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is cut after whole units, characters or words.  Where the n-th unit starts
is found through chunks: a hash rolling over the text ends a chunk wherever it
has a certain value, so passages that texts share fall into the same chunks.  What
has to be known of a chunk, its units and whether one goes on beyond its ends, is
kept for the next text with that chunk.  Adding up the chunks' units leads to the
chunk that holds a cut, the only one to be searched.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.reports import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of a hundred texts, how many stay as they are, and how many of the others begin with their suffix.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

UNITS = {"character": re.compile(r".", re.DOTALL), "word": re.compile(r"[^\x20\x09-\x0D]+")}

# A chunk ends where the hash of the 32 characters before has this many zero bits; limits keep chunks of any text bounded.
DOUBLINGS, ZERO_BITS = 5, 10
SHORTEST, LONGEST = 256, 8192
# Chunks remembered in a task.
REMEMBERED = 4096


def chunk_ends(text: str) -> list[int]:
    """Where the chunks of a text end; equal passages are cut alike, but for their first and last chunks."""
    if len(text) <= SHORTEST:
        return [len(text)]
    rolled, factor = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32), 0x01000193
    for doubling in range(DOUBLINGS):
        apart = 1 << doubling
        rolled = rolled[:-apart] * np.uint32(factor) + rolled[apart:]
        factor = factor * factor % 2**32
    found = np.flatnonzero(rolled * np.uint32(0x9E3779B1) >> np.uint32(32 - ZERO_BITS) == 0) + (1 << DOUBLINGS)
    ends = [0]
    while len(text) - ends[-1] > SHORTEST:
        after = np.searchsorted(found, ends[-1] + SHORTEST)
        nearest = int(found[after]) if after < len(found) else len(text)
        ends.append(min(nearest, ends[-1] + LONGEST, len(text)))
    return ends[1:] if ends[-1] == len(text) else [*ends[1:], len(text)]


class Summary(NamedTuple):
    """The units that start in a chunk standing alone, and whether its first and last characters belong to units."""
    units: int
    opens: bool
    closes: bool


@lru_cache(maxsize=REMEMBERED)
def summary(chunk: str, unit: str) -> Summary:
    """The summary of a chunk, remembered by its whole content."""
    if unit == "character":
        return Summary(len(chunk), False, False)
    pattern = UNITS[unit]
    return Summary(sum(1 for _ in pattern.finditer(chunk)), bool(pattern.match(chunk)), bool(pattern.match(chunk, len(chunk) - 1)))


class Measured:
    """A text with the number of units that start before each of its chunks."""

    def __init__(self, text: str, unit: str) -> None:
        self.text, self.unit, self.starts, self.before, self.continued = text, unit, [], [0], []
        within = False
        for start, end in pairwise([0, *chunk_ends(text)]):
            found = summary(text[start:end], unit)
            # A unit that goes on from the chunk before isn't counted again.
            self.continued.append(within and found.opens)
            self.starts.append(start)
            self.before.append(self.before[-1] + found.units - self.continued[-1])
            within = found.closes

    @property
    def units(self) -> int:
        return self.before[-1]

    def start(self, number: int) -> int:
        """Where unit ``number``, counted from 0, starts; the text's length after the last one."""
        if number == 0 or number >= self.units:
            return len(self.text) if number else 0
        at = bisect_right(self.before, number) - 1
        skipped = number - self.before[at] + self.continued[at]
        if self.unit == "character":
            return self.starts[at] + skipped
        for match in UNITS[self.unit].finditer(self.text, self.starts[at]):
            if skipped == 0:
                return match.start()
            skipped -= 1
        raise ValueError("unit beyond the text")


def cuts(text: str, draws: tuple[int, int], unit: str) -> tuple[int, int, int]:
    """The text's units, and the two places where the draws cut it, before any unit or at the end."""
    measured = Measured(text, unit)
    first, second = sorted(draw % (measured.units + 1) for draw in draws)
    return measured.units, measured.start(first), measured.start(second)


def _draw(seed: int, number: int) -> Column:
    """One of eight numbers below 2**32 drawn for a document by its id."""
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def infilled(docs: DataFrame, seed: int = 1, unit: str = "character", plain_percent: int = PLAIN_PERCENT,
             suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per document: ``doc_id, text, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts the units.  The form is ``psm``, prefix, suffix and middle in this
    order, or ``spm`` with the suffix first, each part after its marker; or
    ``plain``, the text itself: for some texts by their draw, and for those that
    are empty or hold a marker already.  Null texts count as empty; rows with the
    same id are cut by the same draws; rows without an id share theirs.
    """
    @F.pandas_udf("n long, first long, second long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([cuts(text, (a, b), unit) for text, a, b in zip(*batch)],
                               columns=["n", "first", "second"], dtype="int64")

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = texts.select("*", cut("text", _draw(seed, 0), _draw(seed, 1)).alias("cut"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (_draw(seed, 2) % 100 >= 100 - plain_percent), "plain")
            .when(_draw(seed, 3) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", second + 1, F.lit(2**31 - 1)))
    moved = F.col("form") != "plain"
    return parts.withColumn("form", form).select(
        "doc_id", "text", "cut.n", "form", F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder of tables as fill-in-the-middle examples, by digests of the example and the text."""
    found = infilled(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
