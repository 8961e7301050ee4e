"""Positions of matches against Python's own."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from panelcast.llm.credentials import assignment_spans
from panelcast.llm.spans import match_spans, offsets


def test_equal_positions_in_texts_of_any_length(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab é😀\n") for _ in range(size)) for size in (0, 1, 2, 50, 511, 512, 513, 5000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for row in rows.select("text", match_spans(F.col("text"), "a+").alias("found")).collect():
        assert [tuple(span) for span in row["found"]] == [m.span() for m in re.finditer("a+", row["text"])]
    for count in (0, 1, 255, 256, 257, 1000):
        pieces = ["x" * rng.randrange(4) for _ in range(count)]
        found = spark.createDataFrame([(pieces,)], "p array<string>").select(offsets(F.col("p"))).first()[0]
        assert found == [sum(map(len, pieces[:i])) for i in range(count + 1)] if count < 300 else found[-1] == sum(map(len, pieces))


def test_time_grows_with_the_number_of_matches_only(spark):
    # Invented secrets, as a server's log might repeat them.
    text = "token=abcdef0 " * 100_000
    rows = spark.createDataFrame([(text,)], "text string")
    start = time.monotonic()
    found = rows.select(assignment_spans(F.col("text")).alias("s")).select(F.size("s"), F.element_at("s", -1)).first()
    assert found[0] == 100_000 and tuple(found[1]) == (len(text) - 14, len(text) - 1)
    assert time.monotonic() - start < 30
