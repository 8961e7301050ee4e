"""Fill-in-the-middle examples against cutting each text directly, and back to the text."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from panelcast.llm.infill import LONGEST, SHORTEST, chunk_ends, cuts, infilled, restored, summary
from tests.llm.tables import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def text_of(rng, size):
    return "".join(rng.choice("abcdefgé😀 \n\t ") for _ in range(size))


def slow(doc_id, text):
    """(n, form, prefix, middle, output), cut by slicing."""
    text, digest = text or "", hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    n = len(text)
    first, second = sorted((a % (n + 1), b % (n + 1)))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return n, "plain", None, None, text
    p, m, s = "<P>" + text[:first], "<M>" + text[first:second], "<S>" + text[second:]
    form = "spm" if d % 100 < 20 else "psm"
    return n, form, first, second - first, (s + p if form == "spm" else p + s) + m


def test_equals_direct_cuts_and_restores(spark):
    rng = random.Random(1)
    rows = [(i, text_of(rng, rng.choice((0, 1, 3, 50, 700, 3000)))) for i in range(150)]
    rows += [(200 + i, text) for i, text in enumerate([None, "", "a<P>b", "<S>", "a<M", "<", "<<P", "S>" * 9, "\n", "x" * 300_000,
                                                       text_of(rng, 200_000)] * 3)]
    rows += [rows[7], rows[7], (None, "no id")]
    found = infilled(documents(spark, rows)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    key = lambda row: (row[0] is None, row)
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars or 0, r.middle_chars or 0, r.output) for r in found), key=key) == \
        sorted(((i, n, f, p or 0, m or 0, o) for i, (n, f, p, m, o) in ((i, slow(i, t)) for i, t in rows)), key=key)
    assert all(row.back == row.text for row in found)
    assert {row.form for row in found} == {"plain", "psm", "spm"}
    assert infilled(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [0, 1, 255, 257, 5000, 60_000])
def test_word_cuts_equal_a_search_of_the_whole_text(size):
    rng = random.Random(size)
    for text in (text_of(rng, size), "a" * size, " " * size, ("word " * size)[:size]):
        starts = [m.start() for m in WORD.finditer(text)]
        for _ in range(20):
            draws = rng.randrange(2**32), rng.randrange(2**32)
            numbers = sorted(draw % (len(starts) + 1) for draw in draws)
            places = [0 if k == 0 else [*starts, len(text)][k] for k in numbers]
            assert cuts(text, draws, "word") == (len(starts), *places)


def test_shared_passages_are_summarised_once():
    rng = random.Random(3)
    passage = text_of(rng, 100_000)
    for text in (passage, "a" * 100_000):
        ends = [0, *chunk_ends(text)]
        assert all(b - a <= LONGEST for a, b in zip(ends, ends[1:])) and len(ends) <= len(text) / SHORTEST + 2
    cuts(passage, (1, 2), "word")
    before = summary.cache_info()
    cuts("Another start. " + passage, (1, 2), "word")
    after = summary.cache_info()
    assert after.misses - before.misses <= 5 and after.hits - before.hits > 40
