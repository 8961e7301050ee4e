"""License scanning against looking for every name at every word, and on altered notices."""

from __future__ import annotations

import random
import re
from itertools import combinations

from panelcast.llm.license_texts import NAMES, NOTICES
from panelcast.llm.licenses import in_order, licensed
from tests.llm.tables import documents


def words(text):
    plain = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)


def slow(doc_id, text):
    doc = words(text)
    found = [(i, label) for name, label in NAMES.items() for i in range(len(doc)) if doc[i:i + len(name.split())] == name.split()]
    starts = [i for i, _ in found]
    return (doc_id, len(doc), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_names_equal_a_search_at_every_word(spark):
    rng = random.Random(2)
    parts = "gnu General public LICENSE apache license cc by mit é x. licensed - \n".split(" ")
    rows = [(i, " ".join(rng.choice(parts) for _ in range(rng.randrange(80)))) for i in range(60)]
    rows += [(100, None), (101, ""), (102, "..."), (103, "CC-BY"), (104, "ccby"), (105, "mit license " * 20_000),
             (106, "gnu general public"), (107, "MIT license"), (None, "Apache  License"), rows[0], rows[0]]
    key = lambda row: (row[0] is None, str(row))
    found = licensed(documents(spark, rows)).collect()
    assert sorted((tuple(row)[:6] for row in found), key=key) == sorted((slow(*row) for row in rows), key=key)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in found)
    assert all((r.score > 0) == bool(r.labels) for r in found)
    assert licensed(documents(spark, [])).count() == 0


def test_altered_notices_are_found_and_parts_are_not(spark):
    rng = random.Random(3)
    rows, want = [], {}
    for i, (label, notice) in enumerate(sorted(NOTICES.items())):
        text = words(notice)
        replaced = ["other" if rng.random() < 0.08 else word for word in text]
        half = len(text) // 2
        inserted = text[:half] + "by some holder and further contributors".split() + text[half:]
        for j, version in enumerate((text, replaced, inserted)):
            rows.append((10 * i + j, "Before it. " * 30 + " ".join(version).upper() + " After it." * 30))
            want[10 * i + j] = label
        rows.append((10 * i + 9, " ".join(text[:half])))
    found = {row.doc_id: row for row in licensed(documents(spark, rows)).collect()}
    assert all(want[i] in found[i].labels.split(",") and found[i].score > 0.8 for i in want)
    names = {i for i in found if i % 10 == 9 and found[i].score}
    assert {found[i].labels for i in names} <= {"apache", "gpl", "mpl"}, "half a notice counts by the names in it only"


def test_words_in_order():
    def longest(a, b):
        return max(n for n in range(len(a) + 1) if n == 0 or set(combinations(a, n)) & set(combinations(b, n)))

    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.choice("abc") for _ in range(rng.randrange(1, 9))] for _ in range(2))
        assert in_order(a, b) == longest(a, b)
