"""Secret scanning.  All keys and passwords below are made up for these tests."""

from __future__ import annotations

import re
from random import Random

from panelcast.llm.credentials import COMPLEMENTS, SCOPE_CHARS, secret_spans
from tests.llm.tables import documents

ACCESS = "AKIA" + "ABCDEFGH12345678"
KEY = "abcdEFGH" * 5
ASSIGNMENT = r"""(?a)((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

TEXTS = [
    None, "", "nothing here", "password=short", "password=longer", "Api_Key : 'abc.def-1' \U0001f600 TOKEN=\"1234567\"",
    ACCESS, "x" + ACCESS + "Z", ACCESS[:-1], "0" * 23, "0" * 24 + "g" + "f" * 30, "secret" * 3 + "=abcdefgh",
    f"{ACCESS} {KEY}", f"{KEY} far {'-' * 500} {ACCESS}", f"id {ACCESS}\nsecret={KEY}\nat https://store.test/a?b",
    "https://store.test/a?b", f"password=hunter2hunter2 for ftp://files.test {'. ' * 400} http://far.test",
    "word " * 20000 + ACCESS, "passwd = " + "a1" * 20, "token=a token=abcdef token=", "\u017fecret=abcdefgh to\u212aen=abcdefgh",
]


def slow(text):
    text = text or ""
    return {
        "assign": [m.span() for m in re.finditer(ASSIGNMENT, text) if len(m[2]) >= 6],
        "access": [m.span() for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m.span() for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24],
    }


def test_named_and_formatted_secrets(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, ACCESS)]
    found = secret_spans(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    for row in found:
        if row["doc_id"] is not None:
            for kind, spans in slow(TEXTS[row["doc_id"]]).items():
                assert [(s["start"], s["end"]) for s in row[kind]] == spans, (row["doc_id"], kind)


def test_weak_parts_need_a_complement_close_by(spark):
    found = {row["doc_id"]: row["linked"] for row in secret_spans(documents(spark, list(enumerate(TEXTS)))).collect()}
    linked = {i: sorted(TEXTS[i][s["start"]:s["end"]] for s in spans) for i, spans in found.items() if spans}
    assert linked[12] == [KEY]
    assert 13 not in linked and 15 not in linked
    assert "https://store.test/a?b" in linked[14]
    assert linked[16] == ["ftp://files.test"]
    assert secret_spans(documents(spark, [])).count() == 0


def test_key_right_after_its_name(spark):
    texts = [f"aws_access_key_id={ACCESS}\n{name}={KEY}\n" for name in ("aws_secret_access_key", "SecretAccessKey", "secret_key")]
    found = secret_spans(documents(spark, list(enumerate([*texts, f"secret_key={KEY}"])))).collect()
    linked = {row["doc_id"]: [(s["start"], s["end"]) for s in row["linked"]] for row in found}
    assert linked == {i: [(text.index(KEY), text.index(KEY) + 40)] for i, text in enumerate(texts)} | {3: []}


def test_long_parts_equal_comparison_of_all_parts(spark):
    """Service addresses and keys at chosen and at random distances before and after stronger parts."""
    def address(size):
        return "https://".ljust(size, "a")

    random = Random(3)
    texts = [" " * 300 + address(490) + " " * 10 + ACCESS, " " * 361 + KEY + " " * 399 + ACCESS]
    for _ in range(60):
        parts = [address(random.randrange(20, 1500)), KEY, random.choice([ACCESS, "token=" + "z" * random.randrange(6, 900)])]
        random.shuffle(parts)
        texts.append("".join(" " * random.randrange(1, 700) + part for part in parts))
    found = secret_spans(documents(spark, list(enumerate(texts)))).collect()
    patterns = {"key": KEY, "endpoint": "https://a+", "access": ACCESS, "assign": "token=z+"}
    linked = 0
    for row in found:
        spans = {kind: [m.span() for m in re.finditer(p, texts[row["doc_id"]])] for kind, p in patterns.items()}
        close = {weak for kind, strong in COMPLEMENTS.items() for weak in spans[kind] for other in strong
                 for start, end in spans[other] if 0 <= max(weak[0] - end, start - weak[1]) <= SCOPE_CHARS}
        assert {(s["start"], s["end"]) for s in row["linked"]} == close, row["doc_id"]
        assert close or row["doc_id"] > 1
        linked += len(close)
    assert linked > 30
