"""Anchor expansion against plain regular expressions. All names, numbers and addresses are made up for the tests."""

import time
import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vitals.llm import pii

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            doubled = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
            ok = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 13 <= len(digits) <= 19 and doubled % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if ok:
                out.append((kind, *m.span()))
    return out


PIECES = ["a.b", "@", "x-1.org", ".", "10", "255", "256", "1.2.3.4", "+", "+1 (", ") ", "-", " ", "4111 1111 1111 1111", "é", "555-0100", "007", "@@", "..", "\n"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_base_kinds_equal_regular_expressions(text):
    assert [s for s in pii.find_spans(text) if s[0] in pii.BASE_KINDS] == brute(text)


def test_accounts_and_logins():
    text = 'my Token = "a1b2c3d4e5f6" and ftp://joe:pw@host.example/x. An account of events in 1999.'
    assert [(k, text[a:b]) for k, a, b in pii.find_spans(text)] == [
        ("email", "pw@host.example"),
        ("account", "a1b2c3d4e5f6"),
        ("login", "ftp://joe:pw@host.example/x."),
    ]


def test_redaction_keeps_the_rest():
    assert pii.redact_text("é: joe@x.example, 10.0.0.1!") == "é: [EMAIL], [IP]!"
    assert pii.redact_text("nothing 12 here") == "nothing 12 here"


def test_findings_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, 7), (2, "", 7), (3, "a@b.co a@b.co", 7), (3, "a@b.co a@b.co", 7), (None, "x" * 200_000 + " 1.2.3.4", 7)],
        "doc_id long, text string, spans int",
    )
    rows = pii.document_findings(docs).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert [r[:5] for r in rows] == [(1, 0, 0, 0, 0), (2, 0, 0, 0, 0), (3, 2, 0, 0, 0), (3, 2, 0, 0, 0), (None, 0, 1, 0, 0)]
    assert [r.base_sha256 for r in rows[:2]] == [empty, empty]
    assert rows[2].spans == "email:0:6,email:7:13"
    assert rows[4].spans == "ip:200001:200008"
    kept = pii.redact_documents(docs.withColumn("n_chars", docs.doc_id)).collect()
    assert [r.text for r in kept[:3]] == [None, "", "[EMAIL] [EMAIL]"]
    assert [r.n_chars for r in kept[:3]] == [0, 0, 15]
    assert pii.document_findings(docs.limit(0)).count() == 0


def test_long_and_repetitive_texts_take_linear_time():
    """Texts made up to provoke repeated scanning."""
    zeros = "0" * 4301 + ".1.1.1"
    assert ("ip", 0, len(zeros)) in pii.find_spans(zeros)
    scheme = "a" * 40 + "://joe@mail.example/x"
    assert ("login", 2, len(scheme) + 2) in pii.find_spans("x " + scheme)
    start = time.monotonic()
    assert pii.find_spans("7" * 1_000_000) == []
    assert pii.find_spans("secret_" * 100_000) == []
    assert pii.find_spans("secret_" * 9 + "secretid: abcdefgh12345") == [("account", 73, 86)]
    assert time.monotonic() - start < 20
