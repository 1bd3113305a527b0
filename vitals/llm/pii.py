"""Personal data in texts, found by anchor expansion.

An Aho-Corasick automaton passes over each text once and reports anchors:
at-signs, ``://``, plus signs, digits and words that announce an identifier.
At an anchor a small parser for each kind expands to both sides, fixes the
boundaries and validates what it has found.

Kinds and rules (positions count code points, ends are exclusive):

* ``email``  a local part, ``@`` and a domain of two labels or more;
* ``ip``     four dotted numbers, each at most 255;
* ``card``   13 to 19 digits, single spaces or hyphens between them, that pass the Luhn check;
* ``phone``  ``+`` and 9 to 15 digits with usual punctuation;
* ``account`` what follows an announcing word such as ``iban`` or ``token`` and looks like an identifier:
  10 characters or more, with a digit;
* ``login``  a web address that carries a user name before its host.

Spans of one kind never overlap; the leftmost counts.  A null text has no spans.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitals.llm.tables import text_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login")
#: Words that announce an account or access identifier, in any of three casings.
CUES = ("account", "api_key", "iban", "passport", "password", "secret", "ssn", "token")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"""(?:[ ]?(?:no|number|id)\b\.?)?[ ]?[:=#]?[ ]?["']?([A-Za-z0-9_-]{10,})""")
_LOGIN = re.compile(r"://[^\s/?#@]+@[A-Za-z0-9.-]+(?::[0-9]+)?[^\s\"'<>]*")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*")
_IN_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_NUMBER = re.compile(r"[0-9]+")
#: Letters that can stand between a cue and its value within one word.
_CUE_TAIL = 16

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
_SPANS_TYPE = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *"0123456789"):
        found.add_word(sign, ("digit" if sign.isdigit() else sign, len(sign)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the check digit at the end fits."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans of a text as (kind, start, end), by kind as listed, then by start.

    What a failed match has passed over is not looked at again, so the time grows with the text alone.
    """
    found: dict[str, list[tuple[int, int]]] = {}
    after, plain = dict.fromkeys(KINDS, 0), 0

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        after[kind] = end
        if valid:
            found.setdefault(kind, []).append((start, end))

    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= after["card"]:
                if run := _DIGITS.match(text, at):
                    digits = run[0].replace(" ", "").replace("-", "")
                    take("card", at, run.end(), 13 <= len(digits) <= 19 and luhn(digits))
                else:
                    after["card"] = at + 1
            if at >= after["ip"]:
                if parts := _IP.match(text, at):
                    numbers = [p.lstrip("0") or "0" for p in parts.groups()]
                    take("ip", at, parts.end(), all(len(n) <= 3 and int(n) <= 255 for n in numbers))
                else:
                    after["ip"] = _NUMBER.match(text, at).end()
        elif anchor == "@":
            start = at
            while start > after["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                take("email", start, domain.end())
        elif anchor == "+":
            if number := _PHONE.match(text, at):
                take("phone", at, number.end(), 9 <= sum(c.isdigit() for c in number[0]) <= 15)
        elif anchor == "cue":
            if at >= after["account"] and last + _CUE_TAIL >= plain and not text[at - 1 : at].isalnum() and (value := _ACCOUNT.match(text, last + 1)):
                if any(c.isdigit() for c in value[1]):
                    take("account", *value.span(1))
                else:
                    plain = value.end()
        elif at >= after["login"] and (address := _LOGIN.match(text, at)):
            start = at
            while start > after["login"] and text[start - 1] in _IN_SCHEME:
                start -= 1
            if scheme := _SCHEME.search(text, start, at):
                take("login", scheme.start(), address.end())
    return [(kind, *span) for kind in KINDS for span in found.get(kind, ())]


@F.arrow_udf(_SPANS_TYPE)
def personal_spans(texts: pa.Array) -> pa.Array:
    """The spans of each text; an empty list where there are none or the text is null."""
    keys = ("kind", "start", "end")
    return pa.array([[dict(zip(keys, s)) for s in find_spans(t)] if t else [] for t in texts.to_pylist()], SPANS)


def redact_text(text: str) -> str:
    """The text with each span replaced by its kind in brackets; spans that overlap go together."""
    out, done = [], 0
    for start, end, kind in sorted((s, -e, k) for k, s, e in find_spans(text)):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, -end)
    return "".join(out) + text[done:] if out else text


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """Each text without its personal data; null stays null, and a text without any stays as it is."""
    return pa.array([redact_text(t) if t else t for t in texts.to_pylist()], pa.string())


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with personal data replaced in ``text`` and ``n_chars`` brought up to date."""
    out = docs.withColumn("text", redacted("text"))
    return out.withColumn("n_chars", F.coalesce(F.length("text"), F.lit(0)).cast("long")) if "n_chars" in docs.columns else out


def _joined(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def _of_kinds(*kinds: str) -> Column:
    return F.filter("found", lambda span: span["kind"].isin(*kinds))


def document_findings(docs: DataFrame) -> DataFrame:
    """Per document: counts of the four base kinds, a digest of their spans and all spans as text.

    One row for each row of ``docs``, whatever its id; an empty text has
    zero counts and empty ``spans``.
    """
    found = docs.select("doc_id", personal_spans("text").alias("found"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    base = _of_kinds(*BASE_KINDS)
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of ``documents``."""
    return document_findings(text_table(spark, folder, "documents"))
