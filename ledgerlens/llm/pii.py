"""Finding personal data by form, and from there by the words around it.

E-mail addresses, IP addresses, card and phone numbers have forms of their
own.  What the forms find are the seeds.  The words beside seeds are patterns,
and patterns and identifiers make a graph: a pattern is trusted for a kind as
far as the identifiers it stands beside are of that kind, and an identifier of
no known form belongs to a kind as far as its patterns are trusted.  Spark
scores both in turn; identifiers beside well-trusted patterns are then found
wherever they stand, such as numbers written in an unusual way.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.shared import saved

FORM_KINDS = ("email", "ip", "card", "phone")
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,value:string,patterns:array<string>>>"

_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match can only start where a row of digits does, which keeps the search of long rows short.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What may be an identifier of unknown form: a word with a written-out "at", groups of digits with marks or single
# spaces between them, or a word with digits.
_GROUP = r"[+(]{0,3}[0-9][0-9().+/-]*"
_UNKNOWN = re.compile(
    r"(?<![\w.+-])(?:"
    r"[\w.+-]++ ?[\[(]at[\])] ?[\w.-]+"
    rf"|{_GROUP}(?:(?<=[0-9)])\x20(?:[/-]\x20)?{_GROUP})*(?<=[0-9])(?![().+/-]*\w)"
    r"|[\w.+-]*[0-9][\w().+/-]*)",
    re.I,
)
_LEAST_DIGITS, _MOST_DIGITS = 4, 19  # of an identifier; numbers side by side with more digits are identifiers of their own
_PART = re.compile(r"[^\x20]+")
_AT = re.compile(r"[\[(]at[\])]", re.I)
_WORD = re.compile(r"[^\W\d_]+")
_NEAR = 40  # characters beside an identifier in which its words are looked for


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of e-mail addresses, looking outwards from each @: the leftmost ones that don't overlap."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_MAILBOX))
        host = _HOST.match(text, at) if start < at else None
        free = host.end() if host else at + 1
        if host:
            yield start, free
        at = text.find("@", free)


def _small(number: str) -> bool:
    """Whether a row of digits is at most 255, however many zeros it starts with."""
    digits = number.lstrip("0")
    return len(digits) < 4 and int(digits or 0) <= 255


def form_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything in ``text`` that has a known form, by start, then kind."""
    found = []
    found += [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], FORM_KINDS.index(s[0])))


def patterns_beside(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns of a place: the two words before it, and the words on either side."""
    before = [w.lower() for w in _WORD.findall(text[max(0, start - _NEAR) : start])][-2:]
    after = [w.lower() for w in _WORD.findall(text[end : end + _NEAR])][:1]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    return found + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def unknown_spans(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """``(start, end)`` of everything in ``text`` beside the ``known`` spans that may be an identifier of unknown form."""
    found = []
    taken = bytearray(len(text))
    for _, s, e in known:
        taken[s:e] = b"\1" * (e - s)
    for m in _UNKNOWN.finditer(text):
        free = [[]]  # the match's parts between spaces, in rows that no known span interrupts
        for part in _PART.finditer(text, *m.span()):
            if taken.find(1, *part.span()) >= 0:
                free.append([])
            else:
                free[-1].append(part.span())
        for parts in filter(None, free):
            whole = (parts[0][0], parts[-1][1])
            found += [whole] if _digits(text, *whole) <= _MOST_DIGITS else parts
    return [s for s in found if _digits(text, *s) >= _LEAST_DIGITS or _AT.search(text, *s)]


def _digits(text: str, start: int, end: int) -> int:
    return sum(c.isdigit() for c in text[start:end])


def _candidates(texts):
    """Seeds with their kind and unknown identifiers with none, each with the patterns beside it."""
    import pyarrow as pa

    rows = []
    for t in (x.as_py() or "" for x in texts):
        spans = form_spans(t) if any(map(t.__contains__, "0123456789@")) else []
        taken = spans + [(None, *s) for s in unknown_spans(t, spans)]
        rows.append([{"kind": k, "start": s, "end": e, "value": t[s:e], "patterns": patterns_beside(t, s, e)} for k, s, e in taken])
    fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))]
    return pa.array(rows, pa.list_(pa.struct(fields)))


def trusted_patterns(candidates: DataFrame, rounds: int, least_values: int, least_trust: float) -> DataFrame:
    """``pattern, kind, trust`` of the patterns that identify a kind.

    A pattern's trust is the sum of its distinct values' scores for the kind,
    over one more than their number.  Seeds score 1 for their own kind; other
    values score the mean trust of the patterns they stand beside.
    """
    edges = candidates.select(F.explode("patterns").alias("pattern"), "value", "kind").distinct()
    edges = saved(edges, "pattern-edges")
    sizes = edges.groupBy("pattern").agg(F.countDistinct("value").alias("n")).where(F.col("n") >= least_values)
    seeds = edges.where("kind IS NOT NULL").select("pattern", "value", "kind", F.lit(1.0).alias("score"))
    unknown = edges.where("kind IS NULL").select("pattern", "value")
    scored = seeds
    for step in range(rounds):
        trust = scored.groupBy("pattern", "kind").agg(F.sum("score").alias("sum")).join(sizes, "pattern")
        trust = saved(trust.selectExpr("pattern", "kind", "sum / (n + 1) AS trust"), "pattern-trust")
        if step < rounds - 1:
            beside = unknown.join(trust, "pattern").groupBy("value", "kind").agg(F.avg("trust").alias("score"))
            scored = seeds.unionByName(unknown.join(beside, "value"))
    return trust.where(F.col("trust") >= least_trust)


def with_personal_data(
    docs: DataFrame, text: str = "text", out: str = "personal", rounds: int = 3, least_values: int = 5, least_trust: float = 0.8
) -> DataFrame:
    """``doc_id`` and ``out``: everything found in the whole text, with kind, place (code points, end exclusive) and value.

    What has a known form is always listed under its kind; what only its
    surroundings give away is listed under ``context_`` and the kind.  A null
    or empty text has an empty list.  Repeated rows get the same answer, and
    repeated values count once in the scores.
    """
    scan = F.arrow_udf(_candidates, SPANS_TYPE)
    found = docs.select("doc_id", scan(F.col(text)).alias("found")).withColumn("_row", F.monotonically_increasing_id())
    found = saved(found, "identifiers")
    each = found.select("_row", F.explode("found").alias("f")).select("_row", "f.*")
    trusted = trusted_patterns(each, rounds, least_values, least_trust)
    unknown = each.where("kind IS NULL").drop("kind").withColumn("pattern", F.explode("patterns"))
    new = unknown.join(trusted, "pattern").groupBy("_row", "start", "end", "value").agg(
        F.max_by("kind", F.struct("trust", "kind")).alias("kind")
    )
    new = new.groupBy("_row").agg(F.collect_list(F.struct(F.concat(F.lit("context_"), "kind").alias("kind"), "start", "end", "value")).alias("new"))
    order = ", ".join(f"'{k}'" for k in FORM_KINDS)
    spans = (
        "concat(transform(filter(found, f -> f.kind IS NOT NULL), f -> struct(f.kind, f.start, f.end, f.value)), "
        "coalesce(new, array()))"
    )
    place = f"s -> struct(s.start, array_position(array({order}), s.kind) AS place, s.kind, s.end, s.value)"
    ordered = f"transform(array_sort(transform({spans}, {place})), s -> struct(s.kind, s.start, s.end, s.value))"
    return found.join(new, "_row", "left").selectExpr("doc_id", f"{ordered} AS {out}")
