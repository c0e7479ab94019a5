"""Finding credentials in texts by known forms and by the randomness of their characters.

Three forms are matched directly: assignments to names such as ``password``,
cloud access key ids, and long lower-case hex strings.  Other credentials show
in their entropy.  A window slides over every long run of characters of a
class (hex, one case with digits, base64); counts of the characters inside are
kept as one enters and one leaves, and so is the window's Shannon entropy.
Short windows of random characters hardly differ in entropy from long words,
so neighbours that words, names and numbers don't have are counted as well.
Windows that reach both limits join into a span, unless the allow-list names
the run.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans that start together are listed.
FORM_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"
SPANS_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"

_ASSIGN = re.compile(
    r"""((?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Runs that look random but aren't secret: UUIDs; short words, numbers or names joined by separators; one repeated sign.
ALLOWED = (
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"[+/_=-]*((?![A-Za-z]{16})([A-Z]+[a-z]*|[a-z]+|[0-9]+)([+/_=-]+|$))*",
    r"(.)\1*",
)


# For each letter, those that often follow it in English, French, German or Spanish words.
_FOLLOWERS = {
    "a": "bcdefghiklmnpqrstuvwxyz", "b": "abeilorsuy", "c": "acehikloqrtuy", "d": "adegilorsuy", "e": "abcdefghiklmnopqrstuvwxyz",
    "f": "aefilortu", "g": "aeghilnorstu", "h": "aeilmnortuwy", "i": "abcdefghklmnopqrstuvxz", "j": "aeou", "k": "aeilnorstu",
    "l": "abdefgiklmostuvy", "m": "abeimopsuy", "n": "acdefghiklnostuvyz", "o": "abcdefghiklmnoprstuvwxyz", "p": "aefhiloprstu",
    "q": "u", "r": "abcdefghiklmnoprstuvwyz", "s": "acehiklmnopqstuwy", "t": "acehilorstuwyz", "u": "abcdefghiklmnoprstuvxz",
    "v": "aeior", "w": "aehinoru", "x": "aceipt", "y": "aelmnopst", "z": "aeilotuwz",
}
_PAIRS = frozenset(a + b for a, after in _FOLLOWERS.items() for b in after)


@dataclass(frozen=True)
class CharacterClass:
    """Characters that make up one run, and the entropy in bits from which a window of them counts as random.

    A run of a class that stands ``alone`` touches no letter or digit outside the class.
    """

    characters: str
    threshold: float
    alone: bool = False


# At these thresholds, 99.5% of random windows of 16 characters of the class's smallest usual alphabet count
# (hex digits; letters of one case; letters of one case and six digits; letters of both cases and digits).
CLASSES = (
    CharacterClass("0-9A-Fa-f", 2.6),
    CharacterClass("a-z", 2.95, alone=True),
    CharacterClass("A-Z", 2.95, alone=True),
    CharacterClass("a-z0-9", 3.0, alone=True),
    CharacterClass("A-Z0-9", 3.0, alone=True),
    CharacterClass("A-Za-z0-9+/_=-", 3.25),
)
# The least share of a random window's neighbours that words, names and numbers don't have.
LEAST_BREAKS = 0.25


def breaks(a: str, b: str) -> bool:
    """Whether ``b`` seldom follows ``a`` in words, names and numbers: a rare pair of letters, or a letter beside a digit."""
    if a.isalpha() and b.isalpha():
        return (a + b).lower() not in _PAIRS
    return a.isalnum() and b.isalnum() and a.isdigit() != b.isdigit()


def random_stretch(run: str, window: int, threshold: float, least_breaks: float = LEAST_BREAKS) -> tuple[int, int] | None:
    """From the first to the last window of ``run`` that is random, or None.

    A window is random if its entropy reaches ``threshold`` and at least
    ``least_breaks`` of its neighbouring characters are unusual ones.
    """
    cost = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    broken = [0, *accumulate(breaks(a, b) for a, b in pairwise(run))]
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, None
    for i, c in enumerate(run):
        n = counts.get(c, 0)
        total += cost[n + 1] - cost[n] if n < window else 0.0
        counts[c] = n + 1
        if i + 1 >= window:
            unusual = broken[i] - broken[i + 1 - window] >= least_breaks * (window - 1)
            if unusual and math.log2(window) - total / window >= threshold:
                first, last = (i + 1 - window if first is None else first), i + 1
            gone = run[i + 1 - window]
            n = counts[gone]
            total += cost[n - 1] - cost[n]
            counts[gone] = n - 1
    return None if first is None else (first, last)


def secret_spans(text: str | None, window: int = 16, classes=CLASSES, allowed=ALLOWED) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start, then kind; None and "" have none."""
    return _finder(window, tuple(classes), tuple(allowed))(text)


def _finder(window: int, classes, allowed):
    runs = []
    for c in classes:
        before, after = ("(?<![A-Za-z0-9])", "(?![A-Za-z0-9])") if c.alone else ("", "")
        runs.append((re.compile(f"{before}[{c.characters}]{{{window},}}{after}"), c.threshold))
    harmless = [re.compile(a) for a in allowed]
    kinds = (*FORM_KINDS, ENTROPY_KIND)

    def find(text: str | None) -> list[tuple[str, int, int]]:
        if not text:
            return []
        found = []
        if ":" in text or "=" in text:  # every assignment has one
            found += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        if "AKIA" in text:
            found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
        found += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
        taken = bytearray(len(text))
        for _, start, end in found:
            taken[start:end] = b"\1" * (end - start)
        for pattern, threshold in runs:
            for m in pattern.finditer(text):
                if any(a.fullmatch(m[0]) for a in harmless):
                    continue
                if stretch := random_stretch(m[0], window, threshold):
                    start, end = m.start() + stretch[0], m.start() + stretch[1]
                    if taken.find(1, start, end) < 0:
                        taken[start:end] = b"\1" * (end - start)
                        found.append((ENTROPY_KIND, start, end))
        return sorted(found, key=lambda s: (s[1], kinds.index(s[0]), s[2]))

    return find


def with_secrets(
    docs: DataFrame, text: str = "text", out: str = "secrets", window: int = 16, classes=CLASSES, allowed=ALLOWED
) -> DataFrame:
    """Adds ``out``: every secret in the whole text with its kind, place (code points, end exclusive) and value.

    A null or empty text has an empty list.  Rows are independent of each
    other, so repeated rows get the same answer.  Spans of the three forms are
    always kept; an entropy span is left out where it would overlap another.
    """

    @F.arrow_udf(SPANS_TYPE)
    def find(texts):
        import pyarrow as pa

        finder = _finder(window, tuple(classes), tuple(allowed))
        fields = [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())]
        rows = [
            [{"kind": k, "start": s, "end": e, "value": t[s:e]} for k, s, e in finder(t)]
            for t in (x.as_py() for x in texts)
        ]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return docs.withColumn(out, find(F.col(text)))


def span_digest(df: DataFrame, spans: str, kinds: tuple[str, ...]) -> DataFrame:
    """``doc_id``, a count for each kind, the SHA-256 of their ``kind:start:end`` list, and the list of all spans."""
    listed = f"concat_ws(',', transform({{}}, s -> concat(s.kind, ':', s.start, ':', s.end)))"
    form = f"filter({spans}, s -> s.kind IN ({', '.join(repr(k) for k in kinds)}))"
    return df.selectExpr(
        "doc_id",
        *[f"CAST(size(filter({spans}, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in kinds],
        f"sha2({listed.format(form)}, 256) AS base_sha256",
        f"{listed.format(spans)} AS spans",
    )
