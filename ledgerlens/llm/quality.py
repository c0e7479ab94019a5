"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a SQL expression over one document, so the whole filter runs
inside the scan's stage, without user functions and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# White space that separates words: space and the characters from tab to carriage return.
_SPACE = r"[\\x20\\x09-\\x0D]"
_WORD = r"[^\\x20\\x09-\\x0D]"
SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the and of to in is that it for with was on be by this are from or as at "
    "der die und das den von zu mit ist ein eine sich auf nicht des dem im "
    "le la les de et des en un une du que est pour dans qui par sur pas au avec "
    "el los las y por con para una del se lo al es"
).split()


MEASURES = ("n_words", "word_chars", "n_symbols", "n_stop_words", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A document passes when ``measure`` (SQL over the measured columns) lies in [``least``, ``most``] or is null."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0  # shorter documents are not judged by this rule


RULES = (
    Rule("length", "n_words", least=10),
    Rule("repeated_words", "try_divide(100 * n_repeat_words, n_words)", most=20),
    Rule("word_length", "try_divide(word_chars, n_words)", least=2, most=15),
    Rule("symbols", "try_divide(n_symbols, n_words)", most=0.1),
    Rule("stop_words", "try_divide(n_stop_words, n_words)", least=0.02, from_words=100),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", most=0.5, from_words=100),
)


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """``_doc`` (a struct of all columns) and the measures of the whole text that the rules use.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_stop_words``, ``n_lines``
    (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (words inside a stretch of five that occurs again in
    the text).  A null, empty or blank text has 0 throughout.
    """
    stops = ", ".join(f"'{w}'" for w in dict.fromkeys(STOP_WORDS))
    words = docs.selectExpr("struct(*) AS _doc", f"`{text}` AS _text").selectExpr(
        "_doc",
        "_text",
        f"filter(split(coalesce(_text, ''), '{_SPACE}+'), w -> w <> '') AS _words",
        f"filter(split(coalesce(_text, ''), '\\n'), l -> l RLIKE '{_WORD}') AS _lines",
    )
    counted = words.selectExpr(
        "_doc",
        "CAST(size(_words) AS BIGINT) AS n_words",
        "CAST(length(array_join(_words, '')) AS BIGINT) AS word_chars",
        f"CAST(coalesce(regexp_count(_text, '[{SYMBOLS}]'), 0) AS BIGINT) AS n_symbols",
        f"CAST(size(filter(_words, w -> lower(w) IN ({stops}))) AS BIGINT) AS n_stop_words",
        "CAST(size(_lines) AS BIGINT) AS n_lines",
        "CAST(size(_lines) - size(array_distinct(_lines)) AS BIGINT) AS n_dup_lines",
        "CASE WHEN size(_words) >= 5 THEN transform(sequence(0, size(_words) - 5), i -> xxhash64("
        + ", ".join(f"get(_words, i + {k})" for k in range(5))
        + ")) ELSE array() END AS _fives",
    )
    # Equal neighbours in sorted order are stretches that occur again; most texts have none and stop here.
    again = counted.selectExpr("*", "sort_array(_fives) AS _sorted").selectExpr(
        "*", "exists(sequence(1, greatest(size(_sorted) - 1, 1)), i -> get(_sorted, i) = get(_sorted, i - 1)) AS _again"
    )
    placed = again.selectExpr(
        "*", "CASE WHEN _again THEN sort_array(transform(_fives, (h, i) -> struct(h, i))) END AS _placed"
    )
    starts = placed.selectExpr(
        "*",
        "sort_array(transform(filter(_placed, (p, k) -> coalesce(p.h = get(_placed, k - 1).h, false) "
        "OR coalesce(p.h = get(_placed, k + 1).h, false)), p -> p.i)) AS _starts",
    )
    covered = "aggregate(transform(_starts, (s, k) -> least(5, coalesce(s - get(_starts, k - 1), 5))), 0, (a, x) -> a + x)"
    return starts.selectExpr(
        "_doc",
        *MEASURES[:-1],
        f"CAST(coalesce({covered}, 0) AS BIGINT) AS n_repeat_words",
    )


def _flat(docs: DataFrame, measured: DataFrame, *added: str) -> DataFrame:
    """The columns of ``docs`` and ``added``; one of ``docs`` with the name of an added one is replaced."""
    return measured.selectExpr(*[f"_doc.`{c}`" for c in docs.columns if c.lower() not in added], *added)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``MEASURES``, as 0 for a null, empty or blank text; columns of these names are replaced."""
    return _flat(docs, _measured(docs, text), *MEASURES)


def rule_sql(rule: Rule) -> str:
    """Whether a measured document breaks ``rule``, as SQL that is never null."""
    outside = [f"{rule.measure} < {rule.least}"] if rule.least is not None else []
    outside += [f"{rule.measure} > {rule.most}"] if rule.most is not None else []
    broken = f"({' OR '.join(outside)})"
    return f"coalesce(n_words >= {rule.from_words} AND {broken}, false)" if rule.from_words else f"coalesce({broken}, false)"


def _judged(docs: DataFrame, rules: tuple[Rule, ...], text: str) -> DataFrame:
    names = ", ".join(f"CASE WHEN {rule_sql(r)} THEN '{r.name}' END" for r in rules)
    # A filter on ``kept`` must not be pushed below the measures, which would repeat them inside it many times
    # over; it can't pass a column that depends on the row's place.
    measured = _measured(docs, text).selectExpr(
        "*", f"array_compact(array({names})) AS failed", "monotonically_increasing_id() AS _place"
    )
    return measured.selectExpr("*", "size(failed) = 0 AND _place >= 0 AS kept")


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Adds the measures, ``failed`` (names of the rules a document breaks) and ``kept`` (it breaks none).

    Columns of these names are replaced.
    """
    return _flat(docs, _judged(docs, rules, text), *MEASURES, "failed", "kept")


def good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that break no rule, with all their columns as they are."""
    return _judged(docs, rules, text).where("kept").select("_doc.*")
