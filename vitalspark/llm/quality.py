"""Document quality rules, evaluated as one Spark projection.

``RULES`` is a table of ratios with the range a document must keep to.
``quality_report`` compiles the table into a single ``select`` of built-in
functions: no user function, shuffle or second pass over the texts.

A NULL text has no words; an empty or short text fails the base rule. NULLs in
other columns and extra columns play no part. Repeated rows each get their own
verdict.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
POSITION_BITS = 24

# Frequent function words of English, German, French and Spanish: running text
# holds many of them in lower case, lists of keywords and machine output hold almost none.
STOP_WORDS = (
    "a", "and", "are", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "to", "was", "with",
    "das", "dem", "den", "der", "die", "ein", "eine", "im", "ist", "mit", "nicht", "sich", "und", "von", "zu",
    "au", "avec", "dans", "de", "des", "du", "en", "est", "et", "la", "le", "les", "pas", "pour", "qui", "sur", "un", "une",
    "al", "como", "con", "del", "el", "las", "lo", "los", "más", "no", "para", "por", "que", "se", "su", "una", "y",
)


class Rule(NamedTuple):
    """A ratio of two measures and the closed range a good document keeps to."""

    name: str
    part: str
    whole: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, 1.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value`` evaluated once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _window(words: Column, at: Column) -> Column:
    return F.concat_ws(" ", *(F.get(words, at + k) for k in range(WINDOW)))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    Each window is one long: a hash above its position. Sorted, equal windows
    are neighbours, and the texts of neighbours with equal hashes are compared.
    Should they differ, or positions not fit, the windows are sorted by text.
    Each repeated window then adds the words its predecessor did not cover.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda total, n: total + n)

    def beside_equal(s: Column, key: Callable[[Column], Column]) -> Column:
        same = lambda x, i: F.coalesce(key(F.get(s, i)) == key(x), F.lit(False))
        return F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))

    hash_of = lambda x: F.shiftright(x, POSITION_BITS)
    place = lambda x: x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    packed = F.sort_array(
        F.transform(starts, lambda i: F.shiftleft(F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))), POSITION_BITS) + i)
    )
    by_text = F.sort_array(F.transform(starts, lambda i: F.struct(_window(words, i).alias("text"), i.cast("long").alias("at"))))

    def checked(s: Column) -> Column:
        text = lambda x: _window(words, place(x).cast("int"))
        clash = lambda x, i: (hash_of(F.get(s, i + 1)) == hash_of(x)) & (text(F.get(s, i + 1)) != text(x))
        exact = _bind(by_text, lambda t: F.transform(beside_equal(t, lambda x: x["text"]), lambda x: x["at"]))
        clashes = F.size(F.filter(s, lambda x, i: F.coalesce(clash(x, i), F.lit(False)))) > 0
        return F.when(clashes | (F.size(words) >= 1 << POSITION_BITS), exact).otherwise(F.transform(s, place))

    near = _bind(packed, lambda s: beside_equal(s, hash_of))
    return F.when(F.size(words) < WINDOW, 0).otherwise(_bind(F.sort_array(_bind(near, checked)), covered))


def _measures(text: Column) -> Column:
    """Struct of every count that the rules use, each a long."""
    words = F.array_remove(F.split(text, SEPARATORS), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SEPARATORS, "")) > 0)

    def counts(w: Column, own: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
            (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(own).cast("long").alias("n_lines"),
        )

    return _bind(words, lambda w: _bind(lines, lambda own: counts(w, own)))


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the names of ``failed_rules``.

    The base rule fails texts under 50 words and texts of which over half the
    words lie in repeated three-word windows. Other rules judge the rest.
    """
    measured = docs.select(F.col(id_column), _measures(F.coalesce(F.col(text_column), F.lit(""))).alias("m"))
    m = lambda name: F.col("m")[name]
    failed = F.array_compact(
        F.array(*(F.when(~(m(r.part) / F.greatest(m(r.whole), F.lit(1))).between(r.low, r.high), r.name) for r in rules))
    )
    base_failed = (m("n_words") < MIN_WORDS) | (100 * m("n_repeat_words") > MAX_REPEATED_PERCENT * m("n_words"))
    return measured.select(
        id_column,
        *(m(c).alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"),
        *(m(c).alias(c) for c in ("n_stop_words", "n_lines")),
        failed.alias("failed_rules"),
    )


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``text`` column) that every rule keeps, with their columns unchanged.

    NULL and empty texts fail, repeated rows are judged alike, and extra
    columns pass through. Memory follows the longest text.
    """
    row = docs.select(F.struct("*").alias("row"), F.col("text"))
    # A filter right on the verdict would measure each text again for every count in it.
    judged = quality_report(row, "row").select("row", F.explode(F.array("kept")).alias("kept"))
    return judged.where("kept").select("row.*")
