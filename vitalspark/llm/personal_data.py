"""Personal data in documents: fixed patterns, extended by contexts learned from the corpus.

Emails, IP addresses, card and phone numbers are found by their form. These
finds seed a bootstrap: the one or two words before them are lexical patterns,
and everything with a digit or an at sign that follows such words is an instance.
Patterns are scored by the share of their instances that are known, instances by
the patterns they follow, in turns. What follows a high-confidence pattern
without having a known form is reported as the pattern's kind.

Texts are searched whole. A NULL text holds nothing. Repeated rows and NULL or
repeated doc_ids each keep their own row; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
FORMS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TELLTALE = re.compile(r"[0-9@]")
EDGES = "\"'()[]{}<>.,;:!?"
MIN_KNOWN = 5
MIN_CONFIDENCE = 0.8
TURNS = 3
MENTION = "struct<kind:string, start:int, end:int, value:string, patterns:array<string>>"


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and _luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the fixed forms, by kind and place."""
    kinds = [k for k in KINDS if k != "email" or "@" in text]
    return [(k, *m.span()) for k in kinds for m in FORMS[k].finditer(text) if _holds(k, m.group())]


def _before(text: str, start: int) -> list[str]:
    """Patterns: the last word before ``start``, and the last two."""
    words = text[max(0, start - 80) : start].lower().split()[-2:]
    if not words or TELLTALE.search(words[-1]):
        return []
    return [words[-1]] if len(words) < 2 else [words[-1], " ".join(words)]


def mentions(text: str) -> Iterator[tuple]:
    """Known spans, and other instances with kind None, each with its value and the patterns before it."""
    if not TELLTALE.search(text):
        return
    known = known_spans(text)
    for kind, start, end in known:
        yield kind, start, end, text[start:end].lower(), _before(text, start)
    taken = sorted((start, end) for _, start, end in known)
    at = 0
    while sign := TELLTALE.search(text, at):
        start, end = sign.start(), sign.end()
        while start > at and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        at = end
        while start < end and text[start] in EDGES:
            start += 1
        while start < end and text[end - 1] in EDGES:
            end -= 1
        while taken and taken[0][1] <= start:
            taken.pop(0)
        if start < end and not (taken and taken[0][0] < end):
            yield None, start, end, text[start:end].lower(), _before(text, start)


def _read(batches):
    row = TaskContext.get().partitionId() << 40
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))])
    names = [f.name for f in kind]
    for batch in batches:
        found = [[dict(zip(names, m)) for m in mentions(text.as_py() or "")] for text in batch.column("text")]
        rows = pa.array(range(row, row + len(found)), pa.int64())
        row += len(found)
        yield pa.RecordBatch.from_arrays([rows, batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["row", "doc_id", "mentions"])


def confident_patterns(found: DataFrame, turns: int = TURNS) -> DataFrame:
    """Rows (pattern, kind, confidence) from ``found`` (kind, value, pattern), where kind is NULL for unknown instances."""
    edges = stored(found.groupBy("pattern", "value").agg(F.max("kind").alias("known")), "pattern-edges")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_KNOWN)
    seeds = edges.where("known is not null").select("pattern", "value", F.col("known").alias("kind"), F.lit(1.0).alias("score"))
    scored, patterns = seeds, None
    for _ in range(turns):
        sums = scored.groupBy("pattern", "kind").agg(F.sum("score").alias("sum"), F.count(F.when(F.col("score") == 1, 1)).alias("n_known"))
        confidence = F.col("sum") / F.col("n")
        patterns = sums.join(sizes, "pattern").select("pattern", "kind", confidence.alias("confidence"), "n_known")
        patterns = stored(patterns.where((F.col("n_known") >= MIN_KNOWN) & (F.col("confidence") >= MIN_CONFIDENCE)).drop("n_known"), "patterns")
        unknown = edges.where("known is null").select("pattern", "value")
        # An instance is as sure as its patterns together, but never as sure as a known form.
        doubt = F.exp(F.sum(F.log(1 - 0.99 * F.col("confidence"))))
        instances = unknown.join(patterns, "pattern").groupBy("value", "kind").agg((1 - doubt).alias("score"))
        scored = seeds.unionByName(unknown.join(instances, "value"))
    return patterns


def _joined(spans, order=KINDS):
    """Spans as text, by kind as listed and then by start."""
    place = F.transform(spans, lambda s: F.struct(F.array_position(F.array(*map(F.lit, order)), s["kind"]).alias("k"), s["start"].alias("start"), s["end"].alias("end")))
    text = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, order)), s["k"].cast("int")), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(F.array_sort(place), text), ",")


def _count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): counts of the known forms and all spans.

    doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (digest of the spans of
    known forms), spans (``kind:start:end``, comma-joined, in code points),
    n_discovered (spans that only the learned patterns found).
    """
    read = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_read, f"row long, doc_id long, mentions array<{MENTION}>"), "mentions")
    found = read.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    by_pattern = found.select("row", "kind", "start", "end", "value", F.explode("patterns").alias("pattern"))
    patterns = confident_patterns(by_pattern)
    new = by_pattern.where("kind is null").drop("kind").join(patterns, "pattern")
    new = new.groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("confidence", "kind")).alias("kind"))
    new = new.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("new"))
    own = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string, start:int, end:int>>")
    both = read.join(new, "row", "left").select("doc_id", own.alias("own"), F.coalesce("new", none).alias("new"))
    return both.select(
        "doc_id",
        *(_count(F.col("own"), k).alias(f"n_{k}") for k in KINDS),
        F.sha2(_joined(F.col("own")).cast("binary"), 256).alias("base_sha256"),
        _joined(F.concat("own", "new")).alias("spans"),
        F.size("new").cast("long").alias("n_discovered"),
    )
