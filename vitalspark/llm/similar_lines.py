"""Remove lines that nearly repeat an earlier line, by an exact set-similarity join.

A line is the set of its words. A line is removed exactly if it is similar
(Jaccard 0.8 or more) to an earlier one, by doc_id and place, whether that one is
removed itself or not. Everything runs on built-in functions.

1. Words are counted, and those of a line ordered by rarity.
2. Lines with the same words are one class, whatever their number.
3. Each class is compared with a few early ones that have a rare word in common,
   which settles large groups of near copies without comparing them all.
4. The rest is joined with all on the words of the prefixes: similar sets must share
   one of their rarest words. Lengths, positions and parities of the words rule out
   most pairs, and short hashes of all words most others, before texts are compared exactly.

Lines without words stay, as do NULL texts. Rows equal in doc_id and text are one
document. Other columns play no part.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.llm.stored import stored
from vitalspark.operators.sizing import broadcast_if_small

SIMILARITY = 0.8
#: Characters other than the space that separate words.
SEPARATORS = "\t\n\x0b\x0c\r"
# Words are counted in this many counters, a power of two; each takes one byte in every task.
COUNTERS = 1 << 18
# Rare words of a line that lead to its first comparison, and lines of each such word that it is compared with.
HUB_WORDS, HUBS = 3, 8
MAX_BROADCAST_LINES = 500_000


def _lines(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, doc, line, content), with a hash ``doc`` of doc_id and text."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc"), "text")
    return texts.select("doc_id", "doc", F.posexplode(F.split("text", "\n")).alias("line", "content"))


def _words(text: str) -> Column:
    # One character to split at is much faster than a pattern.
    return F.array_remove(F.split(F.translate(text, SEPARATORS, " " * len(SEPARATORS)), " "), "")


def _counter(word: Column) -> Column:
    return F.hash(word).bitwiseAND(F.lit(COUNTERS - 1))


def word_ranks(docs: DataFrame) -> bytes:
    """How frequent the words of each counter are, from 1 (a single occurrence) to 127, on a logarithmic scale.

    Every word of every text is counted. Words that share a counter share a
    rank, which costs some speed but no match.
    """
    words = docs.select(F.explode(_words("text")).alias("word"))
    counts = words.groupBy(_counter(F.col("word")).alias("counter")).count().collect()
    most, ranks = max((r["count"] for r in counts), default=1), bytearray(COUNTERS)
    for r in counts:
        ranks[r["counter"]] = 1 if r["count"] == 1 else 2 + round(125 * log(r["count"]) / log(most))
    return bytes(ranks)


def _by_rarity(words: Column, ranks: bytes) -> Column:
    """The different words as sorted numbers, the rarest lowest: 7 bits of rank over 56 bits of hash."""
    rank = lambda w: F.ascii(F.substring(F.lit(ranks), _counter(w) + 1, F.lit(1)).cast("string"))
    number = lambda w: F.shiftleft(rank(w).cast("long"), 56).bitwiseOR(F.shiftrightunsigned(F.xxhash64(w), 8))
    return F.sort_array(F.transform(F.array_distinct(words), number))


#: Each word falls on one bit of one of these columns.
PARITIES = ("parities", "more_parities")


def _parities(words: str) -> list[Column]:
    """128 bits: whether an odd number of the words falls on each. Two sets differ in no fewer words than bits.

    Long lines may differ in dozens of words, so 64 bits would tell few of them apart.
    """
    upper = lambda w: F.shiftright(w, 6).bitwiseAND(1)
    bit = lambda w, on: F.call_function("shiftleft", on, w.bitwiseAND(63).cast("int"))
    odd = lambda on: F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w, on(w))))
    return [odd(on).alias(c) for c, on in zip(PARITIES, (upper, lambda w: upper(w).bitwiseXOR(1)))]


def _not_ruled_out(similarity: float) -> Column:
    """Length, position and parity filters on a pair x, y of prefix entries."""
    sizes = F.col("x.size") + F.col("y.size")
    other = sizes - 2 * F.ceil(sizes * similarity / (1 + similarity) - 1e-9)
    return (
        (F.least("x.size", "y.size") >= similarity * F.greatest("x.size", "y.size") - 1e-9)
        & (F.col("x.place") + F.col("y.place") <= other)
        & (sum(F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in PARITIES) <= other)
    )


def _most_shared(a: str, b: str) -> Column:
    """Not less than the number of words that two lines share, from short hashes of their words.

    Words of a line that have the same hash count once in ``short``. Shared ones
    that do so are made up for by what the line has lost in all.
    """
    lost = lambda side: F.col(f"{side}_size") - F.size(f"{side}_short")
    return F.size(F.array_intersect(f"{a}_short", f"{b}_short")) + F.least(lost(a), lost(b))


def _alike(pairs: DataFrame, lines: DataFrame, shared: Column, similarity: float, *needed: str) -> DataFrame:
    """The ``pairs`` (a, b) of ``lines`` that are similar if they share ``shared`` words, with that similarity as ``alike``.

    ``needed`` columns of ``lines`` are at hand for both, as a_size and b_size for ``size``.
    """
    side = lambda name: lines.select(F.col("number").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in needed])
    # Exploding a single value keeps it from being computed again wherever it is used.
    both = pairs.join(side("a"), "a").join(side("b"), "b").select("*", F.explode(F.array(shared)).alias("shared"))
    either = F.col("a_size") + F.col("b_size") - F.col("shared")
    return both.where(F.col("shared") >= similarity * either).withColumn("alike", F.col("shared") / either)


def _similar_to_earlier(pairs: DataFrame, classes: DataFrame, docs: DataFrame, similarity: float, settled: DataFrame | None = None) -> DataFrame:
    """The numbers of the classes of ``pairs`` (a, b) whose first line is similar to that of the other, which comes before it.

    Those in ``settled`` are left out. Texts are long, so few of them travel: short
    hashes of the words rule out most pairs, and of the others each line first meets
    the one that looks most alike.
    """
    pairs = stored(pairs.distinct(), "line-pairs")
    members = lambda some: some.select(F.col("a").alias("number")).union(some.select("b")).distinct()
    places = stored(classes.select("number", "at").join(members(pairs), "number"), "line-places")
    place = lambda name: places.select(F.col("number").alias(name), F.col("at").alias(f"{name}_at"))
    a_later = F.col("a_at") > F.col("b_at")
    later, earlier = F.when(a_later, F.col("a")).otherwise(F.col("b")), F.when(a_later, F.col("b")).otherwise(F.col("a"))
    ordered = pairs.join(place("a"), "a").join(place("b"), "b").select(later.alias("a"), earlier.alias("b"))
    if settled is not None:
        ordered = ordered.join(settled.select(F.col("number").alias("a")), "a", "left_anti")
    ordered = stored(ordered, "ordered-line-pairs")

    wanted = stored(places.join(members(ordered), "number").select("number", "at.doc", "at.line"), "wanted-lines")
    found = _lines(docs).join(broadcast_if_small(wanted, MAX_BROADCAST_LINES), ["doc", "line"])
    found = found.select("number", F.array_distinct(_words("content")).alias("words")).dropDuplicates(["number"])
    short = F.array_distinct(F.transform("words", lambda w: F.shiftright(F.hash(w), 16).cast("smallint")))
    lines = stored(found.select("*", F.size("words").alias("size"), short.alias("short")), "line-words")

    likely = stored(_alike(ordered, lines, _most_shared("a", "b"), similarity, "size", "short").select("a", "b", "alike"), "likely-line-pairs")
    shared = F.size(F.array_intersect("a_words", "b_words"))
    verified = lambda some: stored(_alike(some, lines, shared, similarity, "size", "words").select(F.col("a").alias("number")).distinct(), "later-lines")
    best = likely.groupBy("a").agg(F.max_by("b", F.struct("alike", "b")).alias("b"))
    found = verified(best)
    rest = likely.select("a", "b").join(found.select(F.col("number").alias("a")), "a", "left_anti").join(best, ["a", "b"], "left_anti")
    return found.union(verified(rest))


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (doc, line) of the lines to remove; ``doc`` is the hash of doc_id and text."""
    ranks = word_ranks(docs)
    with_words = _lines(docs).where(F.col("content").rlike(r"[^\x20\x09-\x0D]"))
    sets = with_words.select("doc_id", "doc", "line", _by_rarity(_words("content"), ranks).alias("words"))
    size = F.size("words")
    prefix = F.slice("words", 1, (size - F.ceil(size * similarity - 1e-9) + 1).cast("int"))
    # Prefix words only bring lines together, so short hashes do, and a word that occurs once brings none.
    short = F.transform(prefix, lambda w: F.when(F.shiftright(w, 56) > 1, F.hash(w)))
    lines = stored(sets.select("doc_id", "doc", "line", F.xxhash64("words").alias("class"), size.alias("size"), *_parities("words"), short.alias("prefix")), "lines")
    first = F.min(F.struct("doc_id", "doc", "line")).alias("at")
    classes = lines.groupBy("class").agg(first, *[F.first(c).alias(c) for c in ("size", *PARITIES, "prefix")])
    # Numbers that count up take less room than hashes wherever a class is named.
    classes = stored(classes.withColumn("number", F.monotonically_increasing_id()), "line-classes")

    entries = lambda table, words, *more: table.select("number", "size", *PARITIES, *more, F.posexplode(words).alias("place", "word")).where("word is not null")
    # A smaller set is only similar to its equals, which are its class.
    joined = classes.where(F.col("size") >= similarity * (F.col("size") + 1) - 1e-9)
    near = entries(joined, F.slice("prefix", 1, HUB_WORDS), F.coalesce("at.doc_id", F.lit(-(2**63))).alias("doc_id"))
    own = F.struct("doc_id", "number", "size", *PARITIES, "place")
    firsts = [F.min(F.when(F.pmod("number", F.lit(HUBS)) == k, own)).alias(f"hub{k}") for k in range(HUBS)]
    hub = near.groupBy("word").agg(F.count("*").alias("n"), *firsts).where("n > 1")
    hub = hub.select("word", F.explode(F.array_compact(F.array(*[f"hub{k}" for k in range(HUBS)]))).alias("hub")).select("word", "hub.*")
    with_hub = near.alias("x").join(hub.alias("y"), "word").where((F.col("x.number") != F.col("y.number")) & _not_ruled_out(similarity))
    pair = (F.col("x.number").alias("a"), F.col("y.number").alias("b"))
    gone = _similar_to_earlier(with_hub.select(*pair), classes, docs, similarity)

    settled = broadcast_if_small(gone.withColumn("settled", F.lit(True)))
    dealt = entries(joined.join(settled, "number", "left"), "prefix", F.col("settled").isNull().alias("open")).repartition("word")
    # Lines that are settled need no more matches. A plain filter would move below the exchange, and
    # both sides would be shuffled; one with a random part stays above it, so that they share one.
    left = dealt.where(F.when(F.col("open"), F.rand() >= 0))
    pairs = left.alias("x").join(dealt.alias("y"), "word").where((F.col("x.number") != F.col("y.number")) & _not_ruled_out(similarity))
    pair = (F.least("x.number", "y.number").alias("a"), F.greatest("x.number", "y.number").alias("b"))
    gone = gone.union(_similar_to_earlier(pairs.select(*pair), classes, docs, similarity, gone)).withColumn("gone", F.lit(True))

    known = classes.select("class", "at", "number").join(gone, "number", "left").select("class", "at", F.col("gone").isNotNull().alias("gone"))
    every = lines.select("class", "doc", "line", F.struct("doc_id", "doc", "line").alias("own")).join(known, "class")
    return every.where(F.col("gone") | (F.col("own") != F.col("at"))).select("doc", "line").distinct()


def line_report(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Rows (doc_id, n_lines, n_removed, removed), one per row of ``docs``; ``removed`` lists the places of removed lines from 0."""
    removed = repeated_lines(docs, similarity).groupBy("doc").agg(F.sort_array(F.collect_list("line")).alias("removed"))
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    own = own.withColumn("n_lines", F.greatest("n_lines", F.lit(0)).cast("long"))
    places = F.coalesce("removed", F.array().cast("array<int>"))
    return own.join(removed, "doc", "left").select("doc_id", "n_lines", F.size(places).cast("long").alias("n_removed"), places.alias("removed"))


def without_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with the repeated lines cut out of ``text``; texts that had nothing else are dropped."""
    removed = repeated_lines(docs, similarity).groupBy("doc").agg(F.collect_list("line").alias("removed_lines"))
    removed = removed.select(F.col("doc").alias("hash_of_document"), "removed_lines")
    both = docs.join(removed, F.xxhash64(docs["doc_id"], docs["text"]) == removed["hash_of_document"], "left")
    left = F.filter(F.split(docs["text"], "\n"), lambda x, i: ~F.array_contains("removed_lines", i))
    text = F.when(F.col("removed_lines").isNull(), docs["text"]).otherwise(F.array_join(left, "\n"))
    changed = both.where(F.col("removed_lines").isNull() | (F.size(left) > 0))
    return changed.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns))
