"""Find benchmark items inside documents, by SimHash of item-sized windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuelens.llm.common import broadcast_if_small, text_or_empty, written

#: Words are runs of letters and digits, lower-cased, so punctuation and case hide nothing.
NOT_WORD = r"[^\p{L}\p{N}]+"
#: Fingerprints are compared in this many blocks of equal width.
BLOCKS = 8
WIDTH = 64 // BLOCKS
#: What a block can differ by in at most two bits.
FLIPS = [x for x in range(2 ** WIDTH) if x.bit_count() <= 2]
#: Texts are searched in stretches of at least this many words.
STRETCH = 1024


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                         max_distance: int = 23) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` that repeat an item of ``benchmark(item_id, text)``.

    Returns one row per document and item found in it: ``doc_id, item_id,
    start_word, n_words, similarity`` of the best window (the first of equals).
    A window has as many shingles of ``shingle_words`` words as the item, fewer
    at the end of a text. It matches if the weighted Jaccard similarity
    of the two bags of shingles is at least ``similarity``.

    1. Only shingles of the benchmark can match, so only they are kept of each
       document. The best window always starts with one.
    2. Each distinct window gets a SimHash fingerprint, as each item has.
       Fingerprints within ``max_distance`` bits (at most 23) agree in one of eight blocks but for
       two bits, so looking up each block finds all of them. The lookup is
       kept among windows and items of one size that share a rare shingle, as all matches do.
    3. The exact similarity decides.

    Where a text ends inside an item, the fingerprints of a match differ in about 10 bits, and
    in more than 23 in about one of 100,000 such cases; those are not found.

    Null texts count as empty. Items and documents with fewer than
    ``shingle_words`` words match nothing. Repeated items are found each on
    their own. Repeated rows count once; different texts under one ``doc_id`` or ``item_id``
    are compared each on their own, and the best window is returned. Other columns are ignored.
    """
    if not 0 <= max_distance < 3 * BLOCKS:
        raise ValueError(f"max_distance must be from 0 to {3 * BLOCKS - 1}")
    items, known = _benchmark_bags(benchmark, shingle_words)
    hits = _shingles(docs.select(F.col("doc_id").alias("id"), "text"), shingle_words).join(
        broadcast_if_small(known), "shingle")
    longest = items.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0]
    windows = written(_windows(hits, similarity, longest), "benchmark_windows")
    found = _similar_bags(windows.select("bag", "length", "size").distinct(), items, similarity, max_distance)
    best = F.max(F.struct("similarity", (-F.col("at")).alias("at"), "length")).alias("best")
    return (windows.join(found, ["bag", "length", "size"]).groupBy("id", "item_id").agg(best)
            .select(F.col("id").alias("doc_id"), "item_id", (-F.col("best.at")).cast("long").alias("start_word"),
                    (F.col("best.length") + F.lit(shingle_words - 1)).cast("long").alias("n_words"),
                    F.col("best.similarity").alias("similarity")))


def _shingles(texts: DataFrame, n: int) -> DataFrame:
    """``(id, version, total, at, shingle)``: the hash of every run of ``n`` words, its place, and how many the text has.

    ``version`` tells different texts under one id apart.
    """
    trimmed = F.regexp_replace(F.lower(text_or_empty("text")), f"^{NOT_WORD}", "")
    words = texts.select("id", F.xxhash64("text").alias("version"), F.split(trimmed, NOT_WORD).alias("words"))
    # A text that ends in punctuation leaves one empty word at its end.
    words = words.withColumn("total", F.size("words") - F.when(F.element_at("words", -1) == "", 1).otherwise(0) - (n - 1))
    places = F.when(F.col("total") > 0, F.sequence(F.lit(0), F.col("total") - 1))
    return words.select("id", "version", "total", "words", F.explode(places).alias("at")).select(
        "id", "version", "total", "at", F.xxhash64(*(F.get("words", F.col("at") + i) for i in range(n))).alias("shingle"))


def _benchmark_bags(benchmark: DataFrame, shingle_words: int) -> tuple[DataFrame, DataFrame]:
    """``(item_id, size, item_bag)`` and ``(shingle, n, sizes)``: how common each shingle is, and the sizes of its items.

    A bag holds ``(n, shingle)`` pairs in order, so the rarest come first.
    """
    rows = _shingles(benchmark.where("item_id IS NOT NULL").select(F.col("item_id").alias("id"), "text"), shingle_words)
    rows = written(rows.distinct().select("id", "version", F.col("total").alias("size"), "shingle"), "benchmark_shingles")
    known = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.collect_set("size").alias("sizes"))
    known = written(known, "benchmark_counts")
    bags = rows.join(known.select("shingle", "n"), "shingle").groupBy("id", "version", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("item_bag"))
    return written(bags.select(F.col("id").alias("item_id"), "size", "item_bag"), "benchmark_bags"), known


def _windows(hits: DataFrame, similarity: float, longest: int) -> DataFrame:
    """``(id, at, size, length, bag)``: windows of an item's size that start at a benchmark shingle and hold enough of them to match.

    Texts are worked on in stretches, so a task holds few hits at once however
    many a text has. A stretch also gets the hits after it that its last windows reach.
    """
    step = max(STRETCH, longest)
    own = F.expr(f"at div {step}")
    reached = F.when((own > 0) & (F.col("at") % step < longest), F.array(own, own - 1)).otherwise(F.array(own))
    rows = hits.withColumn("stretch", F.explode(reached)).groupBy("id", "version", "stretch").agg(
        F.max("total").alias("total"), F.sort_array(F.collect_set(F.struct("at", "n", "shingle", "sizes"))).alias("hits"))

    def window(first: Column, size: Column, k: Column) -> Column:
        inside = F.filter(F.slice("hits", k + 1, size), lambda h: (h["at"] < first["at"] + size) & F.array_contains(h["sizes"], size))
        bag = F.sort_array(F.transform(inside, lambda h: F.struct(h["n"].alias("n"), h["shingle"].alias("shingle"))))
        return F.struct(first["at"].alias("at"), size.alias("size"), bag.alias("bag"))

    every = F.flatten(F.transform("hits", lambda h, k: F.transform(h["sizes"], lambda size: window(h, size, k))))
    full = F.filter(every, lambda w: (w["at"] < (F.col("stretch") + 1) * step) & (F.size(w["bag"]) >= _needed(w["size"], similarity)))
    return rows.select("id", "total", F.inline(full)).select(
        "id", "at", "size", F.least("size", F.col("total") - F.col("at")).alias("length"), "bag")


def _needed(size: Column, similarity: float) -> Column:
    """How many shingles of an item of ``size`` a match has at least; the margin is for rounding."""
    return F.ceil(size * F.lit(similarity) - F.lit(1e-9)).cast("int")


def _candidates(bags: DataFrame, items: DataFrame, similarity: float, max_distance: int) -> DataFrame:
    """``(window, item_id)`` of ``bags(window, size, bag)`` and items that have one size, a rare shingle and a near fingerprint in common."""
    def blocks(fingerprint: str) -> list[Column]:
        return [F.expr(f"shiftrightunsigned({fingerprint}, {i * WIDTH}) & {2 ** WIDTH - 1}") for i in range(BLOCKS)]

    def looked_up(block: Column) -> Column:
        return F.transform(F.array(*map(F.lit, FLIPS)), lambda flip: block.bitwiseXOR(flip))

    def rarest(bag: str) -> Column:
        # Two bags that share enough also share one of these: all others are fewer than a match needs.
        return F.explode(F.array_distinct(F.slice(bag, 1, F.size(bag) - _needed(F.col("size"), similarity) + 1)["shingle"])).alias("rare")

    ours = bags.select("window", "size", "bag", _fingerprint("bag").alias("print")).select("window", "size", "print", rarest("bag"))
    ours = ours.select("*", F.posexplode(F.array(*blocks("print"))).alias("block", "value"))
    theirs = items.select("item_id", "size", "item_bag", _fingerprint("item_bag").alias("item_print"))
    theirs = theirs.select("item_id", "size", "item_print", rarest("item_bag"))
    theirs = theirs.select("*", F.posexplode(F.array(*map(looked_up, blocks("item_print")))).alias("block", "values"))
    theirs = theirs.select("item_id", "size", "item_print", "rare", "block", F.explode("values").alias("value"))
    near = ours.join(theirs, ["size", "rare", "block", "value"])
    return near.where(F.expr(f"bit_count(print ^ item_print) <= {max_distance}")).select("window", "item_id").distinct()


def _similar_bags(bags: DataFrame, items: DataFrame, similarity: float, max_distance: int) -> DataFrame:
    """``(bag, length, size, item_id, similarity)`` for window bags and items that are alike."""
    bags = written(bags.withColumn("window", F.monotonically_increasing_id()), "window_bags")
    # Bags are multisets: a shingle counts as often as both have it.
    shared = F.aggregate(F.array_distinct(F.array_intersect("bag", "item_bag")), F.lit(0), lambda n, x: n + F.least(
        F.size(F.filter("bag", lambda y: y == x)), F.size(F.filter("item_bag", lambda y: y == x))))
    return (_candidates(bags, items, similarity, max_distance).join(bags, "window").join(items, ["item_id", "size"])
            .withColumn("shared", shared)
            .select("bag", "length", "size", "item_id",
                    (F.col("shared") / (F.col("length") + F.col("size") - F.col("shared"))).alias("similarity"))
            .where(F.col("similarity") >= similarity))


def _fingerprint(bag: str) -> Column:
    """SimHash of the 64-bit hashes in a bag: each bit as most of them have it, repeats included."""
    return F.expr(f"""aggregate(sequence(0, 63), 0L, (print, i) -> print | IF(
        2 * size(filter({bag}, h -> getbit(h.shingle, i) = 1)) > size({bag}), shiftleft(1L, i), 0L))""")
