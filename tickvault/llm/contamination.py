"""Benchmark items that reappear in documents, as DataFrame operations only.

A window of an item's size is compared with the item by SimHash: both get a 64-bit fingerprint of their
five-word shingles. The fingerprints are cut into five blocks. If two of them differ in at most 19 bits, one
block differs in at most 3, so the item is indexed under each block's neighbours within 3 bits and the
window is looked up by its plain blocks. An exact comparison of the weighted shingles decides.

A window can only be similar to an item with which it shares a shingle, so only windows that line up with
an item at a common shingle are looked at; nothing else of the corpus leaves its first task.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.keys import free_name, id_of, row_key

SHINGLE, SIMILARITY, RADIUS, BLOCK_RADIUS = 5, 0.8, 19, 3
BLOCKS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, in lower case."""
    return F.filter(F.split(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _hashes(words: Column) -> Column:
    """The hash of each run of five words, in order; null for fewer words."""
    starts = F.sequence(F.lit(0), F.size(words) - SHINGLE)
    hashed = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(SHINGLE))))
    return F.when(F.size(words) >= SHINGLE, hashed)


def with_shingles(table: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and the array ``shingles``.

    No filter follows and arrays are exploded with their nulls: either would be pushed below this step and
    compute the shingles twice.
    """
    words = table.select(*keys, _words(F.col("text")).alias("words"))
    return words.select(*keys, _hashes(F.col("words")).alias("shingles"))


def _fingerprint(rows: DataFrame, *keys: str) -> DataFrame:
    """The SimHash of the ``shingle`` values of each key. One sum counts two bits, in its upper and lower half."""
    halves = F.lit(0x0000000100000001)
    sums = [F.sum(F.shiftrightunsigned("shingle", s).bitwiseAND(halves)).alias(f"s{s}") for s in range(32)]
    counted = rows.groupBy(*keys).agg(F.count("*").alias("n"), *sums)
    value = F.lit(0).cast("long")
    for s in range(32):
        for half in range(2):
            count = F.shiftrightunsigned(f"s{s}", 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
            bit = F.when(count * 2 > F.col("n"), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
            value = value.bitwiseOR(F.shiftleft(bit, s + 32 * half))
    return counted.select(*keys, "n", value.alias("fingerprint"))


def _block(fingerprint: str, start: int, width: int) -> Column:
    return F.shiftrightunsigned(fingerprint, start).bitwiseAND(F.lit((1 << width) - 1)).cast("int")


def _index(items: DataFrame) -> DataFrame:
    """Each item's ``block`` numbers with all values within the block radius of its own."""

    def entry(number: int) -> Column:
        start, width = BLOCKS[number]
        flips = [sum(1 << b for b in c) for n in range(BLOCK_RADIUS + 1) for c in combinations(range(width), n)]
        own = _block("item_print", start, width)

        def moved(flip: Column) -> Column:
            return F.struct(F.lit(number).alias("block"), flip.bitwiseXOR(own).alias("value"))

        return F.transform(F.array(*map(F.lit, flips)), moved)

    entries = [entry(number) for number in range(len(BLOCKS))]
    return items.select("item", "item_print", F.explode(F.concat(*entries)).alias("e")).select(
        "item", "item_print", "e.block", "e.value"
    )


def _find(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc, item, start_word, similarity``, with the row keys of the documents and items."""
    docs = docs.select(row_key("doc_id").alias("doc"), "text")
    items = with_shingles(benchmark.select(row_key("item_id").alias("item"), "text").dropDuplicates(["item"]), "item")
    items = items.withColumn("size", F.size("shingles")).checkpoint().where("size > 0")
    parts = items.select("item", "size", F.posexplode("shingles").alias("at", "shingle")).checkpoint()
    postings = parts.groupBy("shingle").agg(F.collect_list(F.struct("item", "size", "at")).alias("uses"))
    postings = postings.checkpoint()
    if parts.count() <= BROADCAST_ROWS:
        postings = F.broadcast(postings)

    texts = with_shingles(docs, "doc")
    shared = texts.select("doc", F.size("shingles").alias("total"), F.posexplode_outer("shingles").alias("pos", "shingle"))
    shared = shared.join(postings, "shingle").select("doc", "total", "pos", F.explode("uses").alias("use"))
    start = F.greatest(F.lit(0), F.least(F.col("pos") - F.col("use.at"), F.col("total") - F.col("use.size")))
    windows = shared.select("doc", "use.item", "use.size", start.alias("start")).distinct().checkpoint()

    found = windows.groupBy("doc").agg(F.collect_set(F.struct("start", "size")).alias("places")).checkpoint()
    once = docs.join(found, "doc").dropDuplicates(["doc"])
    again = with_shingles(once, "doc", "places")
    again = again.select("doc", "shingles", F.explode_outer("places").alias("p"))
    cut = F.slice("shingles", F.col("p.start") + 1, F.greatest(F.col("p.size"), F.lit(1)))
    again = again.select("doc", "p.start", "p.size", F.explode_outer(cut).alias("shingle"))
    again = again.checkpoint().where("shingle is not null")
    place = ["doc", "start", "size"]
    prints = _fingerprint(again, *place)

    item_prints = _fingerprint(parts, "item").select("item", F.col("fingerprint").alias("item_print"))
    blocks = [F.struct(F.lit(i).alias("block"), _block("fingerprint", *b).alias("value")) for i, b in enumerate(BLOCKS)]
    keys = prints.join(windows, place)
    keys = keys.select(*place, "n", "item", "fingerprint", F.explode(F.array(*blocks)).alias("k"))
    keys = keys.select(*place, "n", "item", "fingerprint", "k.block", "k.value")
    near = keys.join(_index(item_prints), ["item", "block", "value"])
    near = near.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    near = near.select(*place, "n", "item").distinct()

    weights = parts.groupBy("item", "size", "shingle").agg(F.count("*").alias("in_item"))
    own = again.groupBy(*place, "shingle").agg(F.count("*").alias("in_window"))
    common = near.join(own, place).join(weights.drop("size"), ["item", "shingle"])
    common = common.groupBy(*place, "n", "item").agg(F.sum(F.least("in_item", "in_window")).alias("common"))
    similarity = F.col("common") / (F.col("n") + F.col("size") - F.col("common"))
    common = common.withColumn("similarity", similarity).where(F.col("similarity") >= SIMILARITY)
    best = F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start_word")
    return common.groupBy("doc", "item").agg(best, F.max("similarity").alias("similarity"))


def find_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, start_word, similarity`` for each document and the items found in it.

    ``start_word`` is where the most similar window begins, counted from 0; the first one on ties. Similarity
    is that of five-word shingles, weighted by how often they occur, and at least 0.8. Texts and items that
    are null or have fewer than five words match nothing. Every text counts, also of ids that are missing or
    repeated; the best find of each pair of ids stays, and each text or item without an id has its own row.
    """
    found = _find(docs, benchmark)
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = found.withColumns({"doc_id": id_of("doc", "long"), "item_id": id_of("item", kind)})
    own = [F.when(F.col(f"{side}_id").isNull(), F.col(side)).alias(f"own_{side}") for side in ("doc", "item")]
    best = F.max_by("start_word", F.struct("similarity", -F.col("start_word"))).alias("start_word")
    found = found.groupBy("doc_id", "item_id", *own).agg(best, F.max("similarity").alias("similarity"))
    return found.select("doc_id", "item_id", "start_word", "similarity")


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, in whose text no benchmark item stands."""
    key = free_name(docs, "row_key")
    leaks = _find(docs, benchmark).select(F.col("doc").alias(key)).distinct().checkpoint()
    return docs.withColumn(key, row_key("doc_id")).join(leaks, key, "left_anti").select(docs.columns)
