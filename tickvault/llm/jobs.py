"""One entry point for each corpus job: from a folder of tables to the job's full result."""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickvault.llm import (
    contamination,
    languages,
    licenses,
    lines,
    packing,
    personal,
    phrases,
    quality,
    sharding,
    simhash,
    topk,
    toxicity,
)
from tickvault.llm.training import remainder
from tickvault.session import fresh_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(root, f"{name}.parquet"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines and sentences that an earlier document has."""
    return lines.remove_repeats(_table(spark, root, "documents"))


def _held_out(docs: DataFrame, labels: DataFrame, method, parts: int, part: int) -> DataFrame:
    """Scores all documents by a model that never saw the labels of one part of them."""
    held_out = remainder("doc_id", parts) == part
    scored = method.score(docs, method.train(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is good text; a fifth of the labels is held out."""
    return _held_out(_table(spark, root, "documents"), _table(spark, root, "labels"), quality, 5, 0)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic; a quarter of the labels is held out."""
    return _held_out(_table(spark, root, "documents"), _table(spark, root, "labels"), toxicity, 4, 2)


def _listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data of each document: counts of the exact finds, their digest, and all spans."""
    docs = _table(spark, root, "documents")
    found = personal.find(docs, personal.train(docs))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
        for kind in personal.BASE_KINDS
    ]
    digest = F.sha2(_listed("base").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth vector among all others."""
    vectors = topk.scaled(_table(spark, root, "embeddings"))
    return topk.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that stand in documents, word for word or nearly so."""
    return contamination.find_benchmark(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names, and where."""
    found = licenses.scan(_table(spark, root, "documents"))
    starts, base = F.transform("places", lambda p: p["start"]), F.transform("places", lambda p: p["label"])
    every = F.concat(base, F.transform("notices", lambda n: n["label"]))
    sure = F.when(F.size("places") > 0, 1.0)
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        F.coalesce(sure, F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias("score"),
    )


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page and document; one of ``page_id`` and ``doc_id`` is set."""
    docs, pages = _table(spark, root, "documents"), _table(spark, root, "pages")
    rows = docs.selectExpr("struct(cast(doc_id as long) doc_id, cast(null as long) page_id) id", "text", "source address")
    more = pages.selectExpr("struct(cast(null as long) doc_id, cast(page_id as long) page_id) id", "html text", "url address")
    found = languages.identify(rows.union(more), languages.train(docs))
    return found.select("id.doc_id", "id.page_id", "language", "probability", "text_language")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def packed_windows(spark: SparkSession, root: str) -> DataFrame:
    """All documents as tokens, packed into training windows of 2048."""
    return packing.pack(_table(spark, root, "documents"), packing.tokenizer_path())


def phrases_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words most belong together."""
    return phrases.collocations(_table(spark, root, "documents"), most=2000)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, stored as files.

    They come from shards by source, which differ in size; what can stays in its shard.
    """
    docs = _table(spark, root, "documents")
    by_source = F.pmod(F.crc32(F.col("source").cast("binary")), F.lit(40)).cast("int")
    table = sharding.store(docs.withColumn("shard", by_source), fresh_dir(spark, "shards"), 40)
    text = F.coalesce("text", F.lit("")).cast("binary")
    stored = table.read().select("doc_id", sharding.size_of().alias("size"), F.crc32(text).alias("text_crc32"), "shard")
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return sharding.slots(stored).select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)
