"""Labelled texts for training, and the split of documents into learning and held-out ones."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_ROWS = 20_000


def remainder(doc_id: str | Column, parts: int) -> Column:
    """The part, from 0, that a document falls into: crc32 of its id as text, modulo ``parts``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts, F.lit(parts))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_ROWS) -> DataFrame:
    """``text, label`` of about ``most`` labelled documents, chosen evenly by a hash of their ids.

    ``labels`` has ``doc_id`` and the column named ``label``. An id that is labelled several times counts
    as 1 if most of its labels are; null labels are left out. The chosen ids are few, so they are sent to
    every task and no text is shuffled.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("double").alias("label"))
    known = known.dropna().groupBy("id").agg((F.avg("label") >= 0.5).cast("int").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("text", "label")
