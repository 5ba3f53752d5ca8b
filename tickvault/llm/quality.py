"""Text quality: an additive model over simple measures of a text."""

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickvault.llm.additive import AdditiveModel, fit
from tickvault.llm.batches import map_texts, texts_of
from tickvault.llm.training import MOST_ROWS, labelled_texts

MEASURES = 11


def measures(text: str) -> list[float]:
    """What the model sees of a text: length, repetition, and shares of kinds of characters."""
    raw = text.encode("utf-8", "surrogatepass")
    words, lines = raw.split(), raw.split(b"\n")
    n, size = max(1, len(words)), max(1, len(raw))
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    upper, lower, digits = counts[65:91].sum(), counts[97:123].sum(), counts[48:58].sum()
    ends = counts[[44, 46]].sum()
    marks = counts[33:127].sum() - upper - lower - digits - ends
    return [
        np.log1p(len(words)),
        size / n,
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        upper / max(1, upper + lower),
        digits / size,
        marks / size,
        ends / n,
        counts[124] / n,
        counts[33] / n,
        len(set(lines)) / len(lines),
    ]


def _measured(texts: list[str]) -> np.ndarray:
    return np.array([measures(t) for t in texts], np.float64).reshape(-1, MEASURES)


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_ROWS) -> AdditiveModel:
    """Learns column ``quality`` of ``labels`` from about ``most`` labelled documents."""

    def work(batch: pa.RecordBatch) -> dict:
        return {"x": list(_measured(texts_of(batch))), "label": batch.column("label")}

    rows = map_texts(labelled_texts(docs, labels, "quality", most), work, "x array<double>, label int").toArrow()
    x = rows.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit(x.reshape(-1, MEASURES), rows.column("label").to_numpy().astype(float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for each row; a null text scores like the empty one.

    Other columns of ``docs`` are ignored, and repeated rows each get their score.
    """

    def work(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"), "score": model.score(_measured(texts_of(batch)))}

    return map_texts(docs.selectExpr("cast(doc_id as long) doc_id", "text"), work, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AdditiveModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``least`` or more."""

    def run(batches):
        from tickvault.llm.batches import text_slices

        for batch in text_slices(batches):
            yield batch.filter(pa.array(model.score(_measured(texts_of(batch))) >= least))

    return docs.mapInArrow(run, docs.schema)
