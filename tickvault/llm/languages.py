"""The language of pages and documents, by Bayesian fusion of several kinds of evidence.

The text gives a likelihood by its byte triples. The language that the markup declares and the suffix of the
address count by how often they go with each language in the corpus itself. What a host usually publishes
is its prior: the languages of its own texts, smoothed towards those of its domain, and these towards those
of all texts. All counts are grouped aggregations over the corpus.
"""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.batches import map_texts, texts_of

TABLE, MOST_TEXTS, TEMPER, LONGEST = 1 << 16, 8_000, 0.2, 400.0
SMOOTHING = 5.0
TAG = re.compile(r"<(?:(script|style)\b[^<>]*>|(!--)|[/!?]?[A-Za-z][^<>]*>)", re.I)
CLOSING = {"script": re.compile(r"</script\s*>", re.I), "style": re.compile(r"</style\s*>", re.I), "!--": re.compile("-->")}
DECLARED = r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]{2,3})"


def _triples(text: str) -> np.ndarray:
    raw = np.frombuffer(b" " + text.lower().encode("utf-8", "replace") + b" ", np.uint8).astype(np.uint32)
    return (raw[:-2] * 7919 + raw[1:-1] * 263 + raw[2:]) & (TABLE - 1)


def visible(page: str) -> str:
    """The text of a page without tags, comments, scripts and styles.

    A ``<`` that begins no tag is text. What is never closed hides nothing, and is looked for only once.
    """
    shown, at, unclosed = [], 0, set()
    while tag := TAG.search(page, at):
        shown.append(page[at : tag.start()])
        at, kind = tag.end(), (tag[1] or tag[2] or "").lower()
        if kind and kind not in unclosed:
            if closing := CLOSING[kind].search(page, at):
                at = closing.end()
            else:
                unclosed.add(kind)
    return html.unescape(" ".join([*shown, page[at:]])) if at else page


@dataclass
class TextModel:
    languages: list[str]
    weights: np.ndarray

    def likelihoods(self, text: str) -> np.ndarray:
        """The log-likelihood of each language up to a constant, tempered as triples overlap."""
        at = _triples(text)
        total = np.zeros(len(self.languages))
        for start in range(0, len(at), 1 << 16):
            total += self.weights[at[start : start + (1 << 16)]].sum(axis=0, dtype=float)
        return (total - total.max(initial=0)) * TEMPER * min(1.0, LONGEST / max(1, len(at)))


def train(docs: DataFrame, most: int = MOST_TEXTS) -> TextModel:
    """Learns every ``lang`` in ``docs``, each from about ``most`` of its texts or from all if it has fewer.

    They are chosen evenly by a hash of id and text, so no language is lost however rare it is.
    """
    known = docs.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    share = F.least(F.lit(1.0), most / F.count("*"))
    limits = known.groupBy("lang").agg(F.ceil(share * (1 << 40)).alias("limit")).checkpoint()
    chosen = known.join(F.broadcast(limits), "lang")
    chosen = chosen.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) < F.col("limit"))

    def work(batch: pa.RecordBatch) -> dict:
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch), strict=True):
            own = counts.setdefault(lang, np.zeros(TABLE, np.int64))
            own += np.bincount(_triples(text), minlength=TABLE)
        used = {lang: np.flatnonzero(c) for lang, c in counts.items()}
        return {
            "lang": [lang for lang, at in used.items() for _ in at],
            "triple": np.concatenate([np.zeros(0, np.int64), *used.values()]),
            "n": np.concatenate([np.zeros(0, np.int64), *(counts[lang][at] for lang, at in used.items())]),
        }

    rows = map_texts(chosen.select("lang", "text"), work, "lang string, triple long, n long")
    rows = rows.groupBy("lang", "triple").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(rows.column("lang").to_pylist(), object)
    languages = sorted(set(langs))
    counts = np.full((TABLE, len(languages)), 0.5)
    for i, lang in enumerate(languages):
        own = langs == lang
        counts[rows.column("triple").to_numpy()[own], i] += rows.column("n").to_numpy()[own]
    return TextModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def _shares(rows: DataFrame, n: int, *keys: str) -> DataFrame:
    """The sum of the text probabilities of each key, one column for each language."""
    return rows.groupBy(*keys).agg(F.array(*(F.sum(F.get("p", F.lit(i))) for i in range(n))).alias("sums"))


def _blend(own: Column, parent: Column) -> Column:
    """Shares by the sums of a group, smoothed towards those of its parent."""
    total = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
    return F.zip_with(own, parent, lambda a, b: (a + SMOOTHING * b) / (total + SMOOTHING))


def identify(rows: DataFrame, model: TextModel) -> DataFrame:
    """``id, language, probability, text_language`` for each row of ``id, text, address``.

    ``text`` may be a web page and ``address`` its URL or the name of any source; both may be null. Rows
    without any evidence get what is most frequent among all texts. Repeated rows each get an answer.
    Without languages in the model, ``language`` is null.
    """
    n = len(model.languages)

    def work(batch: pa.RecordBatch) -> dict:
        logs = [model.likelihoods(visible(t)) for t in texts_of(batch)]
        return {c: batch.column(c) for c in ("id", "address", "declared")} | {"logs": [x.tolist() for x in logs]}

    rows = rows.select("id", "text", "address", F.nullif(F.lower(F.regexp_extract("text", DECLARED, 1)), F.lit("")).alias("declared"))
    if not n:
        return rows.selectExpr("id", "string(null) language", "double(null) probability", "string(null) text_language")
    kind = rows.schema["id"].dataType.simpleString()
    seen = map_texts(rows, work, f"id {kind}, address string, declared string, logs array<double>")
    odds = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    seen = seen.withColumn("odds", odds)
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    host = F.lower(F.regexp_extract(F.coalesce("address", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/:?#]*)", 1))
    seen = seen.withColumn("p", F.transform("odds", lambda x: x / total)).withColumn("host", host).drop("odds")
    seen = seen.withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1))
    seen = seen.withColumn("suffix", F.regexp_extract("host", r"\.([a-z]{2,3})$", 1))
    seen = seen.withColumn("declared", F.coalesce("declared", F.lit(""))).checkpoint()

    everything = seen.agg(F.array(*(F.sum(F.get("p", F.lit(i))) for i in range(n))).alias("sums")).first()
    sums = np.array(everything.sums if everything.sums and everything.sums[0] is not None else [0.0] * n)
    prior = (sums + 1) / (sums.sum() + n)
    base = F.array(*(F.lit(float(p)) for p in prior))
    domains = _shares(seen, n, "domain").select("domain", _blend(F.col("sums"), base).alias("parent"))
    hosts = _shares(seen, n, "host", "domain").join(domains, "domain")
    hosts = hosts.select("host", _blend(F.col("sums"), F.col("parent")).alias("prior")).checkpoint()

    def evidence(column: str) -> DataFrame:
        """The log of how much more often a value goes with each language than usual.

        Values are empty or two or three letters, so there are at most some 18,000 rows to broadcast.
        """
        blended = _blend(F.col("sums"), base)
        logs = F.zip_with(blended, base, lambda a, b: F.log(a / b))
        neutral = F.transform(base, lambda b: b * 0)
        return _shares(seen, n, column).select(column, F.when(F.col(column) == "", neutral).otherwise(logs).alias(f"{column}_logs")).checkpoint()

    fused = seen.join(hosts, "host").join(F.broadcast(evidence("declared")), "declared")
    fused = fused.join(F.broadcast(evidence("suffix")), "suffix")
    parts = F.arrays_zip("logs", "prior", "declared_logs", "suffix_logs")
    logs = F.transform(parts, lambda x: x["logs"] + F.log(x["prior"]) + x["declared_logs"] + x["suffix_logs"])
    fused = fused.select("id", "p", logs.alias("logs")).withColumn("top", F.array_max("logs"))
    names = F.array(*map(F.lit, model.languages))
    weight = F.aggregate("logs", F.lit(0.0), lambda a, x: a + F.exp(x - F.col("top")))
    return fused.select(
        "id",
        F.get(names, F.array_position("logs", F.col("top")).cast("int") - 1).alias("language"),
        (1 / weight).alias("probability"),
        F.get(names, F.array_position("p", F.array_max("p")).cast("int") - 1).alias("text_language"),
    )
