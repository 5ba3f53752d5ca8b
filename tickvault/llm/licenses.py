"""Licence notices in files, as DataFrame operations only.

Licence phrases and notices are indexed by their rarest words, with each word's place in the phrase. Rarity
is measured on the corpus. A file is looked up by those words alone; where one stands, the rest of the
phrase must stand around it at the same relative positions. A notice also needs its key phrase in full.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Key phrases and their labels; every place where one stands is reported.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual notices: label, text in lower case, and the key phrase that must stand in full.
NOTICES = [
    ("gpl-2.0", "licensed under the gnu general public license version 2", "license version 2"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "license version 3"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "and or distribute this software"),
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy", "free of charge to any person"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "dedicated to the public domain under cc0 1 0", "cc0"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHARE = 0.7


def _words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, in lower case."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), lambda w: w != "")


def document_frequencies(docs: DataFrame) -> dict[str, int]:
    """In how many texts each word of the phrases and notices stands; a fixed, short list of words."""
    known = sorted({w for text in [*PHRASES, *(n[1] for n in NOTICES)] for w in text.split()})
    own = F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, known)))
    counted = docs.select(F.explode_outer(own).alias("word")).groupBy("word").count().collect()
    return {w: 0 for w in known} | {r.word: r["count"] for r in counted if r.word}


def _rarest(text: str, frequency: dict[str, int]) -> int:
    """The place of a phrase's rarest word."""
    words = text.split()
    return min(range(len(words)), key=lambda i: (frequency[words[i]], i))


def _stands(words: str, start: Column, phrase: list[str]) -> Column:
    """Whether all words of a phrase stand from ``start`` on."""
    return reduce(Column.__and__, (F.get(words, start + i).eqNullSafe(F.lit(w)) for i, w in enumerate(phrase)))


def _matching(words: str, start: Column, notice: list[str]) -> Column:
    """The share of a notice's words that stand at their relative positions."""
    hits = (F.get(words, start + i).eqNullSafe(F.lit(w)).cast("int") for i, w in enumerate(notice))
    return reduce(Column.__add__, hits) / F.lit(float(len(notice)))


def scan(docs: DataFrame) -> DataFrame:
    """The licences of each row of ``docs``.

    Returns ``doc_id, n_words, places, notices``. ``places`` are ``start, label`` of every key phrase, where
    words count from 0, in order of phrase and start; ``notices`` are ``label, score`` of the notices of
    which at least 0.7 of the words and the key phrase stand in place. Null texts have no words.
    """
    frequency = document_frequencies(docs)
    anchors = {p: _rarest(p, frequency) for p in PHRASES}
    notice_anchors = [_rarest(key, frequency) for _, _, key in NOTICES]
    rare = sorted(
        {p.split()[i] for p, i in anchors.items()}
        | {n[2].split()[i] for n, i in zip(NOTICES, notice_anchors, strict=True)}
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _words(F.col("text")).alias("words"))
    marked = F.transform("words", lambda w, i: F.when(w.isin(rare), F.struct(w.alias("word"), i.alias("at"))))
    rows = rows.select("doc_id", "words", F.filter(marked, lambda x: x.isNotNull()).alias("hits"))

    def starts(phrase: list[str], place: int) -> Column:
        """Where a phrase stands in full, found by its rarest word."""
        own = F.filter("hits", lambda h: h["word"] == phrase[place])
        return F.filter(F.transform(own, lambda h: h["at"] - place), lambda s: _stands("words", s, phrase))

    def labelled(phrase: str, label: str) -> Column:
        found = starts(phrase.split(), anchors[phrase])
        return F.transform(found, lambda s: F.struct(s.cast("long").alias("start"), F.lit(label).alias("label")))

    def notice(label: str, text: str, key: str, place: int) -> Column:
        words, keys = text.split(), key.split()
        shift = next(i for i in range(len(words)) if words[i : i + len(keys)] == keys)
        scores = F.transform(starts(keys, place), lambda s: _matching("words", s - shift, words))
        return F.struct(F.lit(label).alias("label"), F.array_max(scores).alias("score"))

    places = [labelled(phrase, label) for phrase, label in PHRASES.items()]
    notices = [notice(*n, place) for n, place in zip(NOTICES, notice_anchors, strict=True)]
    some = F.size("hits") > 0
    none_place = F.array().cast("array<struct<start: long, label: string>>")
    none_notice = F.array().cast("array<struct<label: string, score: double>>")
    return rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.when(some, F.concat(*places)).otherwise(none_place).alias("places"),
        F.when(some, F.filter(F.array(*notices), lambda n: n["score"] >= SHARE)).otherwise(none_notice).alias("notices"),
    )
