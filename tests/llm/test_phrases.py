from collections import Counter, defaultdict

from tables import LONG, read

from tickvault.llm import phrases

MARKS = ".,;:!?\n\v\f\r"


def ascii_lower(text):
    return "".join(c.lower() if c < "\x80" else c for c in text)


def counted(rows, longest):
    """How often each run of up to ``longest`` words occurs, by language, and the number of words."""
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        text = ascii_lower(text or "")
        for mark in MARKS:
            text = text.replace(mark, "\n")
        for piece in text.split("\n"):
            words = [w for w in piece.replace("\t", " ").split(" ") if w]
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return f, n


def plain(rows, most, least, longest=3):
    result = set()
    f, n = counted(rows, longest)
    for lang, counts in f.items():
        candidates = [p for p, a in counts.items() if len(p) > 1 and a >= least]
        inside = {q[i : i + s] for q in candidates for s in range(2, len(q)) for i in range(len(q) - s + 1)
                  if 100 * counts[q] >= 50 * counts[q[i : i + s]]}
        scored = []
        for p in set(candidates) - inside:
            a = counts[p]
            cuts = [(1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], start=1):
            result.add((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return result


def found(df):
    return {tuple(r)[:8] for r in df.collect()}


def test_phrases_equal_a_plain_count(spark, data_dir):
    docs = read(spark, data_dir + "/sf0.01", "documents").select("doc_id", "text", "lang")
    want = plain([tuple(r) for r in docs.collect()], 300, 10)
    assert len(want) > 600
    assert found(phrases.collocations(docs, most=300)) == want


ROWS = [
    (1, "New York, new\tyork  NEW YORK. new york! york new\x0bnew york", "en"),
    (1, "New York, new\tyork  NEW YORK. new york! york new\x0bnew york", "en"),
    (None, "New York, is new", None),
    (3, None, "en"),
    (4, "", "de"),
    (5, " ,. \n", "de"),
    (6, "Été É t été é t x Été é t", None),
    (7, LONG, "en"),
    (8, "a b c d a b c d a b c d " * 3, "de"),
]


def test_odd_rows(spark):
    docs = spark.createDataFrame([(*r, 1, "x") for r in ROWS], "doc_id int, text string, lang string, n long, score string")
    assert found(phrases.collocations(docs, least=2)) == plain(ROWS, 2000, 2)
    assert found(phrases.collocations(docs, least=2, longest=4)) == plain(ROWS, 2000, 2, 4)
    assert phrases.collocations(docs.limit(0)).count() == 0
    first = phrases.frequent_phrases(docs, least=2).where("lang = 'en' and phrase = 'york new'").first()
    assert (first.n, first.first_id) == (4, 1)


def test_phrases_of_one_fingerprint_are_told_apart(spark, monkeypatch):
    """All fingerprints are made equal, which is far worse than chance."""
    docs = spark.createDataFrame(ROWS, "doc_id int, text string, lang string")
    monkeypatch.setattr(phrases.Runs, "fingerprints", lambda self, starts, size: self.lang_hash[starts])
    assert found(phrases.collocations(docs, least=2)) == plain(ROWS, 2000, 2)
