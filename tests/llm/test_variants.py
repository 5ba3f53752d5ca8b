from collections import Counter

from tables import LONG, ODD, documents, read

from tickvault.llm import variants


def one_apart(word):
    """Everything that ``word`` becomes by losing a letter, or a mark in place of one."""
    return {("-", word[:i] + word[i + 1 :]) for i in range(len(word))} | {("=", word[:i], word[i + 1 :]) for i in range(len(word))}


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and ("-", short) in one_apart(long)


def plain(counts):
    found = {}
    for word, n in counts.items():
        close = [w for w in counts if abs(len(w) - len(word)) < 2 and near(word, w)]
        best = min(close, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= 2 * n else None
        found[word] = (form, n, len(close), counts[form] if form else None)
    rows = set()
    for word, (form, *rest) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows.add((word, form, root, *rest))
    return rows


def grouped(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {tuple(r) for r in variants.group_variants(words).collect()}


def test_variants_equal_a_comparison_of_all_pairs(spark, data_dir):
    words = variants.count_words(read(spark, data_dir + "/sf0.001", "documents"), shortest=6, least=4)
    counts = {r.word: r.n for r in words.collect()}
    assert len(counts) > 500
    assert grouped(spark, counts) == plain(counts)


def test_chains_lead_to_their_last_form(spark):
    """Made-up words: repeated letters, accents, anagrams, ties, and a chain of forms."""
    counts = {"aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "aaaaaaaa": 24, "aaaaaaaaa": 47, "listen": 5, "silent": 90}
    counts |= {"forêt": 9, "foret": 4, "forst": 9, "forét": 2, "tinsel": 5, "tinselx": 1, "÷×abc": 3}
    rows = grouped(spark, counts)
    assert rows == plain(counts)
    assert ("aaaaa", "aaaaaa", "aaaaaaaa", 3, 1, 6) in rows
    assert ("foret", "forst", "forst", 4, 3, 9) in rows


def test_words_of_odd_texts(spark):
    docs = documents(spark, ODD + [(10, "ÉCOLE École école-École 3école_"), (11, "école")])
    counts = {r.word: r.n for r in variants.count_words(docs, least=1).collect()}
    text = " ".join(t or "" for _, t in ODD)
    want = Counter(w for w in variants.LETTERS.findall("".join(c.lower() if c < "\x80" else c for c in text)) if len(w) > 4)
    assert counts == want | {"École": 1, "ÉCOLE".replace("COLE", "cole"): 3, "école": 3}
    assert counts["brown"] == LONG.count("brown")
    assert variants.group_variants(variants.count_words(docs.limit(0))).count() == 0
