import re

import numpy as np
from tables import ODD, documents

from tickvault.llm import personal


def plain_base(text):
    """The patterns as they are, each on the whole text."""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            spans.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def test_exact_finds_equal_the_plain_patterns():
    """Random text, made up of the characters that matter, and some whole examples."""
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice(list("a1 2@.-+()%9\né0"), 60))
        assert personal.base_spans(text) == plain_base(text)
    text = "a.b+c@mail.example.com 10.0.0.256 1.2.3.4.5 4111 1111 1111 1111 +1 (980) 555-6268 x@y"
    assert personal.base_spans(text) == plain_base(text) != []


def test_reliabilities_find_the_labeler_that_errs():
    votes = np.array([(1, 1, 1), (-1, -1, 1), (1, 1, -1), (-1, -1, -1), (1, -1, 1)])
    truth = personal.reliabilities(votes, np.array([40.0, 45.0, 38.0, 42.0, 1.0]))
    assert truth[0] > 0.9 and truth[2] > 0.9 and truth[1] < 0.1 and truth[3] < 0.1


def test_secrets_are_added_and_plain_words_are_not(spark):
    """The keys are made up for the test."""
    key = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
    rows = [(i, f'text {i} token = "{key[i % 9:]}" and averyveryverylongplainword') for i in range(40)]
    docs = documents(spark, [*rows, (99, "mail me@example.org, thanks")])
    model = personal.train(docs)
    found = {r.doc_id: r for r in personal.find(docs, model).collect()}
    assert [s.kind for s in found[0].spans] == ["secret"] and found[0].base == []
    assert [tuple(s) for s in found[99].spans] == [("email", 5, 19)]
    clean = {r.doc_id: r for r in personal.redact(docs, model).collect()}
    assert clean[99].text == "mail [EMAIL], thanks" and clean[99].n_chars == len(clean[99].text)
    assert clean[0].text == 'text 0 token = "[SECRET]" and averyveryverylongplainword'


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    model = personal.train(docs)
    assert personal.find(docs, model).count() == len(ODD)
    assert sorted(personal.redact(docs, model).collect(), key=str) == sorted(docs.collect(), key=str)
    assert personal.find(docs.limit(0), personal.train(docs.limit(0))).count() == 0


def test_long_texts_take_linear_time():
    """Made-up texts whose numbers, dots or finds would take hours if each were compared with all others."""
    key = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
    assert personal.base_spans("1" * 1_000_000) == []
    assert len(personal.base_spans("1." * 500_000)) == 125_000
    log = "10.0.0.1 mail a@b.org key " + key + "\n"
    base = personal.base_spans(log * 100_000)
    assert len(base) == 200_000 and len(list(personal.candidates(log * 100_000, base))) == 100_000
