import re

from tables import ODD, documents, read

from tickvault.llm import licenses


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = []
    for phrase, label in licenses.PHRASES.items():
        own = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(own)] == own]
    return len(words), places


def check(docs):
    want = sorted((str(r.doc_id), *plain(r.text)) for r in docs.collect())
    found = licenses.scan(docs).collect()
    assert sorted((str(r.doc_id), r.n_words, [tuple(p) for p in r.places]) for r in found) == want
    return found


def test_places_equal_a_search_of_all_words(spark, data_dir):
    assert any(r.places for r in check(read(spark, data_dir + "/sf0.01", "documents")))


def test_notices_and_odd_rows(spark):
    texts = [
        (20, "Licensed under the Apache License, Version 2.0."),
        (21, "apache-license license mit MIT\nLicense cc... by! CC BY-NC 4.0"),
        (22, "All rights reserved. All the rights we reserved."),
        (23, "İ gnu general public licenſe GNU General Public License"),
    ]
    found = {r.doc_id: {n.label for n in r.notices} for r in check(documents(spark, [*ODD, *texts]))}
    assert found[20] == {"apache-2.0"} and found[22] == {"all-rights-reserved"} and found[4] == set()
    assert licenses.scan(documents(spark, ODD).limit(0)).count() == 0
