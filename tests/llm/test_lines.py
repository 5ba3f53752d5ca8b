from tables import ODD, documents

from tickvault.llm import lines

SHARED = "This passage about the old harbour stands in several documents of the table. It goes on for one more sentence after that."


def test_the_first_document_keeps_a_repeated_passage(spark):
    rows = [
        (3, "Something of its own comes first here.\n" + SHARED),
        (1, SHARED + "\nAn own line follows after the passage."),
        (2, "The passage is inside a line. " + SHARED + " And the line goes on."),
        (4, "Yes.\nYes.\nNo line here has many words.\nNo line here has many words.\n"),
    ]
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in lines.remove_repeats(docs).collect()}
    assert found[1].text == rows[1][1] and found[1].n_removed == 0
    assert found[3].text == "Something of its own comes first here.\n"
    assert found[2].text == "The passage is inside a line. And the line goes on."
    assert found[4].text == "Yes.\nYes.\nNo line here has many words.\n"
    texts = dict(rows)
    for r in found.values():
        assert "".join(texts[r.doc_id][s.start : s.end] for s in r.kept) == r.text


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    found = lines.remove_repeats(docs).collect()
    assert len(found) == len(ODD)
    left = {r.doc_id: r.text for r in found}
    assert left[1] == left[2] == "" and left[5] == "one two" and left[4] == ODD[3][1][:73]
    assert lines.remove_repeats(docs.limit(0)).count() == 0


def test_short_sentences_are_cut_with_the_passage_they_stand_in(spark):
    passage = "The boat came in. Nobody saw it. A bell rang twice. Then all was still again. We went home."
    rows = [(1, f"{passage} A first end."), (2, f"One word is new here. {passage} Another end."), (3, "Nobody saw it. We went home.")]
    rows += [(4, "\n".join(f"{s}." for s in passage.split(". ")).replace("..", "."))]
    found = {r.doc_id: r.text for r in lines.remove_repeats(documents(spark, rows)).collect()}
    assert found == {1: rows[0][1], 2: "One word is new here. Another end.", 3: rows[2][1], 4: ""}


def test_a_repeated_address_is_no_passage():
    address = "See www.a.b.c.d.e.f.g.h/i.j.k.html now."
    assert lines.kept_spans(address, set()) == [(0, len(address))] and not list(lines.units(address))


def test_a_text_keeps_the_first_of_its_own_short_repeats():
    assert lines.kept_spans("Ha ha ha. " * 9, set()) == [(0, 30)]
