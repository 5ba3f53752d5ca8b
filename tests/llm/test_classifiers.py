import numpy as np
from tables import ODD, documents, read

from tickvault.llm import additive, jobs, languages, quality, toxicity


def accuracy(spark, folder, job, label):
    rows = job(spark, folder).where("held_out").join(read(spark, folder, "labels"), "doc_id").collect()
    good = [r.predicted == r[label] for r in rows]
    share = [r.predicted for r in rows if r[label] == 1]
    return sum(good) / len(good), sum(share) / len(share)


def test_quality_of_held_out_documents(spark, data_dir):
    right, kept = accuracy(spark, data_dir + "/sf0.1", jobs.quality_scores, "quality")
    assert right > 0.98 and kept > 0.99


def test_toxicity_of_held_out_documents(spark, data_dir):
    right, caught = accuracy(spark, data_dir + "/sf0.1", jobs.toxicity_scores, "toxic")
    assert right > 0.93 and caught > 0.75


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    labels = spark.createDataFrame([(4, 1, 1), (5, 0, 0), (5, None, None), (8, 1, 1)], "doc_id long, quality int, toxic int")
    for method in (quality, toxicity):
        for known in (labels, labels.limit(0)):
            rows = method.score(docs, method.train(docs, known)).collect()
            assert len(rows) == len(ODD) and all(0 <= r.score <= 1 for r in rows)
        assert method.score(docs.limit(0), method.train(docs.limit(0), labels)).count() == 0


def test_pairs_of_features_are_learned():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (6000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = additive.fit(x[:4000], y[:4000])
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.9


def test_spread_insults_resemble_themselves():
    """Made-up labels; the rude word is the only one that tells the classes apart."""
    clean = [b"harbour", b"window", b"letter", b"garden", b"yellow", b"station", b"morning", b"paper", b"river"]
    weights, offset = toxicity.fit([(b"blockhead", 50)], clean)
    scores = toxicity.word_scores([b"blockhead", b"blxockhead", b"block*head", *clean], weights) + offset
    assert scores[:3].min() > 0.5 > scores[3:].max()
    assert b"blockhead" in toxicity.words_of("you b l o c k h e a d !")


def test_languages(spark, data_dir):
    folder = data_dir + "/sf0.01"
    rows = jobs.page_languages(spark, folder)
    docs = read(spark, folder, "documents")
    known = rows.where("doc_id is not null").join(docs.select("doc_id", "lang"), "doc_id")
    assert known.where("language = lang").count() > 0.98 * known.count() == 0.98 * docs.count()
    pages = read(spark, folder, "pages").selectExpr("page_id", "cast(regexp_extract(url, '/([0-9]+)', 1) as long) doc_id")
    truth = pages.join(docs.select("doc_id", "lang"), "doc_id").join(rows.drop("doc_id"), "page_id")
    assert truth.where("language = lang").count() > 0.95 * truth.count() > 0


def test_evidence_beside_the_text_decides_for_empty_pages(spark):
    texts = {"en": "the old man and the sea were there", "fr": "le vieil homme et la mer sont ici"}
    docs = spark.createDataFrame([(i, texts[c], c) for i, c in enumerate(["en", "fr"] * 30)], "doc_id long, text string, lang string")
    model = languages.train(docs)
    rows = [(i, f'<html lang="{c}"><p>{t}</p>', f"https://www.a.{c}/x{i}") for i, (c, t) in enumerate(list(texts.items()) * 20)]
    rows += [(100, "", "https://www.a.fr/"), (101, None, None), (102, '<HTML class="a" LANG=en>', "://bad"), (102, "", "")]
    pages = spark.createDataFrame(rows, "id long, text string, address string")
    found = {r.id: r.language for r in languages.identify(pages, model).collect()}
    assert len(found) == 43 and found[100] == "fr" and found[102] in ("en", "fr") and found[1] == "fr"
    assert languages.identify(pages.limit(0), model).count() == 0
    assert languages.identify(pages, languages.train(docs.limit(0))).where("language is null").count() == len(rows)


def test_a_rare_language_stays_in_the_model(spark):
    rows = [(i, f"the old man and the sea {i}", "en") for i in range(2000)] + [(5000, "le vieil homme et la mer", "fr")]
    rows += [(None, "der alte mann und das meer", "de")]
    model = languages.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)
    assert model.languages == ["de", "en", "fr"]


def test_words_without_blanks_are_all_scored():
    """Made-up texts with a mild insult."""
    clause = "you are really such a blockhead and everybody here knows it"
    for mark in "._/ 　":
        assert b"blockhead" in toxicity.words_of(clause.replace(" ", mark))
    assert b"block*head" in toxicity.words_of(clause.replace(" ", "/").replace("kh", "k*h"))
    spelled = toxicity.words_of(" ".join(clause.replace(" ", "") * 2))
    assert any(b"blockhead" in w for w in spelled)
    chinese = "今天天气很好我们一起去公园散步吧".encode()
    found = toxicity.words_of(chinese.decode())
    assert all(any(chinese[i : i + 12] in w for w in found) for i in range(len(chinese) - 11))


def test_only_real_tags_are_markup():
    """Made-up pages: hidden parts, tags that never close, and signs that are no tags."""
    page = '<p lang="de">a &amp; b<br/>c<script>var x = "<p>";</script > d<!-- no --> e<style>p {}</style></p>'
    assert languages.visible(page).split() == ["a", "&", "b", "c", "d", "e"]
    text = "a < b and c > d, 3<4, 5>4"
    assert languages.visible(text) == text
    assert languages.visible("x <script> y <b>z").split() == ["x", "y", "z"]
    many = "a < b and c\n<!-- <script> <b" * 100_000
    assert languages.visible(many).count("and c") == 100_000
