import random

from cartwheel.llm.language import LanguageModel, SuffixAutomaton, fit, identify


def brute_phrases(text, reference):
    count = 0
    while text:
        n = 1
        while n < len(text) and text[:n + 1] in reference:
            n += 1
        text, count = text[n:], count + 1
    return count


def test_phrases_equal_a_search_in_the_reference():
    rng = random.Random(1)
    for _ in range(100):
        reference = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 60)))
        automaton = SuffixAutomaton(reference)
        for text in ("".join(rng.choice("abcd") for _ in range(rng.randrange(20))) for _ in range(20)):
            assert automaton.phrases(text) == brute_phrases(text, reference)


def made_up_docs(n, seed):
    """Texts of syllables that differ between two invented languages; a tenth of the labels is wrong."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        lang = rng.choice(["xa", "xb"])
        parts = {"xa": "th ing er ou ly", "xb": "sch ung ä ein zu"}[lang].split()
        words = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 5))) for _ in range(60)]
        rows.append((i, " ".join(words).title(), lang, lang if rng.random() > 0.1 else "xa"))
    return rows


def test_held_out_texts_and_odd_rows(spark):
    schema = "doc_id long, text string, truth string, lang string"
    model = fit(spark.createDataFrame(made_up_docs(200, 1), schema))
    new = made_up_docs(100, 2) + [(100, None, "und", None), (101, "12 34 !?", "und", None), (102, "", "und", None),
                                  (None, "schungein " * 30_000, "xb", None)]
    rows = identify(spark.createDataFrame(new, schema).selectExpr("*", "1 AS score"), model).collect()
    truth = {i: t for i, _, t, _ in new}
    assert all(r.lang == truth[r.id] and 0 <= r.score <= 1 for r in rows) and len(rows) == len(new)
    empty = spark.createDataFrame([], schema)
    assert identify(empty, model).count() == 0
    assert fit(empty).predict("words")[0] == "und" and LanguageModel({"x": "abc"}).predict("b") == ("x", 1.0)


def test_a_language_with_one_labelled_text_is_found(spark):
    schema = "doc_id long, text string, truth string, lang string"
    rng = random.Random(5)
    third = [" ".join("".join(rng.choice("kaa pii lo mme tuu".split()) for _ in range(3)) for _ in range(n)) for n in (60, 80, 9000)]
    for lone in (200, 201, 202, 203):  # ids that fall into either half of the sample
        model = fit(spark.createDataFrame([*made_up_docs(200, 1), (lone, third[0], "xc", "xc")], schema))
        assert model.predict(third[1])[0] == "xc"
        assert all(model.predict(text)[0] == truth for _, text, truth, _ in made_up_docs(50, 2))
    long = fit(spark.createDataFrame([*made_up_docs(200, 1), (200, third[2], "xc", "xc")], schema))
    assert long.predict(third[1])[0] == "xc"
