import random

from cartwheel.llm.toxicity import ToxicityModel, fit, maximal_segments, score


def brute_segments(scores, offset=0):
    """The highest-scoring segment, then the same to its left and right."""
    best = max(((sum(scores[i:j]), i - j, -i) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    i = -best[2]
    j = i - best[1]
    # of equal sums, the shortest leftmost one
    return (brute_segments(scores[:i], offset) + [(offset + i, offset + j, best[0])]
            + brute_segments(scores[j:], offset + j))


def test_segments_equal_the_recursive_definition():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.randrange(-9, 9) + rng.random() for _ in range(rng.randrange(25))]
        got = maximal_segments(scores)
        want = brute_segments(scores)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]


def made_up_docs(n, seed):
    """Texts of plain words; toxic ones have a few marked words close together. Made up for the test."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        text, toxic = [f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 200))], i % 4 == 0
        if toxic:
            at = rng.randrange(len(text))
            text[at:at] = [rng.choice(["Bad!!", "awful", "NASTY,"]) for _ in range(3)]
        rows.append((i, " ".join(text), int(toxic)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    known = spark.createDataFrame(made_up_docs(600, 1), "doc_id long, text string, toxic int")
    new = made_up_docs(300, 2)
    model = fit(known.select("doc_id", "text"), known.select("doc_id", "toxic"))
    assert set(model.odds) == {b"bad", b"awful", b"nasty"}
    frame = spark.createDataFrame(new, "doc_id long, text string, toxic int").withColumnRenamed("toxic", "score")
    got = {r.id: r for r in score(frame, model).collect()}
    assert all((got[i].score >= 0.5) == bool(toxic) for i, _, toxic in new)
    text = new[0][1].split()
    passage = got[0].passages[0]
    assert {w.strip("!,").lower() for w in text[passage.start:passage.stop]} <= {"bad", "awful", "nasty"}


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "bad " * 50_000)], "doc_id long, text string")
    model = ToxicityModel({b"bad": 2.0}, slope=1.0, base=-2.0)
    got = sorted((r.id or 0, r.n_words, r.score >= 0.5) for r in score(docs, model).collect())
    assert got == [(0, 0, False), (1, 0, False), (1, 0, False), (2, 50_000, True)]
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    assert fit(docs, labels).odds == {} and fit(docs.where("false"), labels).odds == {}
    assert score(docs.where("false"), model).count() == 0
