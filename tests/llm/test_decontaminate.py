import random
import re

from cartwheel.llm.decontaminate import find_passages

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def split(text):
    return WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))


def brute(docs, items, size=13):
    out = {}
    for doc_id, text in docs:
        words, hit, names = split(text), set(), set()
        for name, item in items:
            item = split(item)
            n = min(size, len(item))
            windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if item else set()
            for i in range(len(words) - n + 1) if n else ():
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    names.add(name or "")
        out[doc_id] = (len(words), len(hit), sorted(names))
    return out


def made_up_tables():
    """Documents of few different words, some with pieces of the items; all made up for the test."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["The", "of", "é1", "x", "rare%d" % rng.randrange(30)]) for _ in range(n))
    items = [("b%d" % i, text(rng.choice([1, 2, 5, 13, 14, 40]))) for i in range(25)]
    items += [("b1", "The the the the"), (None, "of x of x of"), ("none", None), ("blank", " ,. "), ("b3", items[3][1])]
    docs = [(1, None), (2, ""), (3, "the " * 300), (4, "...")]
    for i in range(5, 60):
        item = (rng.choice(items)[1] or "").split()
        a = rng.randrange(len(item) + 1)
        docs.append((i, text(rng.randrange(40)) + " - " + " ".join(item[a:a + 25]).upper() + ", " + text(rng.randrange(20))))
    return docs, items


def test_passages_equal_brute_force(spark):
    docs, items = made_up_tables()
    frame = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS id", "0 AS items")
    bench = spark.createDataFrame(items, "item_id string, text string")
    want = brute(docs, items)
    for limit in (10**6, 400):  # the second searches in several blocks
        rows = find_passages(frame.repartition(3), bench, block_chars=limit).collect()
        assert {r.id: (r.n_words, r.n_hit, r["items"]) for r in rows} == want


def test_words_inserted_into_a_passage_give_a_near_match(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu"
    docs = [(1, item.replace(" beta", " very beta")), (2, "alpha and much later, after very many other words, beta")]
    rows = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame([("a", item)], "item_id string, text string")).collect()
    assert {r.id: (r["items"], r.near_items) for r in rows} == {1: ([], ["a"]), 2: ([], [])}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id string, text string")
    assert [tuple(r) for r in find_passages(docs, bench).collect()] == [(1, 2, 0, [], [], [])]
    assert find_passages(docs.where("false"), bench).count() == 0
