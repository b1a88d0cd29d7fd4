from itertools import combinations

import xxhash

from cartwheel.llm.simhash import fingerprint, links_within, near_duplicates

TEXTS = {
    1: "One two three four five six seven eight nine ten",
    2: "one TWO three\tfour five six  seven eight nine ten",
    3: "something else entirely that shares no words with it at all",
    4: "", 5: None, 6: "   ", 7: "two words", 8: "İstanbul Été", 9: "é" * 3 + " " + "x " * 3000,
}


def brute_print(text, k=4):
    table = {i: i + 32 for i in range(65, 91)}
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in (text or "").translate(table)).split(" ") if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def brute_groups(prints, distance):
    group = {i: i for i in prints}
    for a, b in combinations(prints, 2):
        if bin((prints[a] ^ prints[b]) % 2**64).count("1") <= distance:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_prints_and_groups_equal_brute_force(spark):
    docs = spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string")
    got = {r.id: (r.print % 2**64, r.component) for r in near_duplicates(docs).collect()}
    prints = {i: brute_print(t) for i, t in TEXTS.items()}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == brute_groups(prints, 4)
    assert fingerprint(b"", 4) == 0


def test_links_join_the_same_groups_as_all_pairs(spark):
    import random
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for centre in centres for _ in range(40)}
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = brute_groups({p: p for p in prints}, 4)
    frame = spark.createDataFrame([(p,) for p in prints], "print long")
    for limit in (50_000, 10):  # with the second, common keys are dealt out by neighbours
        links = links_within(frame, 4, run_limit=limit).collect()
        group = {p: p for p in prints}
        for a, b, *_ in links:
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
        assert group == want


def test_repeated_rows_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (None, "z y x w v u")],
                                 "doc_id long, text string").selectExpr("*", "1 AS print", "2 AS component")
    rows = near_duplicates(docs).collect()
    assert sorted((r.id or 0, r.component or 0) for r in rows) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    assert near_duplicates(docs.where("false")).count() == 0
