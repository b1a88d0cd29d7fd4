import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm.vector_codes import Codebook, encode, fit

NAN, INF = math.nan, math.inf


def brute_nearest(points, entries):
    far = ((points[:, None].astype(object) - entries[None].astype(object)) ** 2).sum(axis=2)
    return [(int(row.argmin()), int(row.min())) for row in far]


@settings(deadline=None, max_examples=200)
@given(st.integers(1, 130), st.integers(1, 5), st.sampled_from([1, 3, 1000, 1 << 27]), st.integers(0, 1000))
def test_candidates_hold_the_nearest_entry(entries, dims, reach, seed):
    rng = np.random.default_rng(seed)
    book, points = (rng.integers(-reach, reach + 1, (n, dims)) for n in (entries, 40))
    assert list(zip(*(x.tolist() for x in Codebook(book).nearest(points)))) == brute_nearest(points, book)


def brute_books(rows, parts, entries, rounds, scale):
    """The same codebooks by plain Python over lists of (id, vector)."""
    points = [[math.floor(scale * x) for x in v] for _, v in sorted(rows)]
    width = len(points[0]) // parts
    books = [[p[i * width:(i + 1) * width] for p in points[:entries]] for i in range(parts)]
    for _ in range(rounds):
        for i, book in enumerate(books):
            members = [[] for _ in book]
            for p in points:
                part = p[i * width:(i + 1) * width]
                far = [sum((a - b) ** 2 for a, b in zip(part, e)) for e in book]
                members[far.index(min(far))].append(part)
            books[i] = [[sum(c) // len(m) for c in zip(*m)] if m else e for e, m in zip(book, members)]
    return books


def test_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(rng.normal(0, 0.2, (300, 12)).astype("f4").tolist())]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (5, rows[5][1])]  # copies, and a repeated row
    odd = [(-1, None), (-2, []), (-3, [None] * 12), (-4, [NAN] + [0.0] * 11), (-5, [INF] + [0.0] * 11), (400, [1.0] * 8)]
    vectors = spark.createDataFrame([(i, v, i % 3, "x") for i, v in rows + odd],
                                    "vec_id long, embedding array<float>, label int, code string")
    books = fit(vectors, parts=3, entries=7, rounds=4)
    want = brute_books(rows, 3, 7, 4, 4096)
    assert books.tolist() == want
    got = sorted((r.id, r.label, r.code, r.error) for r in encode(vectors, books).collect())
    expected = []
    for i, v in rows:
        point = np.array([math.floor(4096 * x) for x in v]).reshape(3, 1, 4)
        found = [brute_nearest(p, np.array(b))[0] for p, b in zip(point, want)]
        expected.append((i, i % 3, [c for c, _ in found], sum(d for _, d in found)))
    assert got == sorted(expected)


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.0, 1.0], None), (None, [1.0, 0.0], 2)], "vec_id long, embedding array<double>, label int")
    books = fit(two, parts=2, entries=16)
    assert books.shape == (2, 2, 1) and [r.error for r in encode(two, books).collect()] == [0, 0]
    none = two.where("false")
    assert fit(none, parts=2).shape[1] == 0 and encode(two, fit(none, parts=2)).count() == 0
