import numpy as np

from cartwheel.llm.neighbours import best, nearest


def brute(vectors, queries, count):
    """Exact neighbours of each query in double precision."""
    usable = {i: np.array(v, float) for i, v in vectors if i is not None and v and None not in v and len(v) == 8
              and np.isfinite(np.array(v, float)).all() and any(v)}
    return {q: sorted(((-float(usable[q] @ v), i) for i, v in usable.items() if i != q))[:count] for q in queries if q in usable}


def made_up_vectors():
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 8))
    rows = [(i, (centres[i % 30] + 0.5 * rng.standard_normal(8)).tolist()) for i in range(1500)]
    rows += [(i, [1.0, 2.0] * 4) for i in range(1500, 1900)]  # copies of one vector
    return rows + [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] + [1.0] * 7), (2060, [None] + [1.0] * 7),
                   (2080, [1.0]), (None, [1.0] * 8), (2100, [float("inf")] * 8)]


def test_neighbours_against_all_pairs(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS id", "2 AS code")
    got = {}
    for r in nearest(frame, frame.where("vec_id % 20 = 0"), count=5, block=64, planes=6, degree=16).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.score, r.id)
    frame_rows = [(i, v and [None if c is None else float(np.float32(c)) for c in v]) for i, v in rows]
    want = brute(frame_rows, [i for i, _ in rows if i is not None and i % 20 == 0], 5)
    assert got.keys() == want.keys() and all(sorted(g) == [1, 2, 3, 4, 5] for g in got.values())
    hits = sum(len({i for _, i in want[q]} & {i for _, i in got[q].values()}) for q in want)
    assert hits >= 0.95 * 5 * len(want)
    for q in range(1500, 1900, 20):  # the smallest ids of the copies, without the query
        assert [got[q][r][1] for r in range(1, 6)] == [i for _, i in want[q]]


def test_fewer_rows_than_neighbours_and_none(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    rows = nearest(frame, frame.where("vec_id = 0")).collect()
    assert [(r["rank"], r.id, r.score) for r in sorted(rows, key=lambda r: r["rank"])] == [(1, 2, 1.0), (2, 1, 0.0)]
    assert nearest(frame.where("false"), frame.where("false")).count() == 0


def test_best_keeps_each_pair_once():
    a, b, s = best(np.array([1, 0, 1, 1]), np.array([5, 7, 5, 6]), np.array([0.5, 1.0, 0.5, 0.9]), 2)
    assert (a.tolist(), b.tolist(), s.tolist()) == ([0, 1, 1], [7, 6, 5], [1.0, 0.9, 0.5])
