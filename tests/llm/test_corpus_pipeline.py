import corpus_pipeline
from cartwheel.llm.toxicity import ToxicityModel

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def kept(spark, scratch, stage, rows):
    """Ids and texts that a stage keeps of documents stored in several files."""
    docs = [(i, text, "en", "web", len(text)) for i, text in rows]
    spark.createDataFrame(docs, SCHEMA).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    out = stage(spark, spark.read.parquet(f"{scratch}/documents.parquet"), scratch)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_one_row_of_each_group_of_near_duplicates_stays(spark, scratch):
    one, two, three = (" ".join(f"{w}{i}" for i in range(60)) for w in "abc")
    rows = [(1, one), (1, one), (2, one), (None, one), (None, two), (None, two), (3, three), (2, three)]
    assert kept(spark, scratch, corpus_pipeline.drop_near_duplicates, rows) == sorted([(1, one), (None, two), (2, three)], key=str)


def test_toxic_rows_go_whatever_their_id(spark, scratch, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.toxicity, "fit", lambda *_: ToxicityModel({b"bad": 2.0}, slope=1.0, base=-2.0))
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    rows = [(1, "bad " * 50), (1, "fine words"), (None, "bad " * 50), (None, "other words")]
    assert kept(spark, scratch, corpus_pipeline.drop_toxic, rows) == sorted([(1, "fine words"), (None, "other words")], key=str)


def test_contaminated_rows_go_whatever_their_id(spark, scratch):
    item = " ".join(f"q{i}" for i in range(20))
    spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, item), (1, "fine words"), (None, item), (None, "other words")]
    assert kept(spark, scratch, corpus_pipeline.drop_contaminated, rows) == sorted([(1, "fine words"), (None, "other words")], key=str)


def test_all_stages_in_a_row(spark, scratch):
    # Documents and credentials made up for the test.
    clean = [(i, " ".join(f"w{(i * 7919 + j * j) % 5003}" for j in range(80)) + f" token={'k' * 12}{i}") for i in range(30)]
    toxic = [(100 + i, " ".join(f"bad{(i + j) % 5}" for j in range(40)) + f" t{i}") for i in range(30)]
    item = " ".join(f"q{i}" for i in range(30))
    rows = clean + [(200, clean[0][1])] + toxic + [(300, item)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], SCHEMA)
    clashing = docs.selectExpr("*", *[f"1 AS {c}" for c in ("row_key", "file", "at", "number", "doc", "id", "component", "ids", "start")])
    for name, table in (("full", clashing), ("empty", docs.where("false"))):
        table.write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([(i, int(i >= 100)) for i, _ in clean + toxic], "doc_id long, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        spark.createDataFrame([("a", item)], "item_id string, text string").write.parquet(f"{scratch}/{name}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, f"{scratch}/full").collect()
    assert sorted({r.doc_id for r in packed}) == [i for i, _ in clean]
    assert sum(r.length for r in packed) == sum(r.doc_tokens for r in packed if r.start == 0)
    assert corpus_pipeline.run(spark, f"{scratch}/empty").count() == 0


def test_secrets_are_redacted_in_place(spark, scratch):
    rows = [(1, "see token=abcdefgh now"), (None, None), (2, "")]  # a credential made up for the test
    spark.createDataFrame([(i, t, None, None, 22) for i, t in rows], SCHEMA).write.parquet(f"{scratch}/d.parquet")
    out = corpus_pipeline.redact_secrets(spark, spark.read.parquet(f"{scratch}/d.parquet"), scratch)
    assert sorted(((r.doc_id, r.text, r.n_chars) for r in out.collect()), key=str) == sorted(
        [(1, "see [secret] now", 16), (2, "", 0), (None, None, None)], key=str)
