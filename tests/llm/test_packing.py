import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from cartwheel.llm.packing import TokenCache, hilbert_key, pack, pack_lengths
from cartwheel.llm.secrets import vocabulary

TEXTS = ["", None, " ", "a  b", "a \n b", "a\n \nb", " lead", "trail ", "trail  ", "tab\t x  y 　z", "don't stop 12ab ç😀",
         "<|endoftext|> x", "a<|endoftext|>b", "a  <|endoftext|><|endoftext|>  b <|endoftext", "word " * 5000, "x" * 9000, "line.\nNext line,\n\nnew"]


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_word_by_word_ids_equal_those_of_whole_texts():
    cache, reference = TokenCache(vocabulary(), limit=3), tokenizer()
    for text in TEXTS:
        assert np.frombuffer(cache.encode(text or ""), "<u4").tolist() == reference.encode(text or "", add_special_tokens=False).ids


def test_hilbert_key_visits_every_cell_by_single_steps():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    key = hilbert_key(grid, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_pack_lengths_fills_sequences():
    lengths = np.random.default_rng(1).integers(1, 2048, 3000).tolist()
    sequences = pack_lengths(lengths, 2048)
    assert sorted(i for s in sequences for i in s) == list(range(3000))
    assert all(sum(lengths[i] for i in s) <= 2048 for s in sequences)
    assert len(sequences) * 2048 < 1.01 * sum(lengths) + 2048


def test_every_token_lies_in_one_piece_and_one_place(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS * 3)] + [(0, "again"), (None, "no id")],
                                 "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS ids")
    rows = pack(docs, size=64, neighbours=16).collect()
    reference, ends = tokenizer(), {}
    want = sorted([*reference.encode(t or "", add_special_tokens=False).ids, 1] for t in [*TEXTS * 3, "again", "no id"])
    by_doc, got = {}, []
    for r in sorted(rows, key=lambda r: (r.id is None, r.id, r.doc_tokens, r.start)):
        assert len(r.ids) == r.length and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        if r.start == 0:
            got.append([])
        assert r.start == len(got[-1])
        got[-1] += r.ids
    assert sorted(got) == want
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64
    assert pack(docs.where("false")).count() == 0
    assert {r.ids for r in pack(docs, keep_ids=False).collect()} == {None}
