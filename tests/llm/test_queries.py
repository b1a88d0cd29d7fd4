"""Whole-table results, column by column, against plain Python; all texts and credentials are made up for the tests."""

import math
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from cartwheel.llm import queries


def digest(text):
    return sha256(text.encode()).hexdigest()


def made_up_texts():
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ka", "lo", "Mi", "né", "tu") for b in ("r", "nd", "st", "", "x9")]
    passage = " ".join(rng.choice(words) for _ in range(60))
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(5, 90))) for _ in range(30)]
    texts += [passage, passage, passage + " end", "so it goes: " + passage.replace(" ", ", "), None, "", " \t\n", "one two", "ONE\x0btwo"]
    texts += ['é password = "hunter22x" and token:abc, AKIA' + "Q7" * 9 + " " + "0123456789abcdef" * 2,
              "API_KEY='" + "ab12" * 8 + "' secret=short secret: longer-one", "word " * 5000]
    return texts, passage


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("made-up"))
    texts, passage = made_up_texts()
    docs = [(i * 7 + 3, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    items = [(10, passage), (9, "one TWO"), (8, None), (7, "?!"), (6, "not in any of the texts")]
    rng = np.random.default_rng(5)
    vectors = [(i, v, None if i % 5 == 0 else i % 3) for i, v in enumerate(rng.normal(0, 1, (90, 64)).astype(np.float32).tolist())]
    vectors += [(200, None, 1), (201, [math.nan] * 64, 1), (202, [None] * 64, None)]
    page = "<p>" + "x" * 200 + "</p>"
    pages = [(5, "u5", page), (4, "u4", page), (3, "u3", "short"), (2, "u2", "short"), (1, None, None), (6, "u6", "é" * 50), (7, "u7", "é" * 50)]
    for name, rows, schema in [
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("benchmark", items, "item_id long, text string"), ("pages", pages, "page_id long, url string, html string"),
            ("embeddings", vectors, "vec_id long, embedding array<float>, label int")]:
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, {d[0]: d[1] or "" for d in docs}, items, vectors, pages


def rows_by(frame, key):
    rows = frame.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_secrets(spark, made_up):
    folder, texts, *_ = made_up
    found = rows_by(queries.document_secrets(spark, folder), "doc_id")
    assert found.keys() == texts.keys()
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for i, text in texts.items():
        spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        counts = Counter(kind for _, kind, _ in spans)
        listed = [f"{('assign', 'access', 'hex')[kind]}:{start}:{end}" for start, kind, end in sorted(spans)]
        assert (found[i].n_assign, found[i].n_access, found[i].n_hex) == (counts[0], counts[1], counts[2])
        assert found[i].base_sha256 == digest(",".join(listed)) and set(listed) <= set(found[i].spans.split(",")) | {""}
    assert sum(r.n_assign for r in found.values()) >= 3


def test_text_scores(spark, made_up):
    folder, texts, *_ = made_up
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t)), None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i in texts if not held[i] for w in words[i])
    total = counts.total()
    found = rows_by(queries.text_scores(spark, folder), "doc_id")
    assert found.keys() == texts.keys()
    for i, r in found.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words[i]), sum(w in counts for w in words[i]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_archived_pages(spark, made_up):
    folder, *_, pages = made_up
    found = rows_by(queries.archived_pages(spark, folder), "page_id")
    payloads = {i: (html or "").encode() for i, _, html in pages}
    assert found.keys() == payloads.keys()
    for i, payload in payloads.items():
        first = min(j for j, other in payloads.items() if other == payload) if len(payload) >= 100 else i
        assert tuple(found[i])[:5] == (i, len(payload), sha256(payload).hexdigest(), "response" if first == i else "revisit",
                                       None if first == i else first)


def test_benchmark_passages(spark, made_up):
    folder, texts, items, *_ = made_up
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        for at in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[at:at + 13])].add(item)
    found = rows_by(queries.benchmark_passages(spark, folder), "doc_id")
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words, hit, seen = split(text), set(), set()
        for window, holders in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    seen |= holders
        assert tuple(found[i])[1:6] == (len(words), len(hit), len(seen), digest(",".join(sorted(map(str, seen)))),
                                        bool(hit) and 20 * len(hit) >= len(words))
    assert sum(r.contaminated for r in found.values()) >= 6


def test_near_duplicate_documents(spark, made_up):
    folder, texts, *_ = made_up
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[at:at + 4]) for at in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    found = rows_by(queries.near_duplicate_documents(spark, folder), "doc_id")
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(group)


@pytest.mark.parametrize("query, vocabulary, end", [(queries.packed_documents, "byte_bpe_50k", 1),
                                                    (queries.tightly_packed_documents, "word_bpe_49k", 0)])
def test_packed_documents(spark, made_up, query, vocabulary, end):
    folder, texts, *_ = made_up
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f"{vocabulary}.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in query(spark, folder).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for i, text in texts.items():
        ids, at = [*tokenizer.encode(text, add_special_tokens=False).ids, end], 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = ids[at:at + r.length]
            assert r.start == at and r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(part)}I", *part))
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= 2048


def nearest(points, entries):
    far = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return far.argmin(axis=1), far.min(axis=1)


def refine(points, entries, rounds):
    for _ in range(rounds):
        own, _ = nearest(points, entries)
        entries = np.array([points[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else e for c, e in enumerate(entries)])
    return entries, *nearest(points, entries)


def test_compressed_embeddings(spark, made_up):
    folder, _, _, vectors, _ = made_up
    points = np.floor(4096 * np.array([v for _, v, _ in vectors[:90]], np.float64)).astype(np.int64)
    parts = [refine(points[:, at:at + 8], points[:16, at:at + 8], 6) for at in range(0, 64, 8)]
    errors, of_label = sum(p[2] for p in parts), Counter()
    for (_, _, label), error in zip(vectors, errors.tolist()):
        of_label[label] += error
    books = digest(",".join(str(x) for p in parts for x in p[0].ravel().tolist()))
    assert {tuple(r)[:5] for r in queries.compressed_embeddings(spark, folder).collect()} == {
        (i, "".join(f"{p[1][i]:02x}" for p in parts), int(errors[i]), of_label[vectors[i][2]], books) for i in range(90)}


def test_clustered_embeddings(spark, made_up):
    folder, _, _, vectors, _ = made_up
    points = np.floor(256 * np.array([v for _, v, _ in vectors[:90]], np.float64)).astype(np.int64)
    starts = sorted(range(90), key=lambda i: digest(f"2:{i}"))[:40]
    centroids, own, far = refine(points, points[starts], 5)
    assert {tuple(r)[:6] for r in queries.clustered_embeddings(spark, folder).collect()} == {
        (i, int(own[i]), int(far[i]), int(far[own == own[i]].sum()), int(far.sum()), digest(",".join(map(str, centroids[own[i]].tolist()))))
        for i in range(90)}
