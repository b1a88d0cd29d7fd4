"""Credentials in texts: assignments and key formats, and strings too random to be words."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of spans in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "random")
#: A name that announces a secret, and the value given to it.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Strings long enough to tell random ones from words.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: UUIDs, MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests in hexadecimal, and the last three in base64 behind their name.
KNOWN = re.compile(r"(?i)(?<![0-9a-z])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
                   r"|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|sha-?256[-=/_][0-9a-z+/_-]{43}|sha-?384[-=/_][0-9a-z+/_-]{64}|sha-?512[-=/_][0-9a-z+/_-]{86})(?![0-9a-z])=*")
#: Strings of digits and signs alone.
NUMBER = re.compile(r"[0-9+/_=-]+")
#: Parts of such a string between signs that are long enough by themselves.
PART = re.compile(r"[A-Za-z0-9]{20,}")
#: Splits text into the pieces that the byte-pair vocabulary encodes one by one.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def vocabulary(folder: str | None = None) -> tiktoken.Encoding:
    """The byte-pair vocabulary in ``byte_bpe_50k.tiktoken``, from the folder named by ``TOKENIZER_DIR`` by default.

    Its added tokens, such as the end of a text, are listed in ``byte_bpe_50k.json``.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(f"{path}.json", encoding="utf-8") as described:
        text = described.read()
    at = text.index("[", text.index('"added_tokens"'))  # the rest of the file, the vocabulary again, takes much memory
    added = {token["content"]: token["id"] for token in json.JSONDecoder().raw_decode(text, at)[0]}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=added)


def find_secrets(text: str, encoding: tiktoken.Encoding, chars_per_token: float = 1.9) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of each secret in a text, by start and then kind.

    Besides the three known forms, a string of 20 or more characters is
    ``random`` if it takes more tokens than one for every ``chars_per_token``
    characters, unless it is a number.  Digests and UUIDs are cut out of it
    first.  Where what is left is readable enough, its parts between signs are
    judged one by one, so that a path or a name before a random part doesn't
    hide it.
    """
    def is_random(found: str) -> bool:
        return not NUMBER.fullmatch(found) and len(found) < chars_per_token * len(encoding.encode_ordinary(found))

    def unknown(start: int, stop: int) -> Iterator[re.Match]:
        for known in KNOWN.finditer(text, start, stop):
            yield from CANDIDATE.finditer(text, start, known.start())
            start = known.end()
        yield from CANDIDATE.finditer(text, start, stop)

    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    for m in (part for whole in CANDIDATE.finditer(text) for part in unknown(*whole.span())):
        if is_random(m[0]):
            spans.append(("random", *m.span()))
        else:
            spans += [("random", *part.span()) for part in PART.finditer(text, *m.span())
                      if part.span() != m.span() and is_random(part[0])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", chars_per_token: float = 1.9,
         tokenizers: str | None = None) -> DataFrame:
    """``id, spans`` of each document, each span with ``kind``, ``start`` and ``stop`` in code points.

    Null and empty texts have no spans; repeated rows are returned as often as they occur.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary(tokenizers)
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "stop"), s)) for s in
                      find_secrets(x.as_py() or "", encoding, chars_per_token)] for x in batch.column(1)]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["id", "spans"])

    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text))
            .mapInArrow(run, "id long, spans array<struct<kind: string, start: long, stop: long>>"))


def redactor(mark: str = "[secret]", chars_per_token: float = 1.9, tokenizers: str | None = None) -> Callable:
    """A column function that puts ``mark`` in place of each secret; a null text stays null."""
    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        encoding = vocabulary(tokenizers)

        def clean(text: str | None) -> str | None:
            parts, at = [], 0
            for _, start, stop in find_secrets(text or "", encoding, chars_per_token):
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, stop)
            return "".join([*parts, text[at:]]) if parts else text

        return texts.map(clean)

    return redact
