"""Language of a text by cross-parsing it against labelled texts held in suffix automata."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

UNKNOWN = "und"


def lower_words(text: str) -> list[str]:
    """The lower-cased letters of each word of a text."""
    found = ["".join(filter(str.isalpha, w)) if not w.isalpha() else w for w in text.lower().split()]
    return [w for w in found if w]


class SuffixAutomaton:
    """Automaton that accepts every substring of a reference text, one transition per character."""

    def __init__(self, text: str):
        steps: list[dict] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            state, at = len(steps), last
            steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and c not in steps[at]:
                steps[at][c] = state
                at = link[at]
            if at >= 0:
                to = steps[at][c]
                if length[at] + 1 == length[to]:
                    link[state] = to
                else:
                    copy = len(steps)
                    steps.append(dict(steps[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    while at >= 0 and steps[at].get(c) == to:
                        steps[at][c] = copy
                        at = link[at]
                    link[to] = link[state] = copy
            last = state
        for row in steps:
            for c, to in row.items():
                row[c] = steps[to]
        self.start, self.bits = steps[0], math.log2(max(256, len(text)))  # a phrase costs a byte at least

    def phrases(self, text: str) -> int:
        """Number of pieces when the longest match with the reference is cut off again and again."""
        start = state = self.start
        count = 0
        for c in text:
            if (to := state.get(c)) is None:
                count += state is not start
                if (to := start.get(c)) is None:  # a character that the reference lacks is a piece
                    count += 1
                    to = start
            state = to
        return count + (state is not start)


class LanguageModel(dict):
    """Cost of each word in each language, worked out when it is first seen.

    A phrase never crosses a word's start, so that a text costs as much as its
    words do.  The cost is the number of phrases times the bits that name a
    place in the reference.
    """

    def __init__(self, texts: dict[str, str], limit: int = 200_000):
        self.texts, self.names, self.limit = texts, sorted(texts), limit
        self.automata = [SuffixAutomaton(texts[name]) for name in self.names]

    def __missing__(self, word: str) -> tuple[float, ...] | None:
        letters = lower_words(word)
        cost = tuple(sum(a.phrases(f" {w} ") * a.bits for w in letters) for a in self.automata) if letters else None
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[word] = cost
        return cost

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the cheapest parse, and how far it is ahead of the next one, from 0 to 1."""
        counts: dict[str, int] = defaultdict(int)
        for word in (text or "").split():
            counts[word] += 1
        costs = [(cost, n) for word, n in counts.items() if (cost := self[word])]
        if not costs or not self.names:
            return UNKNOWN, 0.0
        total = sorted((sum(c[i] * n for c, n in costs), name) for i, name in enumerate(self.names))
        return total[0][1], 1.0 if len(total) == 1 else 1 - total[0][0] / total[1][0]


@lru_cache(maxsize=1)
def _model_of(texts: tuple[tuple[str, str], ...]) -> LanguageModel:
    """The model of these references, made once in each Python process."""
    return LanguageModel(dict(texts))


def fit(docs: DataFrame, sample_docs: int = 400, sample_chars: int = 30_000, key: str = "doc_id", text: str = "text",
        lang: str = "lang") -> LanguageModel:
    """References for each labelled language from at most ``sample_docs`` of its documents.

    The ids of a language are dealt out to ``sample_docs`` parts by a hash, and
    the smallest hash of each part is chosen, so that every task passes on one
    row per part at most.  Labels can be wrong and texts mixed.  A first model is
    made of one half of each language's sample; from the other half, texts that
    it takes for the labelled language by the widest margins are joined, up to
    ``sample_chars`` characters for each language.  A language of which no text
    is chosen so, as when it has a single one, is known by all of its sample.
    """
    named = docs.where(F.col(lang).isNotNull() & F.col(key).isNotNull()).select(
        F.col(lang).alias("lang"), F.struct(F.xxhash64(key).alias("hash"), F.col(key).alias("id")).alias("row"))
    chosen = (named.groupBy("lang", F.pmod("row.hash", F.lit(sample_docs)).alias("rank"))
              .agg(F.min("row").alias("row")).select("lang", "rank", "row.id"))
    rows = (docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
            .where(F.col("text").isNotNull())
            .select("lang", "rank", F.substring("text", 1, 2 * sample_chars).alias("text")).collect())
    rows.sort(key=lambda r: (r.lang, r.rank, r.text))
    first = LanguageModel(_references([r for r in rows if r.rank % 2], sample_chars // 4))
    sure = []
    for row in rows:
        name, margin = first.predict(row.text)
        if name == row.lang and row.rank % 2 == 0:
            sure.append((-margin, row))
    sure.sort(key=lambda s: s[0])
    chosen_texts = _references([r for _, r in sure], sample_chars)
    return LanguageModel(chosen_texts | _references([r for r in rows if r.lang not in chosen_texts], sample_chars))


def _references(rows: list[Row], chars: int) -> dict[str, str]:
    """A text of the rows' words for each language, all of about the same length."""
    texts: dict[str, str] = defaultdict(str)
    for row in rows:
        if len(texts[row.lang]) < chars:
            texts[row.lang] += " " + " ".join(lower_words(row.text)) + " "
    return {name: text[:chars] for name, text in texts.items() if text.strip()}


def identify(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, lang, score`` of each document; ``und`` with score 0 where the text is null or has no letter."""
    texts = tuple(sorted(model.texts.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _model_of(texts)
        for batch in batches:
            found = [known.predict(x.as_py()) for x in batch.column(1)]
            lang, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64())],
                                             ["id", "lang", "score"])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text)).mapInArrow(run, "id long, lang string, score double")
