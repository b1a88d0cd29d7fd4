"""Texts scored by a nested hierarchical Pitman-Yor language model.

Words are the dishes of one restaurant whose new tables are served by a model
of spelling: bytes given the two before them, where each context's restaurant
shares its parent, the restaurant of the nearest byte, with 255 others.  The
words' restaurant in turn is the parent of one restaurant for each of the
commonest words, which serves what follows until the next of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import stored, utf8

#: Ends each word's spelling and fills the contexts before it; no word holds it.
GAP = 32
#: The token behind the last word of a text.
END = b""


def tokens(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, A-Z lower-cased and split at ASCII white space, and the end."""
    return [*text.lower().split(), END]


def byte_contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the words and of the gap behind each: itself below its two predecessors; and where words start."""
    line = np.frombuffer(b"  " + b" ".join(words) + b" ", np.uint8).astype(np.int32)
    line, before, earlier = line[2:], line[1:-1], line[:-2]
    starts = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])[:-1])).astype(np.int64)
    return np.where(before == GAP, GAP, earlier) << 16 | before << 8 | line, starts


#: Discount of the sampled restaurants.  At a half, the seatings of n customers at t tables have a closed count.
HALF = 0.5


def log_factorial(n: np.ndarray) -> np.ndarray:
    """Natural logarithm of ``n!`` by Stirling's series, to about 5e-6."""
    z = n + 2.0
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - np.log(n + 1.0)


class Seating:
    """Numbers of tables in many restaurants, sampled with who sits where summed out.

    ``customers[r, w]`` people eat dish ``w`` in restaurant ``r``; ``base`` is
    the parent's probability of each dish.  With a gamma-distributed ``pull``
    drawn for each restaurant, its dishes no longer depend on each other: dish
    ``w`` has ``t`` tables with a probability proportional to
    ``(2 * pull * base[w])**t * (2n - t - 1)! / ((t - 1)! * (n - t)!)``.  One
    sweep therefore seats all customers anew, however many there are.
    """

    def __init__(self, customers: np.ndarray, base: np.ndarray, strength: float, rng: np.random.Generator):
        self.room, self.dish = np.nonzero(customers)
        self.customers, self.n = customers, customers[self.room, self.dish].astype(np.float64)
        self.strength, self.rng = strength, rng
        low, high = np.zeros(len(customers)), strength / HALF + customers.sum(axis=1)
        for _ in range(50):  # the pull that agrees with the tables it leads to
            pull = (low + high) / 2
            more = strength / HALF + self._in_rooms(self._likeliest(pull, base)) > pull
            low, high = np.where(more, pull, low), np.where(more, high, pull)
        self.count = np.clip(np.rint(self._likeliest(high, base)), 1, self.n)

    def _in_rooms(self, count: np.ndarray) -> np.ndarray:
        return np.bincount(self.room, count, len(self.customers))

    def _likeliest(self, pull: np.ndarray, base: np.ndarray) -> np.ndarray:
        """Number of tables of each dish at which one more is as likely as not."""
        twice = 2 * pull[self.room] * base[self.dish]
        half = (2 * self.n - 1 + twice) / 2
        return twice * self.n / (half + np.sqrt(np.maximum(half**2 - twice * self.n, 0)))

    def tables(self) -> np.ndarray:
        found = np.zeros(self.customers.shape)
        found[self.room, self.dish] = self.count
        return found

    def sweep(self, base: np.ndarray) -> None:
        """Gibbs step: draw each restaurant's pull, then each dish's tables by a Poisson proposal that is taken or left."""
        pull = self.rng.gamma(self.strength / HALF + self._in_rooms(self.count))
        middle = self._likeliest(pull, base)
        new = 1.0 + self.rng.poisson(middle)
        fits = new <= self.n
        new = np.where(fits, new, self.count)

        def weight(count: np.ndarray) -> np.ndarray:
            return ((count - 1) * np.log(2 * pull[self.room] * base[self.dish] / middle)
                    + log_factorial(2 * self.n - count - 1) - log_factorial(self.n - count))

        taken = fits & (np.log(self.rng.random(len(new))) < weight(new) - weight(self.count))
        self.count = np.where(taken, new, self.count)

    def predictive(self, base: np.ndarray) -> np.ndarray:
        """Probability of each dish for the next customer of each restaurant."""
        tables, total = self.tables(), self.customers.sum(axis=1, keepdims=True) + self.strength
        fresh = (self.strength + HALF * tables.sum(axis=1, keepdims=True)) / total
        return (self.customers - HALF * tables) / total + fresh * base


def sample_contexts(customers: np.ndarray, root: np.ndarray, strength: float, samples: int, sweeps: int,
                    seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Predictive probabilities of restaurants and of their parent, averaged over ``samples`` seatings.

    The parent's customers are its children's tables, and its own new dishes
    come from ``root``.
    """
    rng = np.random.default_rng(seed)
    parent = Seating((customers > 0).sum(axis=0, keepdims=True), root, strength, rng).predictive(root)[0]
    rooms = Seating(customers, parent, strength, rng)
    total, above = np.zeros(customers.shape), np.zeros(len(root))
    for _ in range(samples):
        for _ in range(sweeps):
            rooms.sweep(parent)
        upper = Seating(rooms.tables().sum(axis=0, keepdims=True).astype(np.int64), root, strength, rng)
        for _ in range(sweeps):
            upper.sweep(root)
        parent = upper.predictive(root)[0]
        total += rooms.predictive(parent)
        above += parent
    return total / samples, above / samples


class Lexicon:
    """Places of frequent words, the end first, and the dishes and contexts of tokens.

    The first ``top`` words are dishes of their own in the restaurants of the
    contexts; all others share one dish for each two bytes they start with.
    The ``contexts`` commonest words are contexts, and 0 stands for none so far.
    """

    def __init__(self, words: list[bytes], top: int, contexts: int):
        self.words, self.top, self.contexts = words, min(top, len(words)), contexts
        self.index = dict(zip(words, range(len(words))))
        self.dishes = np.where(np.arange(len(words)) < top, np.arange(len(words)), self.top + self.prefixes(words))
        self.n_dishes = self.top + (1 << 16)

    @staticmethod
    def prefixes(words: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join([(w + b"  ")[:2] for w in words]), ">u2").astype(np.int64)

    def place(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index (-1 if not frequent), context and dish of each token of a text."""
        index = np.fromiter(map(self.index.get, found, repeat(-1)), np.int64, len(found))
        marks = np.where((index > 0) & (index <= self.contexts), np.arange(len(found)), -1)
        last = np.concatenate(([-1], np.maximum.accumulate(marks)[:-1]))
        other = np.flatnonzero(index < 0)
        dishes = self.dishes[index]
        dishes[other] = self.top + self.prefixes([found[i] for i in other])
        return index, np.where(last >= 0, index[last], 0), dishes


@dataclass
class LanguageModel:
    """What the training texts say about words, their spelling and their contexts.

    ``counts`` has each word's count (``word, n``).  ``spelling`` has log10
    probabilities of bytes by context, ``n`` the counts of the lexicon's words
    and ``shift`` how much, in log10, each context changes each dish's probability.
    """

    counts: DataFrame
    n_tokens: int
    n_words: int
    discount: float
    strength: float
    spelling: np.ndarray
    lexicon: Lexicon
    n: np.ndarray
    shift: np.ndarray | None = None

    @property
    def all(self) -> float:
        return self.n_tokens + self.strength

    @property
    def fresh(self) -> float:
        return self.strength + self.discount * self.n_words

    def word_probabilities(self) -> np.ndarray:
        """Context-free probability of each of the lexicon's words."""
        return (np.maximum(0, self.n - self.discount) + self.fresh * 10 ** spelled(self.spelling, self.lexicon.words)) / self.all


def spelled(spelling: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Log10 probability of each word's spelling."""
    codes, starts = byte_contexts(words)
    return np.add.reduceat(spelling[codes].astype(np.float64), starts)


def count_words(docs: DataFrame, text: str, flush: int = 300_000) -> DataFrame:
    """How often each token occurs in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for data in utf8(batch.column(0)):
                counts.update(tokens(data))
                if len(counts) >= flush:
                    yield out()
                    counts.clear()
        yield out()

    return docs.select(text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_bytes(words: DataFrame) -> DataFrame:
    """How many different words have each byte behind each two: ``code, n``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << 24, np.int32)
        for batch in batches:
            if batch.num_rows:
                np.add.at(counts, byte_contexts(batch.column(0).to_pylist())[0], 1)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found].astype(np.int64))], ["code", "n"])

    return words.select("word").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> tuple[list[bytes], np.ndarray]:
    """The end and at most ``most`` other words, the commonest first, with their counts."""
    known = counts.where((F.length("word") <= 64) & (F.length("word") > 0))
    sizes = known.groupBy(F.floor(F.log2("n")).cast("int").alias("power")).count().orderBy(F.desc("power")).collect()
    least, held = 62, 0
    for power, n in sizes:
        if (held := held + n) > most:
            break
        least = power
    rows = sorted(known.where(F.col("n") >= (1 << least)).collect(), key=lambda r: (-r.n, r.word))
    end = counts.where(F.length("word") == 0).first()
    return [END, *[bytes(r.word) for r in rows]], np.array([end.n if end else 0, *[r.n for r in rows]], np.float64)


def count_contexts(docs: DataFrame, text: str, lexicon: Lexicon) -> DataFrame:
    """How often each dish follows in each context: ``context, dish, n``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros((known.contexts + 1) * known.n_dishes, np.int32)
        for batch in batches:
            for data in utf8(batch.column(0)):
                _, context, dish = known.place(tokens(data))
                np.add.at(counts, context * known.n_dishes + dish, 1)
        found = np.flatnonzero(counts)
        for at in range(0, len(found), 1 << 16):
            part = found[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array((part // known.n_dishes).astype(np.int32)),
                                              pa.array((part % known.n_dishes).astype(np.int32)),
                                              pa.array(counts[part].astype(np.int64))], ["context", "dish", "n"])

    return (docs.select(text).mapInArrow(run, "context int, dish int, n long")
            .groupBy("context", "dish").agg(F.sum("n").alias("n")))


def dish_probabilities(model: LanguageModel) -> np.ndarray:
    """Context-free probability of each dish; that of a shared one is what all words of its two bytes have together."""
    lexicon, top = model.lexicon, model.lexicon.top
    own = model.word_probabilities()[:top]
    rows = (model.counts.where(F.length("word") > 0).groupBy(F.substring("word", 1, 2).alias("start"))
            .agg(F.sum(F.col("n") - model.discount).alias("n")).collect())
    spelling = 10.0 ** model.spelling.reshape(256, 256, 256)
    shared = model.fresh * (spelling[GAP, GAP][:, None] * spelling[GAP]).ravel()
    shared[GAP << 8:(GAP + 1) << 8] = 0  # no word starts with a gap
    np.add.at(shared, Lexicon.prefixes([bytes(r.start) for r in rows]), [r.n for r in rows])
    shared /= model.all
    np.subtract.at(shared, Lexicon.prefixes(lexicon.words[1:top]), own[1:])
    return np.concatenate([own, np.maximum(shared, 1e-15)])


def fit(docs: DataFrame, text: str = "text", strength: float = 1.0, samples: int = 8, sweeps: int = 10,
        common: int = 200_000, top: int = 20_000, contexts: int = 64) -> LanguageModel:
    """Learn from all texts.

    Each word keeps one table in the words' restaurant, so that the spelling
    is learned from every different word once.  The restaurants of bytes and
    of contexts are sampled in Spark, one group for each nearest byte or
    context; what they return is at most 256 x 257 lists of 256 probabilities
    and ``contexts + 1`` lists of ``top + 65536``.  The lexicon holds at most
    ``common`` words and the end.
    """
    counts = stored(count_words(docs, text), "word-counts")
    total, words, once, twice = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    discount = min(0.95, max(0.05, (once or 0) / max(1, (once or 0) + 2 * (twice or 0))))
    grams = stored(count_bytes(counts), "spelling").select(
        F.shiftright("code", 16).cast("int").alias("far"), F.shiftright("code", 8).bitwiseAND(255).cast("int").alias("near"),
        F.col("code").bitwiseAND(255).cast("int").alias("byte"), "n")
    root = np.zeros((1, 256), np.int64)
    for byte, n in grams.groupBy("byte").agg(F.count_distinct("near")).collect():
        root[0, byte] = n
    uniform = np.full(256, 1 / 256)
    any_byte = Seating(root, uniform, strength, np.random.default_rng(0)).predictive(uniform)[0]

    def sample(group: pd.DataFrame) -> pd.DataFrame:
        far, room = np.unique(group["far"], return_inverse=True)
        customers = np.zeros((len(far), 256), np.int64)
        customers[room, group["byte"]] = group["n"]
        near = int(group["near"].iloc[0])
        each, above = sample_contexts(customers, any_byte, strength, samples, sweeps, seed=near)
        return pd.DataFrame({"far": [*far, -1], "near": near, "p": [row.tobytes() for row in (*each, above)]})

    spelling = np.tile(any_byte, (256, 256, 1))
    rows = grams.groupBy("near").applyInPandas(sample, "far int, near int, p binary").collect()
    for r in sorted(rows, key=lambda r: r.far):  # a parent first, for the contexts that it hasn't seen
        spelling[r.far if r.far >= 0 else slice(None), r.near] = np.frombuffer(r.p)
    names, n = frequent_words(counts, common)
    model = LanguageModel(counts, total or 0, words, discount, strength, np.log10(spelling).astype(np.float32).ravel(),
                          Lexicon(names, top, contexts), n)
    parent = dish_probabilities(model)
    given = docs.sparkSession.sparkContext.broadcast(parent)

    def sample_context(group: pd.DataFrame) -> pd.DataFrame:
        base, context = given.value, int(group["context"].iloc[0])
        customers = np.zeros((1, len(base)), np.int64)
        customers[0, group["dish"]] = group["n"]
        rooms = Seating(customers, base, strength, np.random.default_rng(context))
        total = np.zeros(len(base))
        for _ in range(samples):
            for _ in range(sweeps):
                rooms.sweep(base)
            total += rooms.predictive(base)[0]
        return pd.DataFrame({"context": context, "shift": [np.log10(total / samples / base).astype(np.float32).tobytes()]})

    model.shift = np.zeros((contexts + 1, len(parent)), np.float32)
    for r in (count_contexts(docs, text, model.lexicon).groupBy("context")
              .applyInPandas(sample_context, "context int, shift binary").collect()):
        model.shift[r.context] = np.frombuffer(r.shift, np.float32)
    return model


def score(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_tokens, n_known, base_score, score, perplexity`` of each document.

    ``score`` is the model's log10 probability of all tokens, ``base_score``
    that of single words with 0.1 added to each count, and ``n_known`` counts
    tokens that the training texts have.  The lexicon is sent to all tasks;
    all other words are looked up by a join, one row for each of a document's
    different words.  A null text is an
    empty one, of which only the end is scored.  Repeated rows are scored one
    by one.
    """
    smoothed, fresh, all_words = model.n_tokens + 0.1 * (model.n_words + 1), model.fresh, model.all
    known = docs.sparkSession.sparkContext.broadcast(
        (model.lexicon, model.n > 0, np.log10((model.n + 0.1) / smoothed), np.log10(model.word_probabilities()),
         model.spelling, model.shift))
    schema = "row long, id long, word binary, n long, spelled double, n_known long, base double, score double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, trained, base, own, spelling, shift = known.value
        for batch in batches:
            rows: list[tuple] = []
            rare: list[bytes] = []
            times: list[int] = []
            of_row: list[int] = []
            for i, data in enumerate(utf8(batch.column(2))):
                found = tokens(data)
                places, context, dish = lexicon.place(found)
                other = Counter([found[j] for j in np.flatnonzero(places < 0)])
                places = places[places >= 0]
                rows.append((len(found), int(trained[places].sum()), base[places].sum(),
                             own[places].sum() + shift[context, dish].sum(dtype=np.float64)))
                rare += other.keys()
                times += other.values()
                of_row += repeat(i, len(other))
            row, ids = batch.column(0), batch.column(1)
            # No word holds a space: these keys match nothing and are spread over all tasks.
            keys = pa.array([b" %d" % r for r in row.to_pylist()], pa.binary())
            size, seen, plain, modelled = map(pa.array, zip(*rows)) if rows else (pa.array([], pa.int64()),) * 4
            nothing = pa.nulls(len(rows), pa.float64())
            columns = [c.split()[0] for c in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([row, ids, keys, size, nothing, seen.cast(pa.int64()),
                                              plain.cast(pa.float64()), modelled.cast(pa.float64())], columns)
            if rare:
                take, none = pa.array(of_row), pa.nulls(len(rare), pa.float64())
                yield pa.RecordBatch.from_arrays([row.take(take), ids.take(take), pa.array(rare, pa.binary()), pa.array(times),
                                                  pa.array(spelled(spelling, rare)), none.cast(pa.int64()), none, none], columns)

    each = (docs.select(F.monotonically_increasing_id(), F.col(key).cast("long"), F.col(text)).mapInArrow(run, schema)
            .join(model.counts.withColumnRenamed("n", "count"), "word", "left"))
    count = F.coalesce("count", F.lit(0))
    unseen = F.log10(F.lit(fresh / all_words)) + F.col("spelled")
    seen = F.log10((count - model.discount + fresh * F.pow(F.lit(10.0), "spelled")) / all_words)
    word = F.col("spelled").isNotNull()
    return (each.select(
        "row", "id", F.when(~word, F.col("n")).otherwise(0).alias("n_tokens"),
        F.when(word, F.when(count > 0, F.col("n")).otherwise(0)).otherwise(F.col("n_known")).alias("n_known"),
        F.when(word, F.col("n") * F.log10((count + 0.1) / smoothed)).otherwise(F.col("base")).alias("base_score"),
        F.when(word, F.col("n") * F.when(count > 0, seen).otherwise(unseen)).otherwise(F.col("score")).alias("score"))
        .groupBy("row", "id").agg(*[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")])
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))).drop("row"))
