"""Toxicity by a support vector machine on a subsequence string kernel.

Two words are similar if they share subsequences of three letters; letters in between
lower a subsequence's weight but do not break it, so ``idxiot`` and ``i.d.i.o.t`` stay
close to ``idiot``. Letters that stand alone in a row are read as one word, and digits
beside letters as the letters that they resemble. Landmark words span the Nystroem feature space in which the machine
is trained on the words of labelled documents. Its decision value is a weighted sum over
subsequences, so the trained machine is kept as one table of weights and scores any word
by lookups. A document is judged twice: by its worst passage, so that an insult counts the
same in a text of any length, and by the most toxic fiftieth of all its different words,
so that many weaker signs add up. For each a logistic curve, fitted on labelled documents
that the words were not taken from, turns the mean of the deciding words into a score; the
higher one counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.language_id import held_out
from shopflow.llm.storage import read_table, stored
from shopflow.session import ship_package

#: Labelled documents that the model is fitted on, the first by a hash of their id.
SAMPLE_DOCS = 12_000
#: Words that the machine is trained on: those most tied to toxic documents, and others.
TIED_WORDS, OTHER_WORDS, LANDMARKS = 1_500, 4_000, 768
#: Share of a document's different words that decides, and the least number of them.
DECIDING_SHARE, LEAST_DECIDING = 0.02, 2
#: Passages begin every so many words and are twice as long; so many different words decide in each.
PASSAGE_STEP, PASSAGE_DECIDING = 50, 3
GAP_DECAY = 0.7
LETTERS = 64
#: Longer words are read in overlapping stretches of this many letters.
STRETCH = 24
SHORTEST = 3
COST = 1.0
NOT_LETTERS = re.compile(r"[^\w\s]|[\d_]")
#: Digits between letters, and one at the start of a word, stand for letters that they resemble.
RESEMBLING = str.maketrans("013457", "oieast")
RESPELLED = re.compile(r"(?:[013457](?<=[^\W\d_].)[013457]*+|[013457](?<!\w.))(?=[^\W\d_])")


def words_of(text: str) -> list[str]:
    """Lower-case words, without whatever is no letter; ``i d i o t`` and ``1d10t`` as one word, long ones in overlapping stretches."""
    words, single = [], ""
    text = RESPELLED.sub(lambda m: m[0].translate(RESEMBLING), text.lower())

    def add(word: str) -> None:
        if len(word) <= STRETCH:
            words.append(word)
        else:
            words.extend(word[i:i + STRETCH] for i in range(0, len(word) - STRETCH // 2, STRETCH // 2))

    for word in NOT_LETTERS.sub("", text).split():
        if len(word) == 1:
            single += word
            continue
        if single:
            add(single)
            single = ""
        add(word)
    if single:
        add(single)
    return words


@lru_cache(maxsize=STRETCH)
def _subsequences(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the three letters of each subsequence of ``n`` letters, and their weights (norm 1)."""
    at = np.array(list(combinations(range(n), 3)))
    weights = GAP_DECAY ** (at[:, 2] - at[:, 0] + 1.0)
    return at, weights / np.sqrt((weights ** 2).sum())


@dataclass
class ToxicityModel:
    """Weights by subsequence, and middle and slope of the logistic curves for passages and whole texts."""

    alphabet: dict[str, int]
    weights: np.ndarray
    bias: float = 0.0
    curves: list[tuple[float, float]] = field(default_factory=lambda: [(0.0, 1.0), (0.0, 1.0)])

    def codes(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the subsequences of words of one length, and their weights."""
        at, weights = _subsequences(len(words[0]))
        letters = np.array([[self.alphabet.get(c, 0) for c in w] for w in words])
        return (letters[:, at[:, 0]] * LETTERS + letters[:, at[:, 1]]) * LETTERS + letters[:, at[:, 2]], weights

    def values(self, words: list[str]) -> np.ndarray:
        """The weighted sum over each word's subsequences."""
        out = np.zeros(len(words))
        lengths = np.array([len(w) for w in words])
        for n in np.unique(lengths[lengths >= SHORTEST]):
            of_n = np.flatnonzero(lengths == n)
            for part in np.array_split(of_n, len(of_n) // 2000 + 1):
                codes, weights = self.codes([words[i] for i in part])
                out[part] = self.weights[codes] @ weights
        return out

    def most_toxic(self, texts: list[str]) -> list[list[float]]:
        """For each text the mean value of the most toxic words in its worst passage, and in all of it."""
        found = [words_of(t) for t in texts]
        words = sorted({w for f in found for w in f if len(w) >= SHORTEST})
        values = self.values(words) + self.bias
        order = np.argsort(values, kind="stable")
        # Words are ranked by value from 1; 0 stands for a missing word, of value -1.
        rank = {words[i]: place for place, i in enumerate(order.tolist(), 1)}
        value = [-1.0, *values[order].tolist()]

        def mean_of_highest(ranks: set[int], n: int) -> float:
            top = sorted(ranks)[-n:]
            return (sum(value[r] for r in top) - (n - len(top))) / n

        means = []
        for own in found:
            ranks = [rank.get(w, 0) for w in own]
            steps = [sorted(set(ranks[i:i + PASSAGE_STEP]))[-PASSAGE_DECIDING:]
                     for i in range(0, len(ranks), PASSAGE_STEP)] or [[]]
            worst = max(mean_of_highest({*step, *after}, PASSAGE_DECIDING) for step, after in zip(steps, [*steps[1:], []]))
            known = set(ranks) - {0}
            means.append([worst, mean_of_highest(known, max(LEAST_DECIDING, ceil(DECIDING_SHARE * len(known))))])
        return means


def fit_words(words: list[str], toxic: np.ndarray, clean: np.ndarray) -> ToxicityModel:
    """Train the machine on words seen in ``toxic`` and ``clean`` documents of each kind.

    The first words serve as landmarks, so the most telling should come first.
    """
    letters, counts = np.unique(list("".join(words)), return_counts=True)
    alphabet = {str(c): i + 1 for i, c in enumerate(letters[np.argsort(-counts, kind="stable")[:LETTERS - 1]])}
    model = ToxicityModel(alphabet, np.zeros(LETTERS ** 3))
    step = max(1, 2 * len(words) // LANDMARKS)
    landmarks = list(dict.fromkeys(words[:LANDMARKS // 2] + words[LANDMARKS // 2::step]))[:LANDMARKS]
    maps = []
    kernel = np.empty((len(words), len(landmarks)))
    for j, word in enumerate(landmarks):
        codes, weights = model.codes([word])
        maps.append((codes[0], weights))
        model.weights[:] = 0
        np.add.at(model.weights, codes[0], weights)
        kernel[:, j] = model.values(words)
    place = {w: i for i, w in enumerate(words)}
    size, axes = np.linalg.eigh(kernel[[place[w] for w in landmarks]])
    to_features = axes[:, size > 1e-6] / np.sqrt(size[size > 1e-6])
    rows = np.column_stack([kernel @ to_features, np.ones(len(words))])

    # Squared hinge loss, by Newton steps; each word counts on both sides, as often as it was seen there.
    rows, side = np.vstack([rows, rows]), np.repeat([1.0, -1.0], len(words))
    seen = np.concatenate([toxic, clean]) / max(1, toxic.sum() + clean.sum()) * len(words)
    plane = np.zeros(rows.shape[1])
    for _ in range(30):
        short = 1 - side * (rows @ plane)
        use = short > 0
        pull = rows[use].T @ (seen[use] * side[use] * short[use])
        curve = np.eye(len(plane)) + 2 * COST * (rows[use].T * seen[use]) @ rows[use]
        move = np.linalg.solve(curve, plane - 2 * COST * pull)
        plane -= move
        if np.abs(move).max() < 1e-6:
            break
    model.weights[:] = 0
    for (codes, weights), strength in zip(maps, to_features @ plane[:-1]):
        np.add.at(model.weights, codes, strength * weights)
    model.bias = float(plane[-1])
    return model


def fit_curve(values: np.ndarray, toxic: np.ndarray, marked: np.ndarray | bool = False) -> tuple[float, float]:
    """Middle and slope of the logistic curve: the cut with the fewest errors, halfway to its neighbours.

    Texts that another curve has ``marked`` as toxic stay so; they only decide between cuts that are equal otherwise.
    """
    if not toxic.any() or toxic.all():
        return (float(values.max(initial=0.0)) + 1.0, 4.0) if not toxic.any() else (float(values.min()) - 1.0, 4.0)
    order = np.argsort(values, kind="stable")
    ranked, is_toxic = values[order], toxic[order]
    cost = np.where(np.broadcast_to(marked, values.shape)[order], 1, len(values) + 1)
    missed, wrong = np.cumsum(is_toxic * cost), np.cumsum((~is_toxic * cost)[::-1])[::-1]
    errors = np.concatenate([[0], missed]) + np.concatenate([wrong, [0]])
    ends = np.concatenate([[ranked[0] - 1], ranked, [ranked[-1] + 1]])
    middles = (ends[:-1] + ends[1:]) / 2
    best = np.flatnonzero(errors == errors.min())
    cut = middles[best[np.argmax((ends[1:] - ends[:-1])[best])]]
    apart = values[toxic].mean() - values[~toxic].mean()
    return float(cut), float(8 / max(apart, 0.1))


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit a model on ``docs`` and ``labels`` (``doc_id``, ``toxic``); None if no labelled text is toxic.

    Labels that are NULL are left out. The model sees texts only.
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = stored(labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
                    .select(F.col("doc_id").alias("chosen_id"), (F.col("toxic") > 0).alias("is_toxic"),
                            F.xxhash64("doc_id").alias("draw"))
                    .orderBy("draw", "chosen_id").limit(SAMPLE_DOCS))
    sample = stored(docs.select("doc_id", "text").filter(F.col("text").isNotNull())
                    .join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
                    .select("text", "is_toxic", (F.pmod(F.hash("draw"), F.lit(3)) == 0).alias("for_curve")))

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted({w for w in words_of(t) if len(w) >= SHORTEST}))

    def count(kind: str) -> F.Column:
        return F.sum(F.col(kind).cast("double"))

    word_docs = sample.filter(~F.col("for_curve"))
    totals = word_docs.agg(count("is_toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not totals["toxic"]:
        return None
    toxic_share = F.col("toxic") / totals["toxic"]
    clean_share = F.col("clean") / max(1, totals["all"] - totals["toxic"])
    seen = stored(word_docs.select(F.explode(distinct_words("text")).alias("word"), "is_toxic")
                  .groupBy("word").agg(count("is_toxic").alias("toxic"), F.count("*").cast("double").alias("n"))
                  .filter("n > 1").withColumn("clean", F.col("n") - F.col("toxic"))
                  .withColumn("tie", toxic_share - clean_share))
    tied = seen.orderBy(F.desc("tie"), "word").limit(TIED_WORDS).toPandas()
    others = seen.orderBy(F.xxhash64("word"), "word").limit(OTHER_WORDS).toPandas()
    words = pd.concat([tied, others]).drop_duplicates("word")
    if words.empty:
        return None
    model = fit_words(words["word"].tolist(), words["toxic"].to_numpy(), words["clean"].to_numpy())

    curve = most_toxic_words(sample.filter("for_curve"), model, "is_toxic").toPandas()
    toxic = curve["is_toxic"].to_numpy(bool)
    in_passage, in_all = np.array(curve["value"].tolist(), dtype=float).reshape(-1, 2).T
    of_all = fit_curve(in_all, toxic)
    model.curves = [fit_curve(in_passage, toxic, in_all > of_all[0]), of_all]
    return model


def most_toxic_words(docs: DataFrame, model: ToxicityModel, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` with ``value``, what :meth:`ToxicityModel.most_toxic` finds in each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def value_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values: list[list[float]] = []
            for at in range(0, len(texts), 500):
                values += shared.value.most_toxic(texts.iloc[at:at + 500].tolist())
            yield pd.Series(values, dtype="object")

    return docs.select(*columns, value_of(F.coalesce(F.col("text"), F.lit(""))).alias("value"))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) of every document.

    NULL and empty texts score like texts without a toxic word. Without a model, which
    means that no labelled text was toxic, all score 0. Other columns are ignored.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    ship_package(docs.sparkSession)
    scores = [1 / (1 + F.exp(-F.lit(slope) * (F.col("value")[i] - F.lit(middle))))
              for i, (middle, slope) in enumerate(model.curves)]
    return (most_toxic_words(docs, model, "doc_id").select("doc_id", F.greatest(*scores).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the toxicity of all ``documents``, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(5, 0))
    return (score_toxicity(docs, learn(docs, labels))
            .select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted"))
