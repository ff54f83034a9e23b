"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order. A document goes to
the language whose profile is closest to its own list by out-of-place distance: the
sum, over the document's n-grams, of how far each stands from its place in the profile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.storage import broadcast_below, read_table, stored
from shopflow.session import ship_package

#: N-grams in a profile and in a document's list; also the penalty for one that a profile lacks.
PROFILE_SIZE = 400
#: Labelled documents per language that its profile is learnt from, the first by a hash of their id.
DOCS_PER_LANGUAGE = 1000
UNKNOWN = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one to three letters in a text, as numbers, and how often each occurs.

    Case is ignored; whatever stands between two words counts as one blank.
    """
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters.replace(" ", "").isalpha():  # signs such as a raised two or a Roman numeral are numbers
        letters = " ".join("".join(c if c.isalpha() else " " for c in letters).split())
    if not letters:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    one = np.frombuffer(f" {letters} ".encode("utf-32-le"), dtype="<u4").astype(np.int64)
    two = one[:-1] << 21 | one[1:]
    return np.unique(np.concatenate([one[one != 32], two, two[:-1] << 21 | one[2:]]), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; equally frequent ones in the order of their numbers."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A profile for each value of ``lang`` in ``labelled`` (``doc_id``, ``text``, ``lang``, none of them NULL)."""
    spark = labelled.sparkSession
    ship_package(spark)
    # Ranked in shares first, so that a language that most documents have is thinned out by many tasks.
    chosen = labelled.select("lang", "doc_id", F.xxhash64("doc_id").alias("draw")).withColumn("share", F.pmod("draw", F.lit(64)))
    for keys in (["lang", "share"], ["lang"]):
        nth = F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "doc_id"))
        chosen = chosen.withColumn("nth", nth).filter(F.col("nth") <= DOCS_PER_LANGUAGE)
    chosen = stored(chosen.select(F.col("doc_id").alias("chosen_id")))
    sample = labelled.join(broadcast_below(chosen, 1_000_000), F.col("doc_id") == F.col("chosen_id"), "left_semi")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [ngrams(t) for t in texts]
                grams, at = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                total = np.bincount(at, weights=np.concatenate([n for _, n in found]), minlength=len(grams))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": total.astype(np.int64)})

    best = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (sample.select("lang", "text").mapInPandas(count, "lang string, gram long, n long")
           .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= PROFILE_SIZE)
           .orderBy("lang", "rank").toPandas())
    return {lang: rows["gram"].to_numpy() for lang, rows in top.groupby("lang")}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text alone.

    ``score`` is 1 for a list equal to the profile and 0 for one that shares nothing with it.
    Equally close languages are decided by name. A text that is NULL or has no letter gets
    ``und`` and 0, as does every text if there are no profiles. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    names = sorted(profiles)
    known = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.empty(0, np.int64)
    place = np.full((len(names), len(known)), -1)
    for row, name in zip(place, names):
        row[np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def closest(text: str | None) -> tuple[str, float]:
        own = most_frequent(*ngrams(text))
        if not len(own) or not names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        there = place[:, at]
        moved = np.where((known[at] == own) & (there >= 0), np.abs(there - np.arange(len(own))), PROFILE_SIZE).sum(axis=1)
        best = int(moved.argmin())
        return names[best], 1 - float(moved[best]) / (PROFILE_SIZE * len(own))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([closest(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is in the fold that no model learns from; false for a NULL id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the language of all ``documents``, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull())
    found = identify(docs, learn_profiles(known.filter(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
