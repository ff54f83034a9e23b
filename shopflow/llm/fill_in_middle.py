"""Fill-in-the-middle examples: texts cut at line ends into prefix, middle and suffix.

A cut is given as a line's rank and needed as an offset in the text. A learned index does
this step: straight segments are fitted to the offsets of all line ends of a text, each as
long as every line end stays within a fixed error, and what they miss is stored as one
byte a line. A segment predicts an offset from a rank, the stored byte corrects it exactly.

The index depends on the text alone. Stored once beside the documents (:func:`index_lines`),
it gives the cuts of any seed, one for each training epoch, without reading texts for lines
again. Cutting, joining and undoing (:func:`restored_text`) are Spark's own string functions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import read_table
from shopflow.session import ship_package

SEED = 7
#: Texts to cut, and of these the ones that put the suffix first, in percent.
CUT_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: Largest distance of a line end from its segment; it must fit into a signed byte.
MAX_ERROR = 120
#: Slopes are whole numbers of 2^-20 characters a line, so that predictions are exact everywhere.
#: Over as many lines, which a segment may span at most, rounding them moves a prediction by less than one.
SLOPE_BITS = 20
INDEX = ("n_lines long, first_ranks array<long>, first_offsets array<long>, slopes array<long>, "
         "residuals array<tinyint>")


def line_ends(text: bytes) -> np.ndarray:
    """Offsets in code points: 0, then the end of every line of a text in UTF-8."""
    data = np.frombuffer(text, dtype=np.uint8)
    ends = np.flatnonzero(data == 10) + 1
    if len(data) and (not len(ends) or ends[-1] < len(data)):
        ends = np.append(ends, len(data))
    ends = np.insert(ends, 0, 0)
    if text.isascii():
        return ends
    inside = np.flatnonzero((data & 0xC0) == 0x80)  # bytes that begin no code point
    return ends - np.searchsorted(inside, ends)


def fit_segments(offsets: np.ndarray, max_error: int = MAX_ERROR) -> tuple[list[int], list[int], list[int], np.ndarray]:
    """First ranks, first offsets and slopes of segments, and what they miss at each rank.

    A segment starts at a line end and takes in further ones while a slope is left that
    keeps all of them within ``max_error``.
    """
    ranks, starts, slopes = [], [], []
    missed = np.zeros(len(offsets), dtype=np.int8)
    first = 0
    while first < len(offsets):
        low, high, end, step = 0.0, np.inf, first + 1, 64
        last = min(len(offsets), first + (1 << SLOPE_BITS))
        while end < last:
            run = np.arange(1, min(step, last - end) + 1) + (end - 1 - first)
            rise = offsets[first + run] - offsets[first]
            lows = np.maximum(np.maximum.accumulate((rise - max_error + 1) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + max_error - 1) / run), high)
            apart = np.flatnonzero(lows > highs)
            fits = int(apart[0]) if len(apart) else len(run)
            if fits:
                low, high = float(lows[fits - 1]), float(highs[fits - 1])
                end += fits
            if fits < len(run):
                break
            step *= 2
        slope = round((low + high) / 2 * (1 << SLOPE_BITS)) if end > first + 1 else 0
        predicted = offsets[first] + (np.arange(end - first) * slope >> SLOPE_BITS)
        missed[first:end] = offsets[first:end] - predicted
        ranks.append(first)
        starts.append(int(offsets[first]))
        slopes.append(slope)
        first = end
    return ranks, starts, slopes, missed


def index_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``lines``, the index of the line ends of ``text`` (NULL: empty)."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(INDEX)
    def index(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ends = [line_ends(t) for t in texts]
            fitted = [fit_segments(e) for e in ends]
            yield pd.DataFrame({"n_lines": [len(e) - 1 for e in ends]} | {
                name: [f[i] for f in fitted]
                for i, name in enumerate(("first_ranks", "first_offsets", "slopes", "residuals"))})

    return docs.withColumn("lines", index(F.coalesce("text", F.lit("")).cast("binary")))


def offset_of(lines: Column, rank: Column) -> Column:
    """Where the line of ``rank`` ends (0 for rank 0): the segment's prediction and its stored correction."""
    at = F.size(F.filter(lines["first_ranks"], lambda first: first <= rank))
    steps = rank - F.element_at(lines["first_ranks"], at)
    predicted = F.shiftright(steps * F.element_at(lines["slopes"], at), SLOPE_BITS)
    return F.element_at(lines["first_offsets"], at) + predicted + F.element_at(lines["residuals"], (rank + 1).cast("int"))


def _draw(digest: Column, n: int) -> Column:
    """The ``n``-th group of eight hexadecimal digits as an unsigned number."""
    return F.conv(F.substring(digest, 8 * n - 7, 8), 16, 10).cast("long")


def restored_text(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    at = lambda marker: F.instr(output, marker)
    between = lambda first, then: F.substring(output, at(first) + len(first), at(then) - at(first) - len(first))
    rest = F.substring(output, at(MIDDLE) + len(MIDDLE), F.length(output))
    return (F.when(form == "plain", output).when(form == "psm", F.concat(between(PREFIX, SUFFIX), rest, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), rest, between(SUFFIX, PREFIX))))


def fill_in_middle(docs: DataFrame, seed: int = SEED, cut_percent: int = CUT_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One training example for each row of ``docs``, cut at two line ends drawn from ``seed`` and ``doc_id``.

    ``docs`` needs ``doc_id`` and ``text`` and may hold the index of :func:`index_lines`; other
    columns are ignored. Returns ``doc_id``, the number of lines ``n``, the ``form``, the code
    points of prefix and middle, and the ``output``:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
    * ``plain``: the text as it is, with NULL lengths, if it is empty, holds one of the
      markers, or is not among the ``cut_percent``.

    A NULL text is empty. Repeated rows give equal examples, a NULL ``doc_id`` draws like an
    empty one, and an empty table gives an empty result.
    """
    indexed = docs if "lines" in docs.columns else index_lines(docs)
    text, lines, digest = F.coalesce("text", F.lit("")), F.col("lines"), F.col("digest")
    drawn = indexed.select(
        "doc_id", text.alias("text"), "lines",
        F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256).alias("digest"))
    units = lines["n_lines"] + 1
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (_draw(digest, 3) % 100 >= cut_percent), "plain")
            .when(_draw(digest, 4) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    cuts = drawn.select("doc_id", "text", "lines", form.alias("form"), (_draw(digest, 1) % units).alias("one"),
                        (_draw(digest, 2) % units).alias("two"))
    placed = cuts.select("doc_id", "text", lines["n_lines"].alias("n"), "form",
                         offset_of(lines, F.least("one", "two")).cast("int").alias("start"),
                         offset_of(lines, F.greatest("one", "two")).cast("int").alias("end"))
    prefix = F.substring("text", 1, F.col("start"))
    middle = F.substring("text", F.col("start") + 1, F.col("end") - F.col("start"))
    suffix = F.substring("text", F.col("end") + 1, F.length("text"))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    cut = F.col("form") != "plain"
    return placed.select("doc_id", "n", "form", F.when(cut, F.col("start")).cast("long").alias("prefix_chars"),
                         F.when(cut, F.col("end") - F.col("start")).cast("long").alias("middle_chars"),
                         output.alias("output"))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: an example of every document, by the checksums of its output and of the text restored from it."""
    examples = fill_in_middle(read_table(spark, data_dir, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                           F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
