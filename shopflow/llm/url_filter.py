"""URL filter: rules by host and path, and a character language model for all other URLs.

URLs that a rule accepts or rejects teach two Markov models over characters. The order
varies: a character is judged by the longest context that was seen often enough, and
its probability is smoothed with those of the shorter contexts. The filter compares the
difference of both log-likelihoods per character with a calibrated cut. All of it is
DataFrame work: counts, a few joins on the table of contexts, and sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import broadcast_below, read_table, stored
from shopflow.session import spread_rows

ALLOW, BLOCK = "allow", "block"
#: Host and path of each rule; it holds for the host and all subdomains and for paths that start so.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}

#: Characters in the longest context, with the one that follows.
LONGEST = 5
#: Times a context must have been seen to be kept, and the weight of the shorter context.
LEAST_SEEN, SMOOTHING = 4, 2.0
BROADCAST_ROWS = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty if ``url`` is NULL or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*+)([^?#]*+)"
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, parts, 1), UPPER, LOWER), F.regexp_extract(whole, parts, 2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or NULL."""
    fitting = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fitting = F.when(fits, rule).otherwise(fitting)
    return fitting


def contexts(text: Column) -> Column:
    """Every run of one to ``LONGEST`` characters, one for each character and context length."""
    chars = F.split(text, "")
    ending_at = lambda i: F.transform(F.sequence(F.lit(1), F.least(i, F.lit(LONGEST))),
                                      lambda k: F.concat_ws("", F.slice(chars, i - k + 1, k)))
    return F.flatten(F.transform(F.sequence(F.lit(1), F.size(chars)), ending_at))


def learn_ratios(labelled: DataFrame) -> DataFrame:
    """What each run of characters adds to the log-likelihood difference: ``run``, ``gain``.

    ``labelled`` has ``body`` (not empty) and ``accepted``. A run's gain is its own log ratio
    less that of the run without its first character. Summed over all runs in a URL, only
    the ratio of the longest known context remains for each character.
    """
    of_class = lambda yes: F.sum((F.col("accepted") == F.lit(yes)).cast("double"))
    seen = stored(labelled.select(F.explode(contexts(F.col("body"))).alias("run"), "accepted")
                  .groupBy("run").agg(of_class(True).alias("yes"), of_class(False).alias("no"))
                  .filter(F.col("yes") + F.col("no") >= LEAST_SEEN))
    total = seen.filter(F.char_length("run") == 1).agg(F.sum("yes"), F.sum("no"), F.count("*")).first()
    all_yes, all_no, letters = (float(x or 0) for x in total)
    smooth = lambda n, of, shorter: (n + SMOOTHING * shorter) / (of + SMOOTHING)
    even = F.lit(1 / max(1.0, letters))
    level = (seen.filter(F.char_length("run") == 1)
             .select("run", smooth(F.col("yes"), F.lit(all_yes), even).alias("p_yes"),
                     smooth(F.col("no"), F.lit(all_no), even).alias("p_no"))
             .withColumn("ratio", F.log(F.col("p_yes") / F.col("p_no"))).withColumn("gain", F.col("ratio")))
    levels = level
    for n in range(2, LONGEST + 1):
        context = seen.select(F.col("run").alias("context"), F.col("yes").alias("of_yes"), F.col("no").alias("of_no"))
        shorter = level.select(F.col("run").alias("shorter"), F.col("p_yes").alias("s_yes"), F.col("p_no").alias("s_no"),
                               F.col("ratio").alias("s_ratio"))
        level = stored(seen.filter(F.char_length("run") == n)
                       .withColumn("context", F.substring("run", 1, n - 1)).withColumn("shorter", F.substring("run", 2, n))
                       .join(context, "context").join(shorter, "shorter")
                       .select("run", smooth(F.col("yes"), F.col("of_yes"), F.col("s_yes")).alias("p_yes"),
                               smooth(F.col("no"), F.col("of_no"), F.col("s_no")).alias("p_no"), "s_ratio")
                       .withColumn("ratio", F.log(F.col("p_yes") / F.col("p_no")))
                       .withColumn("gain", F.col("ratio") - F.col("s_ratio")).drop("s_ratio"))
        levels = levels.unionByName(level)
    return stored(levels.select("run", "gain"))


def mean_ratio(bodies: DataFrame, ratios: DataFrame, *columns: str) -> DataFrame:
    """The log-likelihood difference per character of each distinct ``body``; 0 if nothing in it is known."""
    return (bodies.select("body", *columns, F.explode(contexts(F.col("body"))).alias("run"))
            .join(broadcast_below(ratios, BROADCAST_ROWS), "run", "left").groupBy("body", *columns)
            .agg((F.coalesce(F.sum("gain"), F.lit(0.0)) / F.char_length("body")).alias("score")))


def best_cut(scored: DataFrame) -> float:
    """The cut that separates ``accepted`` from other URLs best, both kinds counting the same."""
    steps = (scored.groupBy(F.round("score", 2).alias("at"))
             .agg(F.avg(F.col("accepted").cast("double")).alias("share"), F.count("*").alias("n")).orderBy("at").toPandas())
    yes, no = steps["share"] * steps["n"], (1 - steps["share"]) * steps["n"]
    if not yes.sum() or not no.sum():
        return 0.0
    errors = (yes.cumsum() - yes) / yes.sum() + (no.sum() - no.cumsum() + no) / no.sum()
    return float(steps["at"][errors.idxmin()]) - 0.005


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that decides or NULL, ``verdict``, ``score``.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. URLs that no rule
    fits are judged by the models, which need examples of both kinds; without them, and for
    NULL, empty or wholly unknown URLs, the difference counts as 0. Equal URLs are scored
    once. ``score`` is NULL where a rule decides. An empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    body = F.lower(F.regexp_replace(F.coalesce("url", F.lit("")), r"(?s)^.*?://", ""))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"), body.alias("body"))
              .withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    judged = judged.withColumn("decided", decided)

    # Rules tell upper from lower case in paths, so pages of one body can differ in what decides them.
    urls = stored(judged.filter("body <> ''").groupBy("body").agg(
        F.bool_or(F.col("decided").isNull()).alias("undecided"), F.collect_set(F.col("decided") == ALLOW).alias("accepted")))
    # Each URL becomes many runs of characters, so the short table is spread over all cores first.
    urls = spread_rows(urls)
    labelled = urls.select("body", F.explode("accepted").alias("accepted"))
    ratios = learn_ratios(labelled)
    scored = stored(mean_ratio(urls, ratios, "undecided", "accepted"))
    cut = best_cut(scored.select("score", F.explode("accepted").alias("accepted")))
    scores = scored.filter("undecided").select("body", "score")
    score = F.when(F.col("decided").isNull(), F.coalesce("score", F.lit(0.0)))
    return (judged.join(scores, "body", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("decided", F.when(score >= cut, ALLOW).otherwise(BLOCK)).alias("verdict"),
                    score.alias("score")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: the verdict on the URL of all ``pages``."""
    return filter_urls(read_table(spark, data_dir, "pages"))
