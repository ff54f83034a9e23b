"""Personal data: exact patterns, and a boosted-tree judgement of everything that looks similar.

Two generators find spans in the whole text. Strict ones match e-mail and IP addresses,
card and phone numbers and check them (range of parts, Luhn sum, number of digits).
Loose ones propose whatever has the rough shape of an address or a number. Written-out
addresses and national phone formats are recognised among these. Boosted trees over format
and context learn from what is confirmed either way and from what is clearly neither;
what they judge likely beyond that is reported as well. A cut on their probability is
calibrated on proposals that the trees have not seen. Everything is column expressions:
the trees themselves become one, so no text leaves its row.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.storage import read_table, stored

KINDS = ("email", "ip", "card", "phone")
#: The strict patterns. Possessive repeats and the look-behind keep long runs of letters or
#: digits linear: a match can only begin where a run does, or where the last match ended.
LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: The loose patterns: something like an address, also written out, and any grouped digits.
LOOSE_ADDRESS = r"(?:(?<![\w.+-])|\G)[\w.+-]++\x20?(?:@|\[at\]|\(at\))\x20?[\w-]++(?:(?:\.|\x20\.\x20|\x20?(?:\[dot\]|\(dot\))\x20?)[\w-]++)*+"
LOOSE_NUMBER = r"[+(]?[0-9](?:[\x20().:/-]{0,2}[0-9]){6,}+"
#: An address once its signs are put back, and phone numbers without a country code: three, three
#: and four digits, or an area code with a leading zero.
WHOLE_ADDRESS = rf"^{LOCAL}++@(?:[A-Za-z0-9-]++\.)++[A-Za-z]{{2,}}+$"
NATIONAL = (r"^(?:(?:\([2-9][0-9]{2}\)\x20?|[2-9][0-9]{2}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}"
            r"|(?:\(0[0-9]{1,4}\)\x20?|0[0-9]{1,4}[\x20/-])[0-9]{2,8}(?:[\x20-][0-9]{2,8})*+)$")

CONTEXT = 16
#: Matches of a text that are handled together.
BLOCK = 128
TREES, DEPTH = 10, 4
LEAST_PRECISION = 0.9
FEATURES = ("length", "digits", "letters", "at", "dots", "dashes", "spaces", "brackets", "plus", "groups",
            "longest", "colon_before", "word_before", "word_after")


def spans(text: Column, pattern: str) -> Column:
    """All matches with start and end (code points, end exclusive), value, and the text around them.

    Places are added up within blocks of matches and then over the blocks, so that the time
    grows with the number of matches in a text.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1)), F.split(text, pattern, -1)
    around = F.arrays_zip(matches.alias("match"), F.slice(gaps, 1, F.size(matches)).alias("before"),
                          F.slice(gaps, 2, F.size(matches)).alias("after"))
    length = lambda m: F.char_length(m["before"]) + F.char_length(m["match"])

    def add(seen: Column, m: Column) -> Column:
        end = seen["at"] + length(m)
        span = F.struct((end - F.char_length(m["match"])).alias("start"), end.alias("end"), m["match"].alias("value"),
                        F.substring(m["before"], -CONTEXT, CONTEXT).alias("before"),
                        F.substring(m["after"], 1, 1).alias("after"))
        return F.struct(end.alias("at"), F.concat(seen["found"], F.array(span)).alias("found"))

    def in_blocks(found: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int")),
                             lambda i: F.slice(found, i * BLOCK + 1, BLOCK))
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, m: n + length(m)))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda seen, n: F.concat(seen, F.array(F.element_at(seen, -1) + n)))
        begin = lambda at: F.struct(at.alias("at"), F.array().cast(SPANS).alias("found"))
        return F.flatten(F.zip_with(blocks, F.slice(starts, 1, F.size(sizes)), lambda block, at: F.aggregate(
            block, begin(at), add, lambda seen: seen["found"])))

    return F.when(F.size(matches) == 0, F.array().cast(SPANS)).otherwise(bound(around, in_blocks))


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def overlapping(ordered: Column, span: Column) -> Column:
    """Whether a span overlaps one of ``ordered``: blocks from :func:`blocks_by_start`."""
    meets = lambda t: (t["start"] < span["end"]) & (span["start"] < t["end"])
    return F.exists(ordered, lambda block: meets(block) & F.exists(block["spans"], meets))


def blocks_by_start(ordered: Column) -> Column:
    """Spans in order of their start as blocks, each with the range that it covers."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(ordered) / BLOCK).cast("int")), lambda i: bound(
        F.slice(ordered, i * BLOCK + 1, BLOCK), lambda block: F.struct(
            F.array_min(F.transform(block, lambda t: t["start"])).alias("start"),
            F.array_max(F.transform(block, lambda t: t["end"])).alias("end"), block.alias("spans"))))


SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_ip(value: Column) -> Column:
    """Whether every part is at most 255, leading zeros aside."""
    return F.forall(F.split(F.regexp_replace(value, r"(?<![0-9])0+(?=[0-9])", ""), r"\."),
                    lambda part: (F.char_length(part) <= 3) & (F.lpad(part, 3, "0") <= "255"))


def is_card(value: Column) -> Column:
    """14 to 19 digits that pass the Luhn check."""
    digits = digits_of(value)
    doubled = lambda d, i: F.when(i % 2 == 0, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0))
    luhn = F.aggregate(F.transform(F.split(F.reverse(digits), ""), lambda d, i: doubled(F.try_to_number(d, F.lit("9")).cast("int"), i)),
                       F.lit(0), lambda total, d: total + d)
    return F.when(F.char_length(digits).between(14, 19), luhn % 10 == 0).otherwise(False)


def is_phone(value: Column) -> Column:
    return F.char_length(digits_of(value)).between(10, 15)


def is_other_form(value: Column) -> Column:
    """Whether a proposal is a written-out address or a phone number in a national format."""
    address = F.regexp_replace(value, r"\x20?(?:\[at\]|\(at\))\x20?", "@")
    address = F.regexp_replace(address, r"\x20?(?:\[dot\]|\(dot\))\x20?", ".")
    return address.rlike(WHOLE_ADDRESS) | F.when(F.char_length(digits_of(value)).between(9, 12), value.rlike(NATIONAL)).otherwise(False)


def is_doubtful(value: Column) -> Column:
    """Whether a proposal could be personal data though no form fits: a host with a dot, or grouped digits of a phone's number."""
    address = value.rlike(r"@|\[at\]|\(at\)") & value.rlike(r"(?:@|\[at\]|\(at\)).*(?:\.|\[dot\]|\(dot\))")
    return address | F.char_length(digits_of(value)).between(9, 15) & value.rlike(r"^[+(]?[0-9]++[\x20()./-][\x20()./0-9-]*+$")


def strict_spans(text: Column) -> Column:
    """The checked matches of all kinds, by start and then kind, as an array of structs."""
    of_kind = lambda kind, sign, pattern, check: F.transform(
        F.when(sign, F.filter(spans(text, pattern), lambda s: check(s["value"]))).otherwise(F.array().cast(SPANS)),
        lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("order"),
                           s["end"].alias("end"), F.lit(kind).alias("kind")))
    digit = text.rlike("[0-9]")
    return F.array_sort(F.concat(
        of_kind("email", text.contains("@"), EMAIL, lambda v: F.lit(True)), of_kind("ip", digit, IP, is_ip),
        of_kind("card", digit, CARD, is_card), of_kind("phone", text.contains("+"), PHONE, is_phone)))


def features(span: Column) -> Column:
    """Format and context of a proposed span, as a struct of numbers named in ``FEATURES``."""
    value = span["value"]
    count = lambda characters: F.char_length(F.regexp_replace(value, f"[^{characters}]", ""))
    groups = F.split(value, "[^0-9A-Za-z]+")
    columns = (F.char_length(value), count("0-9"), count("A-Za-z"), count("@"), count("."), count(r"\-"), count(r"\x20"),
               count("()"), count("+"), F.size(groups), F.array_max(F.transform(groups, F.char_length)),
               span["before"].rlike(r"[:=]\s*$").cast("int"), span["before"].rlike(r"\w$").cast("int"),
               span["after"].rlike(r"\w").cast("int"))
    return F.struct(*[c.cast("double").alias(n) for n, c in zip(FEATURES, columns)])


def trees_as_column(model: GBTClassificationModel, row: Column) -> Column:
    """The probability that ``model`` gives, as one expression over the fields of ``row``."""
    lines = [line.strip() for line in model.toDebugString.splitlines()]
    at = 0

    def node() -> Column:
        nonlocal at
        line = lines[at]
        at += 1
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, cut = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        below = node()
        at += 1  # the line that starts with Else
        return F.when(row[FEATURES[int(feature)]] <= float(cut), below).otherwise(node())

    total = F.lit(0.0)
    for weight in model.treeWeights:
        while not lines[at].startswith("Tree"):
            at += 1
        at += 1
        total = total + float(weight) * node()
    return 1 / (1 + F.exp(-2 * total))


def learn_trees(found: DataFrame) -> tuple[GBTClassificationModel, float] | None:
    """Fit the trees on three quarters of the proposals in ``found`` and their cut on the rest; None if these are not of both kinds.

    Proposals with the same features and label count as one row with their number as its weight.
    """
    alike = stored(found.select("doc_id", F.explode("loose").alias("s")).filter("s.label IS NOT NULL")
                   .select("s.features.*", F.col("s.label").alias("label"),
                           (F.pmod(F.hash(F.xxhash64("doc_id", "s.start", "s.value")), F.lit(4)) == 0).alias("held"))
                   .groupBy(*FEATURES, "label", "held").agg(F.count("*").cast("double").alias("n")))
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(alike)
    learnt = rows.filter("NOT held")
    if learnt.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, weightCol="n").fit(learnt)
    judged = (model.transform(rows.filter("held")).select(vector_to_array("probability")[1].alias("p"), "label", "n")
              .groupBy(F.round("p", 2).alias("p")).agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n"))
              .orderBy(F.desc("p")).toPandas())
    precise = judged["p"][judged["right"].cumsum() / judged["n"].cumsum() >= LEAST_PRECISION]
    return model, max(0.5, float(precise.min()) if len(precise) else 1.0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every whole text of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id`` and ``found``, an array of start, order, end (code points, end
    exclusive) and kind, by start and then kind. Kind ``likely`` marks what the trees
    report, such as written-out addresses and national phone numbers; it never overlaps a strict
    match. If the texts hold too little for trees to learn from, these two forms count as likely.
    NULL and empty texts have none. Rows that repeat an id are each returned; an empty table
    gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast(SPANS)
    loose = F.concat(F.when(text.rlike(r"@|\[at\]|\(at\)"), spans(text, LOOSE_ADDRESS)).otherwise(none),
                     F.when(text.rlike("[0-9]"), spans(text, LOOSE_NUMBER)).otherwise(none))
    label = lambda s: F.when(s["confirmed"] | s["other_form"], 1.0).when(~is_doubtful(s["value"]), 0.0)
    judge = lambda strict: F.transform("loose", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), features(s).alias("features"),
        overlapping(strict, s).alias("confirmed"), is_other_form(s["value"]).alias("other_form")))
    found = stored(docs.select("doc_id", strict_spans(text).alias("strict"), loose.alias("loose"))
                   .withColumn("loose", bound(blocks_by_start(F.col("strict")), judge))
                   .withColumn("loose", F.transform("loose", lambda s: s.withField("label", label(s)))))
    learnt = learn_trees(found)
    judged = lambda s: s["other_form"] if learnt is None else trees_as_column(learnt[0], s["features"]) >= learnt[1]
    likely = F.filter("loose", lambda s: ~s["confirmed"] & judged(s))
    likely = F.transform(likely, lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS)).alias("order"),
                                                    s["end"].alias("end"), F.lit("likely").alias("kind")))
    once = lambda spans_: F.filter(spans_, lambda s, i: (i == 0) | (s != F.get(spans_, i - 1)))
    return found.select("doc_id", bound(F.array_sort(F.concat("strict", likely)), once).alias("found"))


def personal_data_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job: counts and places of the personal data in all ``documents``, without the data."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    strict = F.filter("found", lambda s: s["kind"].isin(*KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(F.concat_ws(",", F.transform(strict, place)), 256).alias("base_sha256"),
                        F.concat_ws(",", F.transform("found", place)).alias("spans"))
