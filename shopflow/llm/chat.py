"""Tool calls in conversations: linked to their results, ordered, validated and serialised.

Calls and results meet by identifier in a hash join. A call may name the call whose
result it uses; its step is the number of calls before it on that chain, found by
doubling the distance looked back in every round. Arguments are checked against the
tool's schema. Each call becomes one line of canonical JSON: keys sorted, no white space.
Ordering by ``step`` within a conversation puts every call after what it depends on, so
no conversation has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.storage import stored

ID = ["conv_id", "call_id"]
#: For each JSON schema type the types that a parsed value may have.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "object": "OBJECT<.*", "array": "ARRAY<.*"}


def steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of each call; NULL on or behind a cycle.

    ``after`` names an earlier call of the conversation; NULL or an unknown one means none.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after")).withColumn("there", F.lit(True))
    looked = stored(calls.select(*ID, "after").join(known, ["conv_id", "after"], "left")
                    .select(*ID, F.when(F.col("there"), F.col("after")).alias("back"))
                    .withColumn("step", F.col("back").isNotNull().cast("int")))
    open_before, still_open = -1, looked.filter("back IS NOT NULL").count()
    while still_open and still_open != open_before:
        target = looked.select("conv_id", F.col("call_id").alias("back"), F.col("back").alias("further"),
                               F.col("step").alias("more"))
        looked = stored(looked.join(target, ["conv_id", "back"], "left")
                        .select(*ID, F.col("further").alias("back"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")))
        open_before, still_open = still_open, looked.filter("back IS NOT NULL").count()
    return looked.select(*ID, F.when(F.col("back").isNull(), F.col("step")).alias("step"))


def argument_problem(arguments: Column, fields: Column) -> Column:
    """The first field, by name, that the schema's ``fields`` find missing, mistyped or unknown; NULL if none."""
    given = F.from_json(F.to_json(arguments), "map<string,variant>")

    def problem(field: Column) -> Column:
        value, fits = given[field["field"]], F.lit(False)
        for name, pattern in TYPES.items():
            fits = fits | ((field["type"] == name) & F.schema_of_variant(value).rlike(f"^({pattern})$"))
        return (F.when(value.isNull(), F.when(field["required"], F.concat(F.lit("missing "), field["field"])))
                .when(~fits, F.concat(F.lit("mistyped "), field["field"])))

    unknown = F.array_except(F.map_keys(given), F.transform(fields, lambda f: f["field"]))
    found = F.concat(F.transform(fields, problem), F.transform(unknown, lambda k: F.concat(F.lit("unknown "), k)))
    return F.array_min(F.filter(found, lambda p: p.isNotNull()))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per tool call, and per result without a call.

    ``calls`` has ``conv_id``, ``call_id``, ``name``, ``arguments`` (JSON text) and
    ``after``; ``results`` has ``conv_id``, ``call_id`` and ``content``; ``schemas`` has
    ``name``, ``field``, ``type`` (a JSON schema type) and ``required``. Other columns are
    ignored. Returns the ids, ``step``, ``problem`` (NULL if the call is sound) and ``json``.

    Equal rows that repeat an identifier are one call or result. Where they differ, the
    smallest is linked and the conflict is its problem. A NULL identifier links to nothing:
    each such call or result is returned with that problem. Of repeated keys in arguments the
    last counts. Empty tables give an empty result.
    """
    calls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    differ = lambda row: ~F.min(row).eqNullSafe(F.max(row))
    call, answer = F.struct("name", "arguments", "after"), F.struct("content")
    one = stored(calls.filter(named).groupBy(*ID).agg(F.min(call).alias("call"), differ(call).alias("calls_differ"))
                 .select(*ID, "call.*", "calls_differ"))
    answers = (results.filter(named).groupBy(*ID).agg(F.min(answer).alias("answer"), differ(answer).alias("answers_differ"))
               .unionByName(results.filter(~named).select(*ID, answer.alias("answer"), F.lit(False).alias("answers_differ"))))
    tools = schemas.groupBy("name").agg(F.array_sort(F.collect_set(F.struct("field", "type", "required"))).alias("fields"))
    nameless = calls.filter(~named).select(*ID, "name", "arguments", "after", F.lit(None).cast("int").alias("step"),
                                           F.lit(False).alias("calls_differ"))
    linked = (one.join(steps(one), ID).select(*ID, "name", "arguments", "after", "step", "calls_differ").unionByName(nameless)
              .withColumn("called", F.lit(True)).join(answers.hint("shuffle_hash"), ID, "full")
              .join(tools, "name", "left").withColumn("arguments", F.try_parse_json("arguments")))
    kind = F.schema_of_variant("arguments")
    problem = (F.when(~named, "no identifier")
               .when(F.col("called").isNull(), "result without a call")
               .when(F.col("calls_differ"), "calls differ").when(F.col("answers_differ"), "results differ")
               .when(F.col("fields").isNull(), "unknown tool")
               .when(F.col("arguments").isNull() | ~kind.startswith("OBJECT"), "arguments are no JSON object")
               .when(F.col("step").isNull(), "waits for itself")
               .when(F.col("answer").isNull(), "no result")
               .otherwise(argument_problem(F.col("arguments"), F.col("fields"))))
    line = F.to_json(F.struct("after", "arguments", F.col("call_id").alias("id"), "name",
                              F.col("answer.content").alias("result")), {"ignoreNullFields": "false"})
    return linked.select(*ID, "step", problem.alias("problem"), line.alias("json"))
