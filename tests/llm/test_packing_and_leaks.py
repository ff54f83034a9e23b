"""Packing, benchmark decontamination, tool calls and the pipeline."""

from __future__ import annotations

import json
import os
import random
import struct
import zlib

from tokenizers import Tokenizer

import corpus_pipeline
from shopflow.llm.chat import link_tool_calls
from shopflow.llm.decontamination import contaminated, template_windows
from shopflow.llm.packing import cut, default_vocabulary, pack_documents, plan_slots

TEXTS = [None, "", "Hello  world \n\n it's <|endoftext|> here", "naïve 😀 123abc", "\t tab", "word " * 5_000, "ab " * 2_047, "x" * 9_000, "same", "same"]


def test_pieces_carry_the_ids_of_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(default_vocabulary())
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(9, "same", 1)], "doc_id long, text string, length int")
    rows = pack_documents(docs, default_vocabulary()).collect()
    used = {}
    for r in rows:
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.length) == cut(len(ids), 2048)[r.piece]
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{r.length}I", *ids[r.start:r.start + r.length]))
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert pack_documents(docs.limit(0), default_vocabulary()).count() == 0


def test_texts_that_overflow_the_fast_tokenizer(spark):
    """A million blanks or line breaks are packed with the ids of the slower tokenizer."""
    texts = [" " * 1_000_000 + "end", "\n" * 1_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pack_documents(docs, default_vocabulary(), with_ids=True).orderBy("doc_id", "piece").collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    for i, text in enumerate(texts):
        ids = [x for r in rows if r.doc_id == i for x in r.ids]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_cut_leaves_the_rest_in_the_first_piece():
    assert cut(5, 2) == [(0, 1), (1, 2), (3, 2)] and cut(4, 2) == [(0, 2), (2, 2)] and cut(1, 2) == [(0, 1)]


def test_plan_places_every_piece_once_and_wastes_little():
    random.seed(1)
    for capacity in (7, 64, 2048):
        counts = {n: random.randint(1, 400) for n in random.sample(range(1, capacity + 1), min(capacity, 50))}
        placed, ends = {n: 0 for n in counts}, {}
        for length, first, last, each, sequence, offset in plan_slots(counts, capacity):
            assert first == placed[length]
            placed[length] = last + 1
            for i in range(last - first + 1):
                ends.setdefault(sequence + i // each, []).append((offset + i % each * length, length))
        assert placed == counts and all(sum(n for _, n in e) <= capacity for e in ends.values())
        assert len(ends) <= 1.25 * sum(n * k for n, k in counts.items()) / capacity + 1


def test_changed_questions_are_found_if_their_slots_agree(spark):
    question = "A train leaves the station and Anna buys {} red apples for 3 dollars while Bob eats {} of them slowly"
    items = spark.createDataFrame([(1, question.format(12, 12)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Before it. " + question.format(12, 12) + " and after", 0), (2, question.format(40, 40).replace("Anna", "Carla"), 0),
        (3, question.format(40, 41), 0), (4, None, 0), (5, "12 " * 500, 0), (6, "apples and stations are red", 0),
        (7, " | ".join(question.format(7, 7).split()), 0)], "doc_id long, text string, hash int")
    found = {(r.doc_id, r.item_id): r.changed for r in contaminated(docs, items).collect()}
    assert found == {(1, 1): False, (2, 1): True, (7, 1): True}
    assert contaminated(docs.limit(0), items).count() == contaminated(docs, items.limit(0)).count() == 0


def test_names_that_open_sentences_may_change(spark):
    question = ("{0} has {2} apples. {0} gives {3} apples to {1}. {0} then buys {4} more apples. "
                "How many apples does {0} have now?")
    mixed = question.format("Anna", "Bob", 30, 8, 9).replace("Anna then", "Carla then").replace("Anna has", "Dora has")
    items = spark.createDataFrame([(1, question.format("Maria", "Tom", 12, 5, 7)), (2, "The red fox ran home. The old dog slept all day long.")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Solve this. " + question.format("Anna", "Bob", 30, 8, 9)), (2, question.format("Maria", "Tom", 12, 5, 7)), (3, mixed),
        (4, "This red fox ran home. The old dog slept all day long.")], "doc_id long, text string")
    found = {(r.doc_id, r.item_id): (r.changed, round(r.covered, 2)) for r in contaminated(docs, items).collect()}
    assert found[1, 1] == (True, 0.79) and found[2, 1] == (False, 1.0) and found[4, 2][1] == 0.88
    assert found.get((3, 1), (True, 0))[1] < 0.79


def test_longer_names_and_split_values_are_found(spark):
    """Names may get longer and equal numbers different ones; other questions of the same shape stay unreported."""
    question = ("Every morning the old baker {0} fills {1} baskets with fresh bread and carries them down to the market "
                "square before the bells ring. On the way back home {1} children follow along and each of them begs for a "
                "small sweet roll in the shop. How many rolls are left over when evening comes?")
    other = ("Every evening the young sailor {0} mends {1} nets with strong rope and drags them over to the harbour wall "
             "after the lamps burn. On the trip out east {1} seagulls drift around and all of them wait for a large "
             "silver fish in the boat. How heavy are boats that sink down when winter starts?")
    items = spark.createDataFrame([(1, question.format("Tom", 12))], "item_id long, text string")
    texts = [question.format("Anna Maria Lopez", 12), question.format("Tom", "{1}").replace("{1}", "40", 1).replace("{1}", "31"),
             question.format("Tom", "twelve"), question.format("Eva", "twenty-five"), other.format("Tom", 12), other.format("Eva", 7)]
    found = {r.doc_id: r.changed for r in contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items).collect()}
    assert set(found) == {0, 1, 2, 3} and not found[2] and found[3]


def test_units_stand_behind_numbers():
    slots = lambda text: [w["slots"] for w in template_windows([text])[0]]
    assert slots("we walk in the snow") == [[]] and slots("we walk 3 miles home") == [["3", "miles"]]
    assert slots("they saw Anna Maria run home") == [["annamaria"]] and slots("they saw twenty-five foxes there") == [["25"]]


def test_windows_stay_within_texts_and_type_their_words():
    windows = template_windows(["", "Nobody saw Anna, buy 12KM of silk. Then she left", "a b c d", "red -- blue, green (grey) BLACK", "x" * 70_000])
    assert [len(w) for w in windows] == [0, 6, 0, 1, 0]
    assert [(w["at"], w["slots"]) for w in windows[1]] == [
        (0, ["anna", "12km"]), (1, ["anna", "12km"]), (2, ["anna", "12km"]), (3, ["12km"]), (4, ["12km"]), (5, [])]
    assert windows[3] == template_windows(["Red blue green grey black"])[0]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made up for the test: calls of an invented tool.
    call = lambda i, args, after=None, name="add", conv=1: (conv, i, name, args, after)
    calls = [call(f"c{i}", '{"b": 2, "a": 1}', f"c{i - 1}") for i in range(1, 20)] + [
        call("c0", '{ "a":1,"b":2.5 }'), call("c0", '{ "a":1,"b":2.5 }'), call("x", '{"a":1}'), call("y", '{"a":"1","b":1}'),
        call("z", "[1"), call("u", '{"a":1,"b":1,"c":1}'), call("loop", '{"a":1,"b":1}', "pool"), call("pool", '{"a":1,"b":1}', "loop"),
        call(None, "{}"), call("w", "{}", name="none"), call("late", '{"a":1,"b":1}')]
    ids = {c[1] for c in calls if c[1]} - {"late"}
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    found = link_tool_calls(frame(calls, "conv_id long, call_id string, name string, arguments string, after string"),
                            frame([(1, i, "ok") for i in ids] + [(2, "c0", "lost")], "conv_id long, call_id string, content string"),
                            frame([("add", "a", "integer", True), ("add", "b", "number", True)],
                                  "name string, field string, type string, required boolean")).collect()
    by_id = {(r.conv_id, r.call_id): r for r in found}
    assert len(found) == len(set(calls)) + 1
    assert [by_id[1, f"c{i}"].step for i in range(20)] == list(range(20))
    assert by_id[1, "c3"].json == '{"after":"c2","arguments":{"a":1,"b":2},"id":"c3","name":"add","result":"ok"}'
    assert {k[1]: r.problem for k, r in by_id.items() if k[0] == 1 and r.problem} == {
        "x": "missing b", "y": "mistyped a", "z": "arguments are no JSON object", "u": "unknown c", "loop": "waits for itself",
        "pool": "waits for itself", None: "no identifier", "w": "unknown tool", "late": "no result"}
    assert by_id[2, "c0"].problem == "result without a call" and json.loads(by_id[2, "c0"].json)["name"] is None


def test_conflicting_and_missing_identifiers_are_reported(spark):
    # Made up for the test: calls of an invented tool.
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    calls = [(1, "a", "add", '{"a":1}', None), (1, "a", "add", '{"a":2}', None), (1, "b", "add", '{"a":1}', None),
             (1, "c", "add", '{"a":"x","a":3}', None)]
    results = [(1, "a", "1"), (1, "b", "1"), (1, "b", "2"), (1, "c", "3"), (1, None, "4"), (1, None, "5")]
    linked = link_tool_calls(spark.createDataFrame(calls, "conv_id long, call_id string, name string, arguments string, after string"),
                             spark.createDataFrame(results, "conv_id long, call_id string, content string"),
                             spark.createDataFrame([("add", "a", "integer", True)], "name string, field string, type string, required boolean"))
    found = sorted((r.call_id or "", r.problem or "", json.loads(r.json)["result"]) for r in linked.collect())
    assert found == [("", "no identifier", "4"), ("", "no identifier", "5"), ("a", "calls differ", "1"), ("b", "results differ", "1"), ("c", "", "3")]


def test_stages_drop_rows_and_not_ids(spark, data_root):
    """Ids repeat or are NULL: every unique text stays, and one row of each group of copies."""
    path = os.path.join(data_root, "sf0.001")
    text = lambda i: " ".join(f"w{(i * 7919 + k * k * 31) % 9973}" for k in range(60))
    rows = [(1, text(1)), (1, text(2)), (2, text(2)), (2, text(2)), (None, text(3)), (None, text(4)), (None, text(4)), (5, text(5)), (5, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = lambda stage, frame: sorted((r.text or "" for r in stage(spark, frame, path).collect()))
    want = sorted(["", *map(text, range(1, 6))])
    assert kept(corpus_pipeline.drop_exact_copies, docs) == want
    assert kept(corpus_pipeline.drop_near_copies, docs) == want
    assert kept(corpus_pipeline.drop_contaminated, docs) == sorted(r[1] or "" for r in rows)
    assert kept(corpus_pipeline.drop_toxic, docs) == sorted(r[1] or "" for r in rows)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), path).count() == 0


def test_pipeline_keeps_columns_and_drops_copies(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.columns == docs.columns and kept.join(docs, "doc_id", "left_anti").count() == 0, name
    assert corpus_pipeline.drop_exact_copies(spark, docs.union(docs.withColumn("doc_id", docs.doc_id + 10_000)), path).count() <= docs.count()
    assert corpus_pipeline.run(spark, path).count() > 100
