"""Spelling groups, vector search and conversation repair against brute force, on rows made up for the test."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from strata.llm import conversation_repair, metric_tree, spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FEW_WORDS", 3)  # so that few words suffice for grams of all lengths
    rng = random.Random(3)
    stems = ["station", "stations", "mondaine", "çédilleuse", "aaaaaaaa", "abababab", "interesting", "internet"]
    words = Counter()
    for stem in stems:
        words[stem] += rng.choice([400, 1000])
        for _ in range(25):
            at, letter = rng.randrange(len(stem)), rng.choice("aeinst")
            words[rng.choice([stem[:at] + stem[at + 1:], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1:]])] += rng.choice([1, 2, 30])
    words |= {"interesting": 1000, "interestng": 40, "interestn": 3}
    texts = [f"{w.upper() if w.isascii() and n % 2 else w}, 1 " * n for w, n in words.items()]
    texts += [None, "", " 7 ", "short words ÄÄÄÄÄÄÄ ÄÄÄÄÄÄÄ äääääää"]
    words["ÄÄÄÄÄÄÄ"] += 2  # only A-Z are lower-cased
    kept = {w: n for w, n in words.items() if n >= 2 and len(w) >= 7}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r["word"]: tuple(r) for r in spelling.spelling_variants(docs).collect()}

    near = {w: [x for x in kept if one_edit(w, x)] for w in kept}
    form = {}
    for w in kept:
        best = min(near[w], key=lambda x: (-kept[x], x), default=None)
        form[w] = best if best and kept[best] >= 10 * kept[w] else None
    expected = {}
    for w in kept:
        root = w
        while form[root]:
            root = form[root]
        expected[w] = (w, form[w], root, kept[w], len(near[w]), kept.get(form[w]))
    assert got == expected
    assert sum(1 for e in expected.values() if e[2] not in (e[0], e[1])) > 0  # some chains have two links


def test_spelling_of_nothing(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("tree_rows,page_rows", [(50_000, 256), (100, 8)])
def test_top_products(spark, monkeypatch, tree_rows, page_rows):
    monkeypatch.setattr(metric_tree, "TREE_ROWS", tree_rows)
    monkeypatch.setattr(metric_tree, "PAGE_ROWS", page_rows)
    rng = np.random.default_rng(1)
    vectors = [[float(x) for x in v] for v in np.concatenate(
        [rng.normal(c, 0.1, (150, 5)) for c in (-1, 0, 3)] + [np.full((150, 5), 0.5)])]  # 150 equal vectors tie
    vectors += [None, [], [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [2.0, 1.0], [0.0] * 5]
    rows = [(i, v, 7) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    got = sorted(map(tuple, metric_tree.nearest_embeddings(table, every=10).collect()))

    whole = {i: np.array(([int(np.floor(256 * float(np.float32(x)))) for x in v] + [0] * 5)[:5]) for i, v, _ in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(expected)


def test_top_products_of_few_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert metric_tree.nearest_embeddings(spark.createDataFrame([], schema)).collect() == []
    assert metric_tree.nearest_embeddings(spark.createDataFrame([(0, [1.0])], schema)).collect() == []
    assert len(metric_tree.nearest_embeddings(spark.createDataFrame([(0, [1.0]), (1, [1.0])], schema)).collect()) == 1


def cheapest_repair(turns):
    """(cost, audit, lines) by trying every sequence of edits. ``turns``: (role, text, fault)."""
    def ways(i, audit, cost, lines):
        if i == len(turns):
            ends = [(audit, cost, lines)]
        else:
            role, text, fault = turns[i]
            cut = 5 if fault == "truncated" else 0
            ends = list(ways(i + 1, audit + "D", cost + 2, lines))
            if fault in (None, "truncated"):
                ends += ways(i + 1, audit + "K", cost + cut, lines + [(role, text)])
                for other in ("user", "assistant"):
                    ends += ways(i + 1, audit + "R", cost + 1 + cut, lines + [(other, text)])
        if cost < 10:
            for role in ("user", "assistant"):
                ends += ways(i, audit + "I", cost + 5, lines + [(role, "")])
        return ends

    sound = [(cost, audit, lines) for audit, cost, lines in ways(0, "", 0, [])
             if re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in lines))]
    return min(sound)


@pytest.mark.parametrize("stretch", [512, 2])
def test_conversation_repair(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH_TURNS", stretch)
    rng = random.Random(8)
    rows, expected = [], {}
    for conv in range(60):
        turns, seen, faults = [], set(), Counter()
        numbers = sorted(rng.sample(range(12), rng.randint(1, 4)))
        for turn in numbers:
            # Made-up turns, damaged on purpose.
            role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why? \n", "cut off", " \t", "", None, f"Turn {turn}."])
            rows.append((conv, turn, role, text, "extra"))
            role, text = role or " ", " " if text is None else text
            fault = ("blank" if not text.strip() else "duplicate" if (role, text) in seen
                     else None if text.strip()[-1] in ".!?" else "truncated")
            seen.add((role, text))
            faults[fault] += 1
            turns.append((role, text, fault))
        cost, audit, lines = cheapest_repair(turns)
        illegal = sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()
        expected[conv] = (conv, numbers[-1] - numbers[0] + 1 - len(numbers), faults["blank"], faults["duplicate"],
                          faults["truncated"], illegal, cost, audit, digest)
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edits string")
    got = {r["conv_id"]: tuple(r) for r in conversation_repair.repair_conversations(table).collect()}
    assert got == expected


def test_long_conversation_is_repaired_in_stretches(spark):
    """Turns without number, many copies of one turn, and far more turns than a stretch."""
    turns = [(1, None, "user", "Same.")] * 700 + [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 3001)]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    (row,) = conversation_repair.repair_conversations(table).collect()
    assert row["duplicate"] == 699 and row["gaps"] == 0
    # The first copy stays if the next user turn becomes an assistant turn and so on; dropping it is cheaper.
    assert (row["cost"], row["audit"]) == (1400, "D" * 700 + "K" * 3000)
    assert conversation_repair.repair_conversations(table.limit(0)).collect() == []


def test_halving_equals_carrying_whole_audits():
    """On many random conversations, against a plain table of the best audit per state."""
    rng = random.Random(4)
    for _ in range(300):
        codes = bytes(rng.choice([0, 1, 4, 4, 5, 8, 8, 9, 12, 6, 11]) for _ in range(rng.randint(1, 40)))
        best = {conversation_repair.START: (0, "")}
        for code in codes:
            after = {}
            for p, (cost, audit) in best.items():
                for q, way in enumerate(conversation_repair.turn_ways(code)[p]):
                    if way:
                        after[q] = min(after.get(q, (10**9, "")), (cost + way[0], audit + way[1]))
            best = after
        expected = min((c + 5 * conversation_repair.CLOSING[s], a + "I" * conversation_repair.CLOSING[s]) for s, (c, a) in best.items())
        items = [conversation_repair.turn_ways(c) for c in codes]
        cost, states = conversation_repair.settle(items)
        audit = conversation_repair.edit_turns(codes, states[0], states[-1]) + "I" * conversation_repair.CLOSING[states[-1]]
        assert (cost, audit) == expected
