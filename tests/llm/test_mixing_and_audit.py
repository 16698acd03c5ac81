"""Source mixing and the filter audit against plain versions. All rows are made up for the tests."""

import random
import re
from itertools import permutations

import pytest

from chatterlens.llm import audit, mixing, tries

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, source string, text string, size string, n int"


def words(rng, count, vocabulary=300):
    return " ".join(f"{'Wx' if rng.random() < .1 else 'w'}{rng.randrange(vocabulary)}" for _ in range(count))


def filled(sizes, weights, total, epochs):
    """Water-filling, one source after the other."""
    target, open_ = {}, set(range(len(sizes)))
    while open_:
        free = total - sum(target.values())
        share = {i: free * weights[i] / sum(weights[j] for j in open_) for i in open_}
        over = {i for i in open_ if share[i] > sizes[i] * epochs}
        if not over:
            return [target.get(i, share.get(i)) for i in range(len(sizes))]
        target |= {i: sizes[i] * epochs for i in over}
        open_ -= over
    return [target[i] for i in range(len(sizes))]


@pytest.mark.parametrize("sizes,weights,total,epochs", [
    ([100, 100, 100], [5, 2, 1], 450, 2), ([1000, 10, 0, 3], [1, 5, 2, 2], 1200, 2), ([5, 6], [1, 1], 100, 2), ([0, 0], [1, 2], 0, 2),
    ([40, 30, 20, 10, 1], [1, 2, 4, 8, 16], 180, 3)])
def test_water_filling(spark, sizes, weights, total, epochs):
    df = spark.createDataFrame(list(zip(range(len(sizes)), sizes, map(float, weights))), "source int, size bigint, weight double")
    got = [r.target for r in mixing.water_fill(df, total, epochs).orderBy("source").collect()]
    assert got == pytest.approx(filled(sizes, weights, total, epochs))


def test_mix_reaches_every_target_and_no_row_exceeds_the_limit(spark, scratch_dir):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", "b", "Z", None, "é"]), rng.choice([None, "", words(rng, rng.randrange(80))]), "x", 1) for i in range(900)]
    rows += [(1000, "one", words(rng, 5000), "x", 1), (1001, "none", "", "x", 1)] + [(2000, "b", "same text", "x", 1)] * 50
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    found = mixing.document_mix(spark, scratch_dir).collect()
    size = [len(WORDS.findall(r[2] or "")) for r in rows]
    assert sorted((r.doc_id, r.size) for r in found) == sorted((r[0], s) for r, s in zip(rows, size))
    names = sorted({r[1] for r in rows} - {None}, key=str.encode) + [None]
    sizes = [sum(s for r, s in zip(rows, size) if r[1] == name) for name in names]
    targets = filled(sizes, [(5, 2, 1)[i % 3] for i in range(len(names))], 1.5 * sum(sizes), 2)
    source = {r[0]: r[1] for r in rows}
    for name, whole, target in zip(names, sizes, targets):
        mine = [r for r in found if source[r.doc_id] == name]
        assert {(r.source_size, round(r.target, 6)) for r in mine} == {(whole, round(target, 6))}
        assert abs(sum(r.taken for r in mine) - target) <= 0.5
        assert all(0 <= r.taken <= 2 * r.size for r in mine)
        # at most one row is taken in part
        assert sum(r.size > 0 and r.taken % r.size > 0 for r in mine) <= 1
    again = mixing.document_mix(spark, scratch_dir).collect()
    assert sorted((r.doc_id, r.size, r.taken) for r in found) == sorted((r.doc_id, r.size, r.taken) for r in again)
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert mixing.document_mix(spark, f"{scratch_dir}/none").count() == 0


def test_trie_holds_the_least_id_of_every_text():
    rng = random.Random(4)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) + b"tail" * rng.choice([0, 0, 40]) for _ in range(3000)]
    trie, least = tries.TextTrie(), {}
    nodes = []
    for i, text in sorted(enumerate(texts), key=lambda _: rng.random()):
        nodes.append((text, trie.insert(text, i)))
        least[text] = min(i, least.get(text, i))
    assert all(node.least == least[text] and node.text[:node.end] == text for text, node in nodes)


@pytest.mark.parametrize("range_bytes", [300, 1 << 25])
def test_repeats_across_ranges_and_tasks(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(tries, "HELD_BYTES", 2000)
    rng = random.Random(6)
    shared = "the same long beginning of many texts " * 9
    texts = [rng.choice([None, "", "é", shared, shared + words(rng, 2, 20), words(rng, rng.randrange(5), 9), "hot", "hot"]) for _ in range(2000)]
    ids = rng.sample([None, 7, 7, *range(100, 2097)], 2000)
    df = spark.createDataFrame([(i, t, "x", i) for i, t in zip(ids, texts)], "row_id bigint, text string, range string, same bigint")
    got = tries.flag_repeats(df.repartition(7), "text", "row_id", {"range": "string", "same": "bigint"}, range_bytes=range_bytes).collect()
    least = {}
    for i, t in zip(ids, texts):
        least[t or ""] = min(least.get(t or "", tries.NO_ID), tries.NO_ID if i is None else i)
    assert sorted(((r.id, r.repeated) for r in got), key=str) == sorted(
        ((i, least[t or ""] < (tries.NO_ID if i is None else i)) for i, t in zip(ids, texts)), key=str)
    assert all(r.range == "x" and r.same == r.id for r in got)


def test_audit_equals_filters_applied_in_every_order(spark, scratch_dir):
    rng = random.Random(9)
    texts = [rng.choice([None, "", words(rng, 60), words(rng, 60, 10), words(rng, 60).upper(), words(rng, 70) + " #é", words(rng, 9)]) for _ in range(150)]
    texts += texts[:40]
    rows = [(i, rng.choice(["a", "b", None, ""]), t, "x", 1) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 190, 2)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    marks, found, first = {i: (q, t) for i, q, t in labels}, {}, {}

    def fails(i, text):
        parts = WORDS.findall(text)
        return {f for f, failed in {
            "A": len(parts) < 50, "B": 100 * len(set(parts)) < 65 * len(parts), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": re.search(r"[#$%&*|]", text), "E": first.setdefault(text, i) < i}.items() if failed}

    faults = [(i, part or "", fails(i, text or "")) for i, part, text, *_ in rows]
    for part in {p for _, p, _ in faults}:
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [(i, f) for i, p, f in faults if p == part]
            for step, name in enumerate(order, 1):
                out = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                shapley[name] += len(out)
                found[part, order, step] = [
                    len(left), len(out), sum(name in f for _, p, f in faults if p == part) - len(out),
                    sum(f == {name} for _, p, f in faults if p == part),
                    sum(marks.get(i, (0, 0))[0] == 1 for i in out), sum(marks.get(i, (0, 0))[1] == 1 for i in out), name]
        for (p, _, _), row in found.items():
            if p == part:
                row[-1] = shapley[row[-1]]
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit.document_filter_audit(spark, scratch_dir).collect()}
    assert got == found
    for name in ("documents", "labels"):
        spark.read.parquet(f"{scratch_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch_dir}/none/{name}.parquet")
    assert audit.document_filter_audit(spark, f"{scratch_dir}/none").count() == 0
