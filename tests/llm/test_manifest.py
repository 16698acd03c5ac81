"""The dataset manifest against hash trees built row by row. All rows are made up for the tests."""

import hashlib
import random

import pytest

from chatterlens.llm import manifest

DOCS = "doc_id bigint, source string, lang string, n_chars bigint, text string, tree string, n int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    """All levels of one tree, leaves first."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree, place):
    for level in tree[:-1]:
        first = place // 16 * 16
        yield level[first:place], level[place + 1:first + 16]
        place //= 16


def expected(rows):
    """doc_id -> leaf, subroot, root and sibling digests, bottom up."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([d for _, d in sorted((r[0], leaf(*r[:5])) for r in rows if r[1] == s)]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    out = {}
    for i, s in enumerate(sources):
        for place, (doc, digest) in enumerate(sorted((r[0], leaf(*r[:5])) for r in rows if r[1] == s)):
            steps = [*siblings(trees[s], place), *siblings(top, i)]
            out[doc] = (digest, trees[s][-1][0], top[-1][0], sha(*(x for a, b in steps for x in (*a, *b))))
    return out


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1, 2], [256, 257, 15], [4200, 3] + [1] * 20])
def test_manifest_equals_trees_built_row_by_row(spark, scratch_dir, sizes):
    rng = random.Random(len(sizes))
    ids = rng.sample(range(10**6), sum(sizes))
    names = [None, "", "é", "Z", "a", *(f"s{i}" for i in range(40))]
    rows = []
    for name, size in zip(names, sizes):
        for _ in range(size):
            i = ids.pop()
            rows.append((i, name, rng.choice(["en", None]), rng.choice([None, i]), rng.choice([None, "", "Été 1:x", f"Text {i}", "low"]), "x", 0))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    got = {r.doc_id: r for r in manifest.document_manifest(spark, scratch_dir).collect()}
    want = expected(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    import zlib
    for doc, _, _, _, text, *_ in rows:
        altered = zlib.crc32(str(doc).encode()) % 5 == 0 and text is not None and text.replace("T", "t") != text
        assert got[doc].verified == (not altered)
        assert (got[doc].folded_root == got[doc].root) == got[doc].verified


def test_altered_rows_fold_to_the_root_of_an_altered_dataset(spark):
    rows = [(i, "s", None, None, f"Text {i}", "x", 0) for i in range(300)]
    df = spark.createDataFrame(rows, DOCS)

    def proven(table):
        digests = table.withColumn("digest", manifest.row_digest("doc_id", "text"))
        return {r.doc_id: r for r in manifest.dataset_manifest(digests, "source", ["doc_id"], ("doc_id",)).collect()}

    before = proven(df)
    after = proven(df.selectExpr("doc_id", "source", "if(doc_id = 77, 'new', text) as text"))
    assert before[77].proof == after[77].proof and before[77].root != after[77].root
    digest = after[77].digest
    for step in before[77].proof:
        digest = sha(step.before, digest, step.after)
    assert digest == after[77].root


def test_empty_tables_and_repeated_rows(spark, scratch_dir):
    df = spark.createDataFrame([(5, None, None, None, None, "x", 0)] * 20 + [(None, None, None, None, "t", "x", 0)], DOCS)
    df.limit(0).write.parquet(f"{scratch_dir}/none/documents.parquet")
    assert manifest.document_manifest(spark, f"{scratch_dir}/none").count() == 0
    df.write.parquet(f"{scratch_dir}/some/documents.parquet")
    found = manifest.document_manifest(spark, f"{scratch_dir}/some").collect()
    assert len(found) == 21 and all(r.verified for r in found) and len({r.root for r in found}) == 1
