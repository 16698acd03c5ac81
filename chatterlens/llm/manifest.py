"""A manifest of a dataset as hash trees: one root vouches for every row, and a short proof
shows that a row belongs to it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.llm.ranks import numbered
from chatterlens.llm.storage import materialize
from chatterlens.sources.tables import read_table

FANOUT = 16
# Only every second level of a tree is stored: one stored node stands for this many below it.
SUBTREE = FANOUT * FANOUT
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values in order. Each value is preceded by its length in UTF-8
    bytes, so that no two rows give the same input; a null is a dash."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _run(digests: Column, place: Column) -> Column:
    """The digests that share a parent with the one at ``place``."""
    return F.slice(digests, (place - place % FANOUT + 1).cast("int"), FANOUT)


def _parents(digests: Column) -> Column:
    """The level above up to ``SUBTREE`` sibling digests."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int")),
                       lambda i: _joined(_run(digests, i * FANOUT)))


def _siblings(digests: Column, place: Column) -> Column:
    """One proof step: what stands before and after the digest at ``place`` in its run."""
    run, own = _run(digests, place), (place % FANOUT).cast("int")
    return F.struct(F.array_join(F.slice(run, 1, own), "").alias("before"),
                    F.array_join(F.slice(run, own + 2, FANOUT), "").alias("after"))


@dataclass
class HashTrees:
    """One hash tree per ``tree`` value, of which only every second level is stored.

    ``levels[0]`` holds the leaves; every table has ``tree``, ``at`` (the node's place in
    its level), ``n`` (nodes of that level in the tree) and ``digest``. ``roots`` has one
    ``tree, digest`` row per tree.
    """

    levels: list[DataFrame]

    @property
    def roots(self) -> DataFrame:
        tops = [level.where("n = 1").select("tree", "digest") for level in self.levels]
        for more in tops[1:]:
            tops[0] = tops[0].unionByName(more)
        return tops[0]

    def proofs(self, above: DataFrame | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
        """``tree, at, digest, proof`` of every leaf, with the leaves' columns ``carry``.

        ``proof`` lists, from the leaf's level up, the digests before and after the node in
        its run (see :func:`folded`). The levels that are not stored are computed anew for
        one subtree at a time and not kept. ``above`` (``tree, proof``) continues the proofs
        of trees whose roots are leaves of another tree.
        """
        top = above if above is not None else self.roots.select("tree", F.array().cast(STEPS).alias("proof"))
        higher = None
        for depth in reversed(range(len(self.levels))):
            extra = carry if depth == 0 else ()
            level = self.levels[depth]
            alone = level.where("n = 1").join(top, "tree").select("tree", "at", "digest", *extra, "proof")
            if higher is None:
                higher = alone
                continue
            node = F.struct("at", "digest", *extra)
            subtrees = level.where("n > 1").groupBy("tree", F.floor(F.col("at") / SUBTREE).alias("_up")).agg(
                F.first("n").alias("n"), F.array_sort(F.collect_list(node)).alias("_nodes"))
            upper = higher.select("tree", F.col("at").alias("_up"), F.col("proof").alias("_rest"))
            subtrees = subtrees.join(upper, ["tree", "_up"]).withColumn("_digests", F.col("_nodes.digest"))
            subtrees = subtrees.withColumn("_between", F.when(F.col("n") > FANOUT, _parents(F.col("_digests"))))
            each = subtrees.select("tree", "_digests", "_between", "_rest", F.posexplode("_nodes").alias("_place", "_node"))
            second = F.when(F.col("_between").isNotNull(), F.array(_siblings(F.col("_between"), F.floor(F.col("_place") / FANOUT))))
            proof = F.concat(F.array(_siblings(F.col("_digests"), F.col("_place"))), F.coalesce(second, F.array().cast(STEPS)), "_rest")
            higher = alone.unionByName(each.select("tree", "_node.*", proof.alias("proof")))
        return higher


def hash_trees(leaves: DataFrame, order: list[str | Column]) -> HashTrees:
    """Build a tree over the ``digest`` column for every value of ``tree`` (never null).

    Leaves stand in ``order``. While a level has several nodes, every 16 consecutive ones
    (the last run may be shorter) become one: the SHA-256 of their joined hexadecimal
    digests. A lone leaf is its tree's root. Other columns of ``leaves`` stay with them.
    An empty table gives no tree.
    """
    levels = [materialize(numbered(leaves, "tree", order, "manifest-order"), "manifest-leaves")]
    while not levels[-1].where("n > 1").isEmpty():
        node = F.struct("at", "digest")
        subtrees = levels[-1].where("n > 1").groupBy("tree", F.floor(F.col("at") / SUBTREE).alias("_up")).agg(
            F.first("n").alias("_n"), F.array_sort(F.collect_list(node))["digest"].alias("_digests"))
        subtrees = subtrees.withColumn("_digests", _parents(F.col("_digests")))
        digest = F.when(F.col("_n") <= FANOUT, F.col("_digests")[0]).otherwise(_joined(F.col("_digests")))
        levels.append(materialize(subtrees.select("tree", F.col("_up").alias("at"), F.ceil(F.col("_n") / SUBTREE).alias("n"),
                                                  digest.alias("digest")), "manifest-level"))
    return HashTrees(levels)


def folded(digest: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(proof, start, lambda d, step: F.sha2(F.concat(step["before"], d, step["after"]), 256))


def dataset_manifest(rows: DataFrame, group: str, order: list[str | Column], carry: tuple[str, ...] = ()) -> DataFrame:
    """Proof of every row of ``rows`` in a tree over its group, and of that in one over all groups.

    ``digest`` is the row's leaf; groups stand in byte order, null first. Returns the
    ``carry`` columns, ``digest``, ``subroot``, ``root`` and ``proof``. Repeated rows are
    leaves of their own. An empty table gives no rows.
    """
    # 'a' sorts before 'b', so null comes before every group and stays apart from an empty one
    tree = F.coalesce(F.concat(F.lit("b"), F.col(group).cast("string")), F.lit("a"))
    leaves = materialize(rows.select(tree.alias("tree"), "digest", *carry), "manifest-rows")
    groups = hash_trees(leaves, order)
    whole = hash_trees(groups.roots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group")), ["group"])
    above = whole.proofs(carry=("group",)).join(whole.roots.select("tree", F.col("digest").alias("root")), "tree").select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    above = materialize(above, "manifest-groups")
    proven = groups.proofs(above.select("tree", "proof"), carry).join(above.drop("proof"), "tree")
    return proven.select(*carry, "digest", "subroot", "root", "proof")


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Every document's leaf, roots and proof digest, and a trial of the proofs: one document
    in five (by a checksum of its id) has its capital letters changed, which its proof must reveal.

    ``folded_root`` is what the perhaps altered document and its proof lead to; ``verified``
    says whether that is the manifest's root.
    """
    documents = read_table(spark, base, "documents")
    fields = ("doc_id", "source", "lang", "n_chars")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tried = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    changed = tried & F.col("text").rlike("[A-Z]")
    rows = documents.select(
        "doc_id", "source", row_digest(*fields, "text").alias("digest"),
        F.when(changed, row_digest(*fields, F.translate("text", capitals, capitals.lower()))).alias("altered"))
    proven = dataset_manifest(rows, "source", ["doc_id", "digest"], ("doc_id", "altered"))
    found = folded(F.coalesce("altered", "digest"), "proof")
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    out = proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                        found.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
