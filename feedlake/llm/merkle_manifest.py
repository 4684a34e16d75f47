"""A Merkle tree over every row of a table, with the proof of each row.

Each part of the table (say, a language) is a tree of its own, and the parts' roots are the leaves of
one more tree, so a part can be checked or exchanged without the others.

1. Rows are hashed where they are read; only digests travel. The leaves of a part are numbered without
   gaps in key order by many tasks.
2. A node is labelled with the interval of leaf numbers that it covers. ``fan_out`` neighbours form a
   family, whose hash is the node above, until one node covers the whole part.
3. Going down, every family is joined with the family one level higher whose interval contains its own;
   both lie in the same bucket of that level, so this is a plain equality join with at most ``fan_out``
   rows on one side. The rest of the containing interval, left and right of its own, are its siblings.
4. The siblings of a leaf and of all nodes above it are its proof. Hashing up through them gives the root.

Defined results for odd input: a null value is hashed differently from an empty text; rows with equal
keys are ordered by their hash, and repeated rows are leaves of their own; a lone leaf is its part's
root; an empty table has no leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import cut_lineage

FAN_OUT = 8
_STEPS = "array<struct<left: string, right: string>>"


def joined_digest(*digests: Column) -> Column:
    return F.sha2(F.concat(*digests), 256)


def row_digest(*values: Column) -> Column:
    """The hash of a row: of every value its length in bytes, a colon and itself, or ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def numbered_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``lo``, the gapless number from 0 within ``tree`` in the given order, and the tree's ``total``.

    Ranges are sorted by many tasks and written with each row's place in its range. The sizes of the
    runs of a tree, at most one for each range, are summed up in order.
    """
    place = F.monotonically_increasing_id()
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = cut_lineage(ranged.withColumn("place", place), "leaves-in-order")
    placed = placed.withColumn("run", F.shiftright("place", 33))
    runs = placed.groupBy("tree", "run").agg(F.min("place").alias("first"), F.count("*").alias("held"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("tree", "run", "first", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"),
                         F.sum("held").over(whole).alias("total"))
    return (placed.join(starts, ["tree", "run"]).withColumn("lo", F.col("start") + F.col("place") - F.col("first"))
            .drop("run", "place", "first", "start"))


def _block(leaves: int) -> Column:
    return F.expr(f"lo div {leaves}L")


def tree_levels(leaves: DataFrame, fan_out: int) -> list[DataFrame]:
    """The families of each level from the leaves up, written one after the other.

    A family has its ``tree``, the interval ``lo`` to ``hi``, its ``nodes`` in order (each with interval
    and digest; a leaf also with its ``row``) and the ``digest`` of the node that they form.
    """
    most = leaves.agg(F.max("total")).first()[0] or 0
    nodes = leaves.withColumn("hi", F.col("lo"))
    levels, covered = [], 1
    while covered < most:
        members = [c for c in ("lo", "hi", "digest", "row") if c in nodes.columns]
        families = (nodes.where(F.col("total") > covered).groupBy("tree", "total", _block(covered * fan_out).alias("block"))
                    .agg(F.array_sort(F.collect_list(F.struct(*members))).alias("nodes")))
        digests = F.concat_ws("", F.col("nodes.digest"))
        families = cut_lineage(families.select(
            "tree", "total", F.col("nodes")[0]["lo"].alias("lo"), F.element_at("nodes", -1)["hi"].alias("hi"),
            "nodes", joined_digest(digests).alias("digest")), f"tree-level-{len(levels)}")
        levels.append(families)
        nodes = families.drop("nodes")
        covered *= fan_out
    return levels


def tree_roots(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of the one node of each tree that covers all of its leaves."""
    tops = [leaves.where("total = 1"), *[f.where("lo = 0 AND hi = total - 1") for f in levels]]
    return reduce(DataFrame.union, [t.select("tree", "digest") for t in tops])


def _siblings(nodes: Column, lo: Column, hi: Column) -> Column:
    """The digests left and right of the interval ``lo`` to ``hi`` within its family."""
    left = F.filter(nodes, lambda n: n["hi"] < lo)
    right = F.filter(nodes, lambda n: n["lo"] > hi)
    return F.struct(F.concat_ws("", F.transform(left, lambda n: n["digest"])).alias("left"),
                    F.concat_ws("", F.transform(right, lambda n: n["digest"])).alias("right"))


def leaf_proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, fan_out: int) -> DataFrame:
    """(tree, row, digest, steps and the other columns of ``above``) for every leaf.

    ``above`` holds, per tree, the ``steps`` from its root on upwards. A step has the digests to put on the
    ``left`` and ``right`` of a node's own before hashing.
    """
    given = [c for c in above.columns if c not in ("tree", "steps")]
    lone = leaves.where("total = 1").select("tree", "row", "digest").join(above, "tree")
    upper = None
    for level in reversed(range(len(levels))):
        families = levels[level].drop("digest")
        climbing = families.where("lo = 0 AND hi = total - 1").join(above, "tree")
        if upper is not None:
            bucket = _block(fan_out ** (level + 2)).alias("bucket")
            outer = upper.select("tree", bucket, F.col("lo").alias("from"), F.col("hi").alias("to"),
                                 F.col("nodes").alias("family"), "steps", *given)
            inner = families.where("lo > 0 OR hi < total - 1").withColumn("bucket", bucket)
            contained = inner.join(outer, ["tree", "bucket"]).where("from <= lo AND hi <= to")
            step = F.array(_siblings(F.col("family"), F.col("lo"), F.col("hi")))
            climbing = climbing.unionByName(contained.withColumn("steps", F.concat(step, F.col("steps")))
                                            .drop("bucket", "from", "to", "family"))
        upper = climbing
    if upper is None:
        return lone
    leaf = upper.select("tree", "nodes", "steps", *given, F.explode("nodes").alias("leaf"))
    step = F.array(_siblings(F.col("nodes"), F.col("leaf.lo"), F.col("leaf.hi")))
    return lone.unionByName(leaf.select("tree", "leaf.row", "leaf.digest", F.concat(step, F.col("steps")).alias("steps"),
                                        *given))


def manifest(leaves: DataFrame, fan_out: int = FAN_OUT) -> DataFrame:
    """The proof of every leaf.

    ``leaves`` has ``part`` (text), ``key`` (the order within a part), ``digest`` and ``row``, a struct of
    whatever the caller wants back. Returns ``row``, ``digest``, ``steps``, ``subroot`` (the part's root)
    and ``root``. Parts are ordered by their bytes, null first.
    """
    # A null part sorts before every other one, the empty text included.
    tree = F.coalesce(F.concat(F.lit("="), "part"), F.lit(""))
    written = cut_lineage(leaves.select(tree.alias("tree"), "key", "digest", "row"), "leaves")
    own = numbered_leaves(written, ["key", "digest"]).drop("key")
    levels = tree_levels(own, fan_out)
    roots = tree_roots(own, levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                                           F.struct("tree").alias("row"))
    parts = numbered_leaves(cut_lineage(roots, "part-roots"), ["key"]).drop("key")
    top_levels = tree_levels(parts, fan_out)
    root = tree_roots(parts, top_levels).select("tree", F.col("digest").alias("root"),
                                                F.array().cast(_STEPS).alias("steps"))
    tops = leaf_proofs(parts, top_levels, root, fan_out)
    above = cut_lineage(tops.select("row.tree", F.col("digest").alias("subroot"), "root", "steps"), "part-proofs")
    return leaf_proofs(own, levels, above, fan_out).drop("tree")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's digest gives when hashed up through the steps of a proof."""
    return F.aggregate(steps, leaf, lambda node, step: joined_digest(step["left"], node, step["right"]))


def proof_digest(steps: Column) -> Column:
    return joined_digest(F.concat_ws("", F.transform(steps, lambda s: F.concat(s["left"], s["right"]))))


def document_proofs(docs: DataFrame, found_text: str = "found_text") -> DataFrame:
    """Proofs of all documents by language, and whether each one's text is still as it was.

    ``docs`` has the columns of the table ``documents`` as they were when the manifest was made, and the
    text that a copy holds now in ``found_text``. Only the rows that changed do not verify.
    """
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = ~F.col("text").eqNullSafe(F.col(found_text))
    found = F.when(changed, row_digest(*fields, F.col(found_text)))
    proofs = manifest(docs.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"),
                                  row_digest(*fields, F.col("text")).alias("digest"),
                                  F.struct("doc_id", found.alias("found")).alias("row")))
    return proofs.select("row.doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                         proof_digest(F.col("steps")).alias("proof_sha256"),
                         folded(F.coalesce("row.found", "digest"), F.col("steps")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
