"""A manifest that proves each row of a dataset by a short list of digests.

Every row is hashed into a leaf.  The leaves of a group stand in order, and
every ``fanout`` neighbours are hashed into their parent until one node, the
group's subroot, is left; the subroots give the root in the same way.  Whoever
knows the root can check a single row with the digests beside its path.

A node's place is the rank of its first leaf, read digit by digit in base
``fanout``.  Within blocks of ``fanout ** depth`` nodes, grouping by all digits
but the last nests each run of siblings in its parent, then the next digit
goes, until one struct holds the whole block.  The blocks' tops are the nodes
of the next turn.  Back down, the nested structs are opened again level by
level, each child taking along the digests of its siblings, so no digest is
ever looked up.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved_table

STEPS = "array<struct<before:string,after:string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, each led by its length in bytes; NULL is ``-``."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[written(v) for v in values]), 256)


def ranked(nodes: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``nodes`` saved with their ``rank`` from 0 within ``tree`` and the tree's size ``n``.

    Sorted ranges number their own rows; one row for each range and tree then
    says how many came before, so no tree passes through a single task.
    """
    by = [F.col("tree"), *order]
    part, at = F.shiftright("_at", 33).alias("_part"), F.col("_at")
    rows = saved_table(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(
        "_at", F.monotonically_increasing_id()), "manifest-nodes")
    tree = Window.partitionBy("_tree")
    ranges = rows.groupBy(F.col("tree").alias("_tree"), part).agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        "_tree", "_part", "_first", F.sum("_n").over(tree).alias("n"),
        (F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")).alias("_before"))
    found = rows.join(ranges, F.col("tree").eqNullSafe(F.col("_tree")) & (F.shiftright("_at", 33) == F.col("_part")))
    return found.select("tree", "n", (at - F.col("_first") + F.col("_before")).alias("rank"), "digest", "item")


def rolled_up(nodes: DataFrame, fanout: int, depth: int) -> DataFrame:
    """``(tree, n, block, node)``: each block of ranks as one struct of nested nodes.

    A tree of fewer levels than ``depth`` keeps its top as it is from there on.
    Dealt by block once, the rows stay where they are while the digits go.
    """
    digits = [F.expr(f"cast(rank div {fanout ** i} % {fanout} as int)").alias(f"d{i}") for i in range(depth)]
    rows = nodes.select("tree", "n", F.expr(f"rank div {fanout ** depth}").alias("block"), *digits,
                        F.struct("digest", "item").alias("node")).repartition("tree", "block")
    for i in range(depth):
        keys = ["tree", "n", "block", *[f"d{j}" for j in range(i + 1, depth)]]
        rows = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(f"d{i}", "node"))).alias("kids"))
        kids = F.transform("kids", lambda kid: kid["node"])
        run = F.array_join(F.transform("kids", lambda kid: kid["node"]["digest"]), "")
        digest = F.when(F.col("n") > fanout ** i, F.sha2(run, 256)).otherwise(run)
        rows = rows.select(*keys, F.struct(digest.alias("digest"), kids.alias("kids")).alias("node"))
    return rows


def grown(nodes: DataFrame, fanout: int, depth: int) -> list[DataFrame]:
    """The blocks of :func:`rolled_up`, then those of their tops, and so on up
    to one block for each tree."""
    layers, size = [], fanout ** depth
    while True:
        layers.append(saved_table(rolled_up(nodes, fanout, depth), "manifest-blocks"))
        if (layers[-1].agg(F.max("n")).first()[0] or 0) <= size:
            return layers
        nodes = layers[-1].select("tree", F.expr(f"(n + {size - 1}) div {size}").alias("n"), F.col("block").alias("rank"),
                                  "node.digest", F.struct("block").alias("item"))


def children(hashed: Column, fanout: int) -> Callable[[Column], Column]:
    """From a node with its steps to its children with theirs; a node that is
    not ``hashed`` from its only child adds no step."""
    def of(parent: Column) -> Column:
        digests = F.transform(parent["node"]["kids"], lambda kid: kid["digest"])

        def child(kid: Column, i: Column) -> Column:
            step = F.struct(F.array_join(F.slice(digests, F.lit(1), i), "").alias("before"),
                            F.array_join(F.slice(digests, i + 2, F.lit(fanout)), "").alias("after"))
            steps = F.when(hashed, F.concat(F.array(step), parent["steps"])).otherwise(parent["steps"])
            return F.struct(kid.alias("node"), steps.alias("steps"))

        return F.transform(parent["node"]["kids"], child)

    return of


def opened(blocks: DataFrame, above: DataFrame, fanout: int, depth: int) -> DataFrame:
    """``(tree, subroot, root, node, steps)`` of every node at the foot of ``blocks``.

    ``above`` holds the steps from each block's top to the root.  A block meets
    its steps by grouping both, which also keeps the tree without a name.
    """
    both = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("n", "node", "steps", "subroot", "root")])
    rows = both.select("tree", "subroot", "root", "n", F.array(F.struct("node", "steps")).alias("nodes"))
    for level in reversed(range(depth)):
        below = F.flatten(F.transform("nodes", children(F.col("n") > fanout ** level, fanout)))
        rows = rows.select("tree", "subroot", "root", "n", below.alias("nodes"))
    return rows.select("tree", "subroot", "root", F.inline("nodes"))


def proven(layers: list[DataFrame], above: DataFrame, fanout: int, depth: int) -> DataFrame:
    """The nodes at the foot of the lowest of ``layers``, opened from the top down."""
    for blocks in reversed(layers[1:]):
        found = opened(blocks, above, fanout, depth)
        above = found.select("tree", "node.item.block", "steps", "subroot", "root")
    return opened(layers[0], above, fanout, depth)


def dataset_manifest(rows: DataFrame, columns: Sequence[str], group: str, order: str, carry: Sequence[str] = (),
                     fanout: int = 2, depth: int = 8) -> DataFrame:
    """Leaf, proof, subroot and root of every row of a dataset.

    A row's leaf is the :func:`row_digest` of ``columns``.  Leaves stand by
    ``order`` within ``group`` and groups by name, each with NULL first and text
    in byte order; rows with the same ``order`` stand by leaf.  ``proof``
    lists, from the leaf up, the siblings ``before`` and ``after`` the path,
    for :func:`folded` and :func:`proof_digest`.  Returns ``order``, ``group``,
    the columns in ``carry``, ``leaf``, ``proof``, ``subroot`` and ``root``.
    Repeated rows are leaves of their own; a single row is its own root; an
    empty table gives no rows.
    """
    item = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate([order, *carry])])
    leaves = ranked(rows.select(F.col(group).alias("tree"), row_digest([F.col(c) for c in columns]).alias("digest"),
                                item.alias("item")), [F.col("item.c0"), F.col("digest")])
    in_groups = grown(leaves, fanout, depth)
    subroots = in_groups[-1].select(F.lit(0).alias("tree"), "node.digest", F.struct("tree").alias("item"))
    over_groups = grown(ranked(subroots, [F.col("item.tree")]), fanout, depth)
    above = over_groups[-1].select("tree", "block", F.array().cast(STEPS).alias("steps"), F.lit("").alias("subroot"),
                                   F.col("node.digest").alias("root"))
    over = proven(over_groups, above, fanout, depth)
    found = proven(in_groups, over.select("node.item.tree", F.lit(0).cast("bigint").alias("block"), "steps",
                                          F.col("node.digest").alias("subroot"), "root"), fanout, depth)
    carried = [F.col(f"node.item.c{i}").alias(c) for i, c in enumerate([order, *carry])]
    return found.select(*carried, F.col("tree").alias(group), F.col("node.digest").alias("leaf"), F.col("steps").alias("proof"),
                        "subroot", "root")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of a proof's digests, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
