"""The dataset manifest against a tree built on lists."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tiendalake.llm.manifest import dataset_manifest, folded, proof_digest

COLUMNS = ["id", "lang", "size", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def written(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """The top of a tree and the siblings beside each leaf's path, joined."""
    nodes, place, beside = leaves, list(range(len(leaves))), [""] * len(leaves)
    while len(nodes) > 1:
        runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, at in enumerate(place):
            run = runs[at // fanout]
            beside[leaf] += "".join(run[: at % fanout] + run[at % fanout + 1 :])
            place[leaf] = at // fanout
        nodes = [digest(*run) for run in runs]
    return nodes[0], beside


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*map(written, row))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for *_, leaf in sorted(groups[g])], fanout) for g in names]
    root, above = tree([top for top, _ in trees], fanout)
    return sorted((leaf, top, root, digest(beside + over)) for g, (top, paths), over in zip(names, trees, above, strict=True)
                  for (*_, leaf), beside in zip(sorted(groups[g]), paths, strict=True))


def rows_of(n: int) -> list[tuple]:
    """Made-up rows: one large group, small ones, one without a name; NULLs, repeats, odd text."""
    langs = ["en"] * 5 + ["é", None, "EN"]
    rows = [(i, langs[i % 8], None if i % 9 == 0 else i * 7, ["plain", "", None, "ñandú\n|:1", "x" * 5000][i % 5]) for i in range(n)]
    return rows + [(3, "en", 1, "again"), (3, "en", 1, "again"), (None, "en", None, None), (9, "zz", 2, "alone")]


@pytest.mark.parametrize(("n", "fanout", "depth"), [(70, 2, 2), (40, 3, 2), (1, 2, 8)])
def test_manifest_matches_tree_on_lists(spark, n, fanout, depth):
    rows = rows_of(n)
    docs = spark.createDataFrame(rows, "id bigint, lang string, size bigint, text string").repartition(3)
    docs = docs.withColumns({c: F.lit("kept") for c in ("tree", "rank", "node", "steps")})
    found = dataset_manifest(docs, COLUMNS, "lang", "id", carry=["tree"], fanout=fanout, depth=depth)
    got = found.select("leaf", "subroot", "root", proof_digest(F.col("proof")), "tree",
                       folded(F.col("leaf"), F.col("proof")), folded(F.lit("other"), F.col("proof"))).collect()
    assert sorted(r[:4] for r in got) == expected(rows, fanout)
    assert all(r[4] == "kept" and r[5] == r["root"] != r[6] for r in got)


def test_single_row_is_its_own_root_and_no_row_gives_none(spark):
    docs = spark.createDataFrame([(5, None, 1, "t")], "id bigint, lang string, size bigint, text string")
    (row,) = dataset_manifest(docs, COLUMNS, "lang", "id").collect()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:5", "-", "1:1", "1:t") and row["proof"] == []
    assert dataset_manifest(docs.limit(0), COLUMNS, "lang", "id").count() == 0
