"""Hash trees against a plain Python version, and the finding of changed rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from nextbasket.llm import hash_tree

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, digest string, place int"


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _tree(nodes: list[str], arity: int) -> tuple[str, list[str]]:
    """The root, and all siblings of every leaf from bottom to top."""
    below, proofs = [[i] for i in range(len(nodes))], [""] * len(nodes)
    while len(nodes) > 1:
        runs = [range(i, min(i + arity, len(nodes))) for i in range(0, len(nodes), arity)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    proofs[leaf] += "".join(nodes[k] for k in run if k != node)
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [_digest("".join(nodes[k] for k in run)) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("arity, block", [(2, 1 << 13), (2, 4), (3, 9)])
def test_manifest_matches_plain_trees(spark, monkeypatch, arity, block):
    monkeypatch.setattr(hash_tree, "BLOCK_LEAVES", block)
    rows = [(i, [None, "de", "é", "en", "en"][i % 5] if i else "one", None if i % 7 == 0 else "é" * (i % 4), "x", 0) for i in range(90)]
    rows += [rows[8], (8, "en", "other", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict[bytes, list] = {}
    for r in rows:
        groups.setdefault(b"" if r[1] is None else b"=" + r[1].encode(), []).append((r[0], _digest("".join(map(field, r[:3])))))
    trees = {g: _tree([leaf for _, leaf in sorted(members)], arity) for g, members in sorted(groups.items())}
    root, above = _tree([subroot for subroot, _ in trees.values()], arity)
    expected = sorted((doc_id, leaf, subroot, root, _digest(proof + top)) for (g, (subroot, proofs)), top in zip(trees.items(), above)
                      for (doc_id, leaf), proof in zip(sorted(groups[g]), proofs))
    entries = hash_tree.manifest(docs, COLUMNS, arity=arity)
    found = entries.select("doc_id", "leaf", "subroot", "root", hash_tree.proof_digest(F.col("proof"))).collect()
    assert sorted(map(tuple, found)) == expected
    assert all(r.verified and r.folded_root == root for r in hash_tree.verify(docs, entries, COLUMNS).collect())


def test_changed_and_missing_rows_are_found(spark):
    rows = [(i, "en" if i % 3 else None, "text", "x", i) for i in range(20)] + [(None, "en", "text", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    entries = hash_tree.manifest(docs, COLUMNS)
    now = docs.where("doc_id <> 5").withColumn("text", F.expr("if(doc_id = 7, 'Text', text)"))
    found = {r.doc_id: (r.verified, r.folded_root is None) for r in hash_tree.verify(now, entries, COLUMNS).collect()}
    assert found == {i: (i not in (5, 7), i == 5) for i in range(20)}
    assert hash_tree.manifest(docs.limit(0), COLUMNS).count() == 0
