"""Line removal against a plain Python version, and the hash functions it rests on."""

from __future__ import annotations

import random

import numpy as np
import pytest

from nextbasket.llm import perfect_hash, repeated_lines

BLANK = " \t\n\x0b\x0c\r"


def _brute_force(texts: dict[int, str | None]) -> dict[int, tuple[int, int, str]]:
    key = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(BLANK))
    holders: dict[str, set[int]] = {}
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders.get(key(line), ())) < 2 or min(holders[key(line)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("shard", [repeated_lines.SHARD_LINES, 7])
def test_lines_of_earlier_documents_are_dropped(spark, monkeypatch, shard):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", shard)
    pick = random.Random(3)
    pool = [f"Line {i} of the pool" for i in range(80)] + ["ÉÉÉÉÉÉÉÉÉÉ", "éééééééééé", "éééé", "short", "", "  ", " Line 1 of the pool"]
    changed = lambda line: pick.choice([line, line.upper(), f"\t {line}\r", f"{line} \x0b"])
    texts = {i: "\n".join(changed(pick.choice(pool)) for _ in range(pick.randint(1, 12))) for i in range(2, 150)}
    texts |= {200: None, 201: "", 202: "\n\n", 203: "x" * 2_000_000 + "\nLine 1 of the pool", 204: "Line 1 of the pool", 205: "Line 1 of the pool"}
    # The extra columns have names that the operation uses itself.
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in texts.items()], "doc_id long, text string, line long, check string")
    found = repeated_lines.without_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "line", "check", "n_lines", "n_dropped"]
    rows = found.collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in rows} == _brute_force(texts)
    assert all((r.line, r.check) == (7, "x") for r in rows)
    assert {r.doc_id for r in rows if r.text is None} == {200}


def test_odd_tables(spark):
    schema = "doc_id int, text string"
    assert repeated_lines.without_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    # A repeated doc_id is one document, whether its texts are equal or not; rows without one stay as they are.
    rows = [(1, "first of the lines"), (1, "first of the lines"), (2, "other\nFIRST of the lines"), (2, "FIRST of the lines"), (None, "first of the lines")]
    found = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [
        (0, "first of the lines"), (1, "first of the lines"), (1, "first of the lines"), (2, ""), (2, "other")]


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    keys[:100, 0] = 5  # keys that share one half
    numbers = perfect_hash.Numbers(*perfect_hash.build(keys))
    assert sorted(numbers(keys)) == list(range(5000))
    none = np.zeros((0, 2), np.uint64)
    assert len(perfect_hash.Numbers(*perfect_hash.build(none))(none)) == 0
