"""Spelling groups against a brute-force comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from nextbasket.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _brute_force(texts: list[str | None]) -> dict[str, tuple]:
    lower = lambda run: "".join(c.lower() if c.isascii() else c for c in run)
    counts = Counter(lower(r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, out = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if _one_edit(word, other))
        form[word] = (near[0][1], -near[0][0]) if near and -near[0][0] >= 2 * n else (None, None)
        out[word] = (n, len(near))
    for word in counts:
        root = word
        while form[root][0]:
            root = form[root][0]
        out[word] = (form[word][0], root, *out[word], form[word][1])
    return out


def test_groups_match_brute_force(spark):
    pick = random.Random(5)
    base = ["".join(pick.choice("abÉé") for _ in range(pick.randint(4, 8))) for _ in range(40)] + ["aaaaa", "aaaaaa", "aaaaaaa", "letter", "leter", "lettter"]
    runs = [w for w in base for _ in range(pick.randint(1, 40))]
    runs += [w[:i] + w[i + 1:] for w in base for i in [pick.randrange(len(w))] for _ in range(pick.randint(1, 6))]
    pick.shuffle(runs)
    texts = [" ".join(runs[i:i + 30]).title() if i % 60 else "-".join(runs[i:i + 30]) for i in range(0, len(runs), 30)] + [None, "", "日本", "x" * 2_000_000]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    found = spelling.spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in found.collect()} == _brute_force(texts)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
