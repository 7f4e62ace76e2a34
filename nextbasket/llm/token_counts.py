"""Token counts of a byte-level BPE tokenizer without encoding most words.

A string of the vocabulary that the tokenizer turns into one token when it
stands alone is one token wherever it is a whole pre-token. This is proved once
for the whole vocabulary; afterwards such pre-tokens are only looked up, and
the tokenizer merges just the others, each once.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The pre-tokens of byte-level BPE: contractions, words, numbers, signs and white space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for Python's faster expressions, in texts without the characters that they class in another way.
PLAIN_PRE_TOKENS = r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+"
OTHERWISE = "".join(c for c in map(chr, range(0x10000)) if unicodedata.category(c) in ("Nl", "No") or "\x1c" <= c <= "\x1f") \
    + "\U00010000-\U0010ffff"
MEMORY = 300_000


class TokenCounter:
    """Counts tokens of texts, remembering the lengths of up to about ``MEMORY`` pre-tokens."""

    def __init__(self, tokenizer_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.find = regex.compile(PRE_TOKENS).findall
        self.find_plain = re.compile(PLAIN_PRE_TOKENS).findall
        self.unusual = re.compile(f"[{OTHERWISE}]").search
        strings = [self.tokenizer.decode([i], skip_special_tokens=False) for i in range(self.tokenizer.get_vocab_size())]
        strings = [s for s in strings if s and "�" not in s and not self.special.search(s)]
        self.whole = {s: 1 for s, n in zip(strings, self._merge(strings)) if n == 1}
        self.sizes = dict(self.whole)

    def _merge(self, strings: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch(strings, add_special_tokens=False)]

    def count(self, text: str) -> int:
        """Tokens of the whole text; strings of special tokens count as one token each."""
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            found = self.find(part) if self.unusual(part) else self.find_plain(part)
            try:
                total += sum(map(self.sizes.__getitem__, found))
            except KeyError:
                self._learn(found)
                total += sum(map(self.sizes.__getitem__, found))
        return total

    def _learn(self, found: list[str]) -> None:
        if len(self.sizes) > MEMORY:
            self.sizes = dict(self.whole)
        new = [s for s in dict.fromkeys(found) if s not in self.sizes]
        self.sizes.update(zip(new, self._merge(new)))


@lru_cache(maxsize=2)
def token_counter(tokenizer_file: str) -> TokenCounter:
    return TokenCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of the whole ``text``, without begin or end tokens.

    Null and empty texts have none. ``tokenizer_file`` must be readable at the
    same path on every machine. An existing column ``n_tokens`` is replaced.
    """
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = token_counter(tokenizer_file).count
        for column in texts:
            yield pd.Series(np.fromiter((count(t) if t else 0 for t in column), np.int64, len(column)))

    return docs.withColumn("n_tokens", F.pandas_udf(run, "long")(F.col("text").cast("string")))
