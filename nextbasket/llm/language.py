"""Language of a text by compression.

Text compresses best after text of its own language. For every language a
sample of labelled texts becomes a raw-content Zstandard dictionary; a text is
cut into blocks, each block is compressed with every dictionary, and the
language with the smallest total wins. The saving over the runner-up says how
sure the choice is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled texts taken for a language's dictionary, and the bytes they give together.
SAMPLE_TEXTS, DICTIONARY_BYTES = 256, 16 << 10
BLOCK_BYTES = 2 << 10
# Zstandard stores as it is what it can barely shorten, so a text under this size is
# compressed together with as much of the sample, which costs every language the same.
SHORT_BYTES = 256
UNKNOWN = "und"

# Case, digits and punctuation say little about the language.
_PLAIN = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


def _plain(text: str) -> bytes:
    return b" ".join(text.lower().encode().translate(_PLAIN).split())


def learn_languages(labelled: DataFrame, texts: int = SAMPLE_TEXTS, size: int = DICTIONARY_BYTES) -> dict[str, bytes]:
    """A dictionary of ``size`` bytes at most for every language in ``labelled (doc_id, text, lang)``.

    Each language gives up to ``texts`` documents, spread over its doc_ids by
    hash, and about the same number of bytes from each, from a place anywhere in the text. Rows without a language
    or a text teach nothing. Only this bounded sample reaches the driver. The
    languages come in order of their number of texts, the most frequent first.
    """
    order = F.xxhash64(F.col("doc_id"), F.lit("language sample"))
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", order.alias("order")) \
        .withColumn("slot", F.pmod("order", F.lit(texts)))
    chosen = rows.groupBy("lang", "slot").agg(F.min("order").alias("order"), F.count("*").alias("n"))
    share = max(size // texts, 1)
    length = F.lit(64 * share)
    place = F.pmod(F.xxhash64("order"), F.greatest(F.length("text") - length, F.lit(0)) + 1).cast("int") + 1
    pieces = rows.join(F.broadcast(chosen), ["lang", "slot", "order"]) \
        .groupBy("lang", "slot", "n").agg(F.max(F.substring("text", place, length)).alias("text"))
    samples: dict[str, list[tuple[int, int, str]]] = {}
    for row in pieces.collect():
        samples.setdefault(row["lang"], []).append((row["slot"], row["n"], row["text"]))
    frequent = sorted(samples, key=lambda lang: (-sum(n for _, n, _ in samples[lang]), lang))
    return {lang: b" ".join(_plain(text)[:max(share, size // len(samples[lang]))]
                            for _, _, text in sorted(samples[lang]))[:size] for lang in frequent}


def _compressor(sample: bytes) -> zstandard.ZstdCompressor:
    """A compressor that has read ``sample`` and finds matches of four bytes."""
    settings = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=BLOCK_BYTES, dict_size=len(sample), min_match=4, strategy=zstandard.STRATEGY_LAZY,
        write_content_size=0)
    dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_rejected`` to ``docs``.

    The score, from 0 to 1, grows with the share of bytes saved over the
    second-best language. A text is rejected when that share is under
    ``least_margin``. A text that is null, empty or has no letter, and every
    text when no language was learned, gives ``und`` with score 0, rejected.
    Ties go to the language that comes first in ``dictionaries``. Existing
    columns of these names are replaced.
    """
    names = [lang for lang, sample in dictionaries.items() if sample]

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [_compressor(dictionaries[n]) for n in names]
        for texts in batches:
            found = []
            for text in (t.as_py() for t in texts):
                if not names or text is None or not any(c.isalpha() for c in text):
                    found.append((UNKNOWN, 0.0, True))
                    continue
                plain = _plain(text)
                if len(plain) < SHORT_BYTES:
                    sizes = np.array([len(c.compress(plain + dictionaries[n][:SHORT_BYTES]))
                                      for n, c in zip(names, compressors)])
                else:
                    blocks = [plain[i:i + BLOCK_BYTES] for i in range(0, len(plain), BLOCK_BYTES)]
                    sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in compressors])
                best = int(sizes.argmin())
                second = np.delete(sizes, best).min(initial=10 * (sizes[best] + 1))
                margin = 1 - sizes[best] / max(second, 1)
                found.append((names[best], float(1 - 0.5 * np.exp(-20 * margin)), bool(margin < least_margin)))
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*found)) or [()] * 3, (pa.string(), pa.float64(), pa.bool_()))],
                                             ["lang_pred", "lang_score", "lang_rejected"])

    judged = F.arrow_udf(judge, "lang_pred string, lang_score double, lang_rejected boolean")
    kept = docs.drop("lang_pred", "lang_score", "lang_rejected")
    return kept.withColumn("_language", judged(F.col("text").cast("string"))).select(
        *(F.col(f"`{c}`") for c in kept.columns), "_language.lang_pred", "_language.lang_score", "_language.lang_rejected")
