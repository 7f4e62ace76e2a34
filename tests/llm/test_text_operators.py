"""The text operations on small invented rows: exact libraries, brute force and odd input."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from nextbasket.llm import (
    archives, chat_format, decontaminate, language, near_copies, pieces, repeated_passages, token_counts, top_k, toxicity)
from nextbasket.llm.graph import components


def _words(seed: int, n: int) -> str:
    """Invented filler words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijkl") for _ in range(pick.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


ODD_TEXTS = [None, "", " ", "  x ", "one", "a  b\n c\t", "日本語 😀", "aaaa" * 700, "<|endoftext|> it's ½ <s>", "x▁y"]


def _docs(spark, texts):
    """Documents whose extra column names clash with names used inside the operations."""
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, n int")


def test_components_of_a_chain_and_a_pair(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(31, 30), (30, 31), (40, 40)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(2, 21)}, 31: 30}


@pytest.mark.parametrize("percent", [80, 85])
def test_near_copies_match_brute_force(spark, percent):
    base = _words(1, 60).split()
    edited = base[:30] + ["other"] + base[31:]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(edited), " ".join(base[:-1]), _words(2, 60), "a b", "A  b", *ODD_TEXTS]
    sets = [({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
            for w in ((t or "").lower().encode().split() for t in texts)]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = _docs(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copies(docs.union(docs), percent / 100).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in range(len(texts))}
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_bands_find_pairs_at_the_default_similarity(spark):
    texts = []
    for i in range(100):
        words = _words(1000 + i, 94).split()
        # Two changed words of 94 leave 80 of 100 shingles in common.
        texts += [" ".join(words), " ".join("other" if k in (30, 60) else w for k, w in enumerate(words))]
    assert near_copies.near_copies(_docs(spark, texts)).where("NOT kept").count() >= 97


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 5_000])
def test_edited_copies_without_their_original_stay_together(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    original, pick, texts = _words(50, 300).split(), random.Random(51), []
    for i in range(120):
        copy = list(original)
        for place in pick.sample(range(300), 3):
            copy[place] = f"other{i}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [(i, j) for i in range(120) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    group = list(range(120))
    for i, j in links:
        old, new = max(group[i], group[j]), min(group[i], group[j])
        group = [new if g == old else g for g in group]
    found = near_copies.near_copies(_docs(spark, texts), 0.85).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == group


def test_passage_of_very_many_documents_keeps_its_first_place(spark):
    # One passage fills most of the table, so its windows go on over several partitions.
    passage = _words(3, 60)
    texts = [f"{_words(100 + i, 25)} {passage} {_words(900 + i, 25)}" for i in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(6)
    found = repeated_passages.repeated_passages(docs).collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 500))
    assert all(r.first_doc_ids[0] == 0 and texts[r.doc_id].encode()[r.start:r.end].decode().strip() == passage for r in found)


def test_shared_passage_is_cut_from_the_later_text_only(spark):
    passage = _words(3, 55)
    texts = [f"{_words(4, 80)} {passage} {_words(5, 40)}", f"{_words(6, 33)} {passage} {_words(7, 90)}", _words(8, 200), *ODD_TEXTS]
    docs = _docs(spark, texts)
    found = repeated_passages.repeated_passages(docs)
    assert {(r.doc_id, tuple(r.first_doc_ids)) for r in found.collect()} == {(1, (0,))}
    clean = {r.doc_id: r for r in repeated_passages.without_repeats(docs, found).collect()}
    assert len(clean) == len(texts) and passage in clean[0].text and passage not in clean[1].text
    assert clean[1].text == f"{_words(6, 33)} {_words(7, 90)}"
    assert all(clean[i].text == t for i, t in enumerate(texts) if i != 1)
    assert repeated_passages.repeated_passages(docs.limit(0)).count() == 0


def test_paragraphs_with_a_changed_word_are_repeats(spark):
    texts, kept = [], []
    for i in range(60):
        words = _words(2000 + i, 50).split()
        own = [_words(3000 + 2 * i + k, 60) for k in range(2)]
        edited = " ".join("other" if k == 25 else w for k, w in enumerate(words))
        texts += [f"{own[0]}\n{' '.join(words)}", f"{own[1]}\n{edited}"]
        kept.append(own[1])
    docs = _docs(spark, texts)
    clean = repeated_passages.without_repeats(docs, repeated_passages.repeated_passages(docs)).orderBy("doc_id").collect()
    assert [r.text for r in clean[::2]] == texts[::2]
    assert sum(r.text.strip() == k for r, k in zip(clean[1::2], kept)) >= 57


def test_paragraph_of_many_documents_is_compared_once(spark):
    # Two wordings of one paragraph, each in hundreds of documents.
    words = _words(90, 50).split()
    wordings = [" ".join(words), " ".join(["other", *words[1:]])]
    docs = _docs(spark, [f"{_words(5000 + i, 8)}\n{wordings[i % 2]}" for i in range(400)])
    found = repeated_passages.repeated_passages(docs).collect()
    assert len(found) == 399 and {r.doc_id for r in found} == set(range(1, 400))


def test_benchmark_item_is_found_inside_a_text_and_with_words_changed(spark):
    item = _words(9, 40)
    changed = item.split()
    changed[5] = changed[20] = "other"
    texts = [f"{_words(10, 50)} {item} {_words(11, 50)}", f"{_words(12, 70)} {' '.join(changed)}", *[_words(i, 120) for i in range(20, 40)], *ODD_TEXTS]
    benchmark = spark.createDataFrame([(7, item), (8, _words(13, 30)), (9, None), (10, "")], "item_id long, text string")
    found = decontaminate.leaks(_docs(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 7), (1, 7)}
    assert decontaminate.leaks(_docs(spark, texts), benchmark.limit(0)).count() == 0


def test_long_benchmark_item_is_found(spark):
    item = _words(60, 300)
    texts = [f"{_words(61, 50)} {item} {_words(62, 50)}", *[_words(i, 120) for i in range(70, 90)]]
    benchmark = spark.createDataFrame([(7, item), (8, _words(63, 30))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(_docs(spark, texts), benchmark).collect()} == {(0, 7)}


def test_piece_ids_and_decoded_texts_are_those_of_the_library(spark, tokenizers):
    import sentencepiece

    model = os.path.join(tokenizers, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    pick = random.Random(0)
    texts = ODD_TEXTS + ["".join(pick.choice(a) for _ in range(150)) for a in ("ab", "the an", " \n=-", "lo ") for _ in range(25)]
    rows = pieces.decode(pieces.encode(_docs(spark, texts), model), model).orderBy("doc_id").collect()
    assert pieces.encode_and_decode(_docs(spark, texts), model).orderBy("doc_id").collect() == rows
    for row, text in zip(rows, texts):
        assert row.ids == library.encode(text or "")
        assert row.decoded == library.decode(row.ids)


def test_a_long_word_leaves_the_others_as_they_are(tokenizers):
    v = pieces.vocabulary(os.path.join(tokenizers, "piece_bpe_32k.model"))
    words = ["▁a", "x" * 3000, "▁the", "ab" * 2000, "▁end"]
    ids, sizes = pieces.encode_words(v, words)
    alone = [pieces.encode_words(v, [w])[0].tolist() for w in words]
    assert ids.tolist() == sum(alone, []) and sizes.tolist() == [len(a) for a in alone]


def test_token_counts_are_those_of_the_library(spark, tokenizers):
    from tokenizers import Tokenizer

    file = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    texts = ODD_TEXTS + ["\x1c\x1d a　b\x85 ² Ⅷ", "'ll 'LL  x", _words(1, 300)]
    rows = token_counts.count_tokens(_docs(spark, texts), file).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_every_reply_is_one_example_and_turns_read_back(spark):
    # Invented turns, some made of marker strings.
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|im_end|>\\<|"), (1, 2, None, None), (1, 3, "assistant", "b\\"), (1, 4, "us\ner", "<\\|"), (2, 0, "user", "x")]
    found = chat_format.training_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    out = found.select("conv_id", "example", "whole", chat_format.trainable_text().alias("reply"),
                       chat_format.read_turns(found["text"]).alias("turns")).orderBy("conv_id", "example").collect()
    assert [(r.conv_id, r.reply) for r in out] == [(1, "<|im_end|>\\<|"), (1, "b\\"), (1, ""), (2, "")]
    assert [(t.role, t.text) for t in out[2].turns] == [(r[2] or "", r[3] or "") for r in rows[:5]]
    assert [r.whole for r in out] == [False, False, True, True]


def test_top_k_matches_brute_force(spark):
    pick = np.random.default_rng(0)
    rows = [(i, pick.integers(-5, 6, 6).tolist()) for i in range(300)] + [(900, None), (901, [1, None]), (None, [1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k.exact_top_k(table, table.where("vec_id % 20 = 0"), 4).collect()}
    matrix = np.array([v for _, v in rows[:300]])
    for q in range(0, 300, 20):
        scores = matrix @ matrix[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:4]
        assert [found[q, r + 1] for r in range(4)] == [(i, scores[i]) for i in best]
    assert top_k.exact_top_k(table.limit(0), table, 4).count() == 0


def test_archives_give_pages_back(spark, tmp_path):
    # Invented pages: long enough for continuation records, equal, empty, and with a record marker inside.
    pages = [(1, "http://a b", _words(1, 20_000)), (2, None, _words(2, 300)), (3, "u", _words(2, 300)), (4, "u", None), (5, "u", ""), (6, "u", "é WARC/1.1\r\n" * 3)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives.write_archives(table.union(table.where("page_id < 4")), f"{tmp_path}/archives")
    rows = archives.read_archives(spark, f"{tmp_path}/archives").collect()
    found = {r.record_id: (r.type, r.refers_to, r.payload) for r in rows}
    name = archives.record_name
    assert len(rows) == len(pages) and found == {
        name(i): ("response", None, (h or "").encode()) if i != 2 else ("revisit", name(3), None) for i, _, h in pages}
    heads = [r.value for r in spark.read.text(f"{tmp_path}/archives").where("value RLIKE '^(WARC-(Date|Type|Profile)|Content-Length): '").collect()]
    kinds = [sum(h.startswith(k) for h in heads) for k in ("WARC-Type", "WARC-Date", "Content-Length", "WARC-Profile")]
    assert kinds[0] == kinds[1] == kinds[2] > len(pages) and kinds[3] == 1


def test_archives_of_other_writers_are_read(spark, tmp_path):
    # A made-up record with another kind of id and field names in another case.
    block = "HTTP/1.1 200 OK\r\n\r\n2\r\nhi\r\n0\r\n\r\n"
    record = f"WARC/1.1\r\nwarc-type:response\r\nWARC-RECORD-ID: <urn:uuid:12ab>\r\ncontent-length: {len(block)}\r\n\r\n{block}\r\n\r\n"
    (tmp_path / "other.warc").write_bytes(record.encode())
    assert [(r.record_id, r.payload) for r in archives.read_archives(spark, str(tmp_path)).collect()] == [("<urn:uuid:12ab>", b"hi")]


def test_languages_and_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    learned = language.learn_languages(docs.where("doc_id % 2 = 0"))
    judged = language.identify(docs.where("doc_id % 2 = 1 AND text IS NOT NULL"), learned).toPandas()
    assert (judged.lang == judged.lang_pred).mean() > 0.99
    odd = language.identify(_docs(spark, [None, "", "123", "½ ² ①"]), learned).collect()
    assert all((r.lang_pred, r.lang_score, r.lang_rejected) == ("und", 0.0, True) for r in odd)

    labelled = docs.select("doc_id", "text").join(labels, "doc_id")
    scored = toxicity.score_toxicity(labelled.where("doc_id % 2 = 1"), toxicity.learn_toxicity(docs, labels.where("doc_id % 2 = 0"))).toPandas()
    assert scored.toxicity[scored.toxic == 1].mean() > 0.5 > 0.2 > scored.toxicity[scored.toxic == 0].mean()
    assert 0 <= toxicity.score_toxicity(_docs(spark, [None, ""]), toxicity.learn_toxicity(docs, labels.limit(0))).collect()[0].toxicity <= 1
