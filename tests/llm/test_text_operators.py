"""Text-preparation operators against brute-force versions and exact round trips, odd rows included."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from storeaudit.llm import (chat, decontaminate, edit_counts, html_text, packing, quality, repeats, simhash_dedup,
                            suffix_tree, topk)
from storeaudit.llm.tokens import WordEncoder

WORDS = "the of and river stone Über naïve running, over. under 42 lamp glass winter summer path".split()
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def passage(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", str(draw.randrange(99))]) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, periodic, empty, null and very long ones."""
    long, shared = passage(1, 400), passage(2, 60)
    return [long, long, long.replace("river", "brook", 1), shared + " " + passage(3, 90), passage(4, 50) + shared, "", None,
            "ab " * 300, "\n \t", "one", "é" * 250, passage(5, 30_000), "<|endoftext|> Word.", passage(6, 80)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, _text string").repartition(3)


def test_near_duplicates_match_all_pairs(docs):
    found = simhash_dedup.clusters(docs).collect()
    codes = np.array([r["fingerprint"] for r in found]).view(np.uint64)
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    component = np.arange(len(codes))
    while True:
        lowest = np.array([component[row].min() for row in near])
        if (lowest == component).all():
            break
        component = lowest
    for c in set(component.tolist()):
        members = [r for r, own in zip(found, component) if own == c]
        ids = [r["doc_id"] for r in members if r["doc_id"] is not None]
        assert {r["component_id"] for r in members} == {min(ids, default=None)}
    assert simhash_dedup.one_of_each(docs).count() == len(set(component.tolist()))


def test_hierarchical_index_finds_every_close_pair():
    draw = np.random.default_rng(5)
    codes = np.unique(draw.integers(0, 1 << 12, 700).astype(np.uint64) << np.uint64(40))
    codes = codes[np.argsort(simhash_dedup.gray_rank(codes))]
    found = {(int(a), int(b)) for x, y in simhash_dedup.close_pairs(codes, np.zeros(len(codes), int), 2) for a, b in zip(x, y)}
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    assert found == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j}


def test_repeated_passages_match_brute_force(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        expected[(doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())] += 1
    assert Counter(map(tuple, repeats.removal_report(docs.select("doc_id", "text")).collect())) == expected
    left = repeats.without_repeats(docs)
    assert left.columns == docs.columns and left.filter("text = 'one'").count() == 1


def test_repeats_dealt_to_several_groups_are_still_found(docs, monkeypatch):
    plain = sorted(map(str, repeats.removal_report(docs).collect()))
    monkeypatch.setattr(repeats, "HOT_RUNS", 1)
    assert sorted(map(str, repeats.removal_report(docs).collect())) == plain


def test_benchmark_items_are_found_and_clean_documents_kept(spark):
    item, other = passage(20, 40), passage(21, 25)
    edited = item.split()
    edited[0] = "changed"
    rows = [(1, passage(22, 80) + " " + item.upper() + " " + passage(23, 50)), (2, " ".join(edited)), (3, passage(24, 300)),
            (4, None), (5, " ".join(item.split()[:20])), (6, "yes"), (7, "yes it is")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(9, item), (8, other), (7, None), (6, " "), (5, "Yes!")], "item_id bigint, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.contamination(docs, items).collect()}
    assert found == {(1, 9), (2, 9), (6, 5)}
    assert {r["doc_id"] for r in decontaminate.decontaminated(docs, items).collect()} == {3, 4, 5, 7}
    assert decontaminate.contamination(docs, items.limit(0)).count() == 0


def test_packing_is_whole_gapless_and_tight(docs):
    rows = packing.pack_documents(docs, VOCABULARY, capacity=256).collect()
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for members in by_sequence.values():
        at = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert len(by_sequence) <= -(-sum(r["length"] for r in rows) // 256) + 1
    whole = Counter()
    encoder = WordEncoder(VOCABULARY).tokenizer
    for r in docs.collect():
        ids = np.array([*encoder.encode(r["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        whole.update((r["doc_id"], k, zlib.crc32(ids[at:at + 256].tobytes())) for k, at in enumerate(range(0, len(ids), 256)))
    assert Counter((r["doc_id"], r["piece"], r["ids_crc32"]) for r in rows) == whole


def test_edited_counts_equal_a_new_count():
    encoder, draw = WordEncoder(VOCABULARY), random.Random(3)
    for _ in range(40):
        text = passage(draw.randrange(999), draw.choice([0, 3, 400]))
        tree = edit_counts.TokenTree(text, encoder)
        for _ in range(8):
            start, length = draw.randint(-2, len(text) + 3), draw.choice([0, 1, 5, 700])
            new = "".join(draw.choice(["a", " ", "bc. ", "Q"]) for _ in range(draw.choice([0, 1, 9, 2000])))
            tree.edit(start, length, new)
            at = min(max(start, 0), len(text))
            text = text[:at] + new + text[min(at + length, len(text)):]
            assert tree.text == text
            assert tree.tokens == len(encoder.tokenizer.encode(text, add_special_tokens=False).ids)


def test_top_inner_products_match_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.integers(-3, 4, 6) / 4 for i in range(300)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (903, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(4)
    found: dict[int, list] = {}
    for r in topk.top_inner_products(table, table["vec_id"] % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    scaled = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    for query in range(0, 300, 50):
        scores = sorted((-int(v @ scaled[query]), i) for i, v in scaled.items() if i != query)[:5]
        assert found.pop(query) == [(i, -s) for s, i in scores]
    assert not found


def test_chat_windows_read_back_to_the_turns(spark):
    # made-up turns, some with control strings
    said = ["", None, "a\\b <|end|> </s>[INST] ok [/INST]", "<<SYS>> \\<|", "x " * 2000, "short", passage(30, 900)]
    turns = [(1, 0, "system", "Be brief.")] + [(1, k + 1, ("user", "assistant")[k % 2], said[k % 7]) for k in range(40)]
    turns += [(2, None, None, None), (None, 1, "assistant", "alone")]
    windows = chat.chat_windows(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string"))
    assert windows.filter("conv_id = 1").count() > 3
    assert windows.filter("conv_id = 1 AND NOT startswith(text, '<|start|>system\nBe brief.')").count() == 0
    got = {r["conv_id"]: r for r in chat.window_digests(windows).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own) and got[conv]["loss_chars"] == len(loss)
        assert got[conv]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()


def test_quality_ranks_held_out_documents(spark):
    rows = [(i, passage(i, 60) if i % 2 else " ".join(w + "###" for w in passage(i, 40).split()), i % 2) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (500, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(7, None), (None, 1)], "doc_id bigint, quality int")
    model = quality.learn(docs, labels)
    score = docs.select("doc_id", quality.quality_score(model).alias("s"), quality.held_out().alias("h")).collect()
    unseen = [(r["s"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in score if r["h"] and r["doc_id"] != 500]
    assert len(unseen) > 30 and np.mean(unseen) > 0.95 and all(0 <= r["s"] <= 1 for r in score)
    assert quality.learn(docs, labels.limit(0)) is None


def test_likelihood_base_is_exact_and_the_tree_predicts_better(spark):
    draw = random.Random(4)
    follow = {w: draw.sample(WORDS, 3) for w in WORDS}

    def chain() -> str:
        words = [draw.choice(WORDS)]
        for _ in range(200):
            words.append(draw.choice(follow[words[-1]]))
        return " ".join(words)

    rows = [(i, chain()) for i in range(60)] + [(60, None), (61, "never seen words"), (62, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, docs["doc_id"] < 40).collect()}
    tokens = {i: [*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if i < 40 for w in t)
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert found[i]["base_score"] == pytest.approx(base) and found[i]["n_tokens"] == len(words)
        assert found[i]["n_known"] == sum(counts[w] > 0 for w in words) and found[i]["train_tokens"] == total
    assert all(found[i]["score"] > 0.8 * found[i]["base_score"] for i in range(40, 60))


def test_rare_contexts_are_learnt_in_a_large_corpus(spark):
    # made-up texts: "left" is always followed by "right", in less than one of 10,000 words
    filler = [" ".join(random.Random(k).choices(WORDS, k=2_000)) for k in range(150)]
    rows = [(k, t + " left right" * (k < 20)) for k, t in enumerate(filler)] + [(900, "left right"), (901, "right left")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in suffix_tree.score_texts(docs, docs["doc_id"] < 900).collect()}
    assert found[900]["base_score"] == pytest.approx(found[901]["base_score"])
    assert found[900]["score"] > found[900]["base_score"] + 3 and found[900]["score"] > found[901]["score"] + 3


def page(menu: str, main: str, extra: str) -> str:
    body = "".join(f"<p>{passage(k, 60)}</p>" for k in range(4))
    return (f"<html><head><title>T</title><script>var a='</p>';</script></head><body><{menu}><ul><li><a href='/'>Home</a></li>"
            f"<li><a href='/x'>News</a></li></ul></{menu.split()[0]}><{main}><h1>Title</h1>{body}</{main.split()[0]}>{extra}</body></html>")


def test_main_text_of_pages_with_and_without_own_tags(spark):
    expected = " ".join(["Title", *(passage(k, 60) for k in range(4))])
    known = [page("nav", "article", "<footer>&copy; Site</footer>") + " " * k for k in range(40)]
    other = [page('div class="menu"', 'div class="content"', '<div id="footer">Made by us.</div>'),
             page('div id="navbar"', "main", '<div class="comments"><p>Nice, thanks.</p></div>')]
    rows = list(enumerate(known + other)) + [(90, None), (91, ""), (92, "<p")]
    pages = spark.createDataFrame(rows, "page_id bigint, html string")
    found = {r["page_id"]: r["text"] for r in html_text.main_texts(pages, html_text.learn(pages)).collect()}
    assert all(found[k] == expected for k in range(len(known + other)))
    assert found[90] == found[91] == ""


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash_dedup.clusters(docs).count() == repeats.removal_report(docs).count() == 0
    assert packing.pack_documents(docs, VOCABULARY).count() == suffix_tree.score_texts(docs, docs["doc_id"] > 0).count() == 0
    assert html_text.learn(spark.createDataFrame([], "page_id bigint, html string")) is None
