"""The text operators against plain versions, exact round trips and held-out texts."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cinerank.llm import repeated_passages
from cinerank.llm.decontamination import find_benchmark_passages, hit_words
from cinerank.llm.katz import RARE, _discounted, _unpack, score_katz, train_katz
from cinerank.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from cinerank.llm.neighbours import nearest_neighbours
from cinerank.llm.quality import score_quality, train_quality
from cinerank.llm.simple8b import decode_words, encode_words
from cinerank.llm.site_templates import digests_outside_text, extract_main_text, main_text, site_templates
from cinerank.llm.suffix_intervals import repeated_starts
from cinerank.llm.tokens import UnitEncoder, tokenizer_path
from cinerank.llm.toxicity import score_toxicity, train_toxicity
from cinerank.llm.words import combine
from tests.llm import brute

TEXTS = "doc_id long, text string"
ODD_TEXTS = ["a  b", "  lead", "trail  ", "x\n\ny z", "a \n b", "tab\tx y", "nb sp ace", " ", "", None, "I'm you'll 's",
             "Σίσυφος ΑΣ b", "\x1c a\x1cb \x85c d", "a <|endoftext|> b", "ÀÉÿ× a÷b ñ—, x,— y", "É!! Ünï##\nfoo.bar", "x²³ ½a"]


@pytest.mark.parametrize("name, keeps_space", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_units_encode_like_whole_texts(name, keeps_space):
    encoder = UnitEncoder(open(tokenizer_path(name), encoding="utf-8").read(), keeps_space)
    untouched = Tokenizer.from_file(tokenizer_path(name))
    texts = [*ODD_TEXTS, "x<|endoftext|>", "<|ENDOFTEXT|>", "<|endoftext|><|endoftext|> a", "<|endof", "text|>", "end"]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        expected = untouched.encode(text or "", add_special_tokens=False).ids
        assert ids[offsets[i]:offsets[i + 1]].tolist() == expected, repr(text)


def test_an_item_id_with_two_texts_counts_once(spark):
    docs = spark.createDataFrame([(1, "one two and three four")], TEXTS)
    items = spark.createDataFrame([(5, "one two"), (5, "three four")], "item_id long, text string")
    for block_bytes in (1, 1 << 20):
        assert find_benchmark_passages(docs, items, block_bytes=block_bytes).first()["items"] == ["5"]


def test_word_aligned_coding_round_trip():
    r = np.random.default_rng(0)
    wide = np.array([2 ** 64 - 1, 2 ** 60, 2 ** 60 - 1, 0], np.uint64)
    for values in (r.integers(0, 49000, 5003), r.integers(0, 2, 999), np.zeros(0), np.r_[r.integers(0, 3, 600).astype(np.uint64), wide]):
        assert (decode_words(encode_words(values)) == values.astype(np.uint64)).all()


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_benchmark_passages(spark, block_bytes):
    long = " ".join(f"n{i}" for i in range(20))
    docs = [(1, "a b c d e"), (2, None), (3, ""), (4, "The the the THE the."), (5, "x " * 30 + long), (5, "a"), (6, "é, É b")]
    items = [(1, "b c"), (2, "the the"), (3, None), (4, " ".join(long.split()[2:16])), (5, "x"), (5, "x"), (6, "É B")]
    table = spark.createDataFrame(docs, TEXTS).withColumn("n_words", F.lit("clash"))
    found = find_benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    rows = found.select("doc_id", "n_words", hit_words().alias("hit"), F.array_sort("items").alias("items")).collect()
    assert sorted(tuple(r) for r in rows) == brute.benchmark_hits(docs, items)


@pytest.mark.parametrize("n, percent, block", [(3, 90, 512), (5, 80, 16)])
def test_near_duplicate_groups(spark, n, percent, block):
    docs = brute.copied_texts(5, groups=8, copies=25)
    table = spark.createDataFrame(docs, TEXTS)
    rows = near_duplicate_groups(table, n, percent, block=block).select("doc_id", "n_shingles", "component_id").collect()
    expected = brute.near_duplicates(docs, n, percent)
    assert sorted(tuple(r) for r in rows) == expected
    if percent == 80:
        kept = sorted(r["doc_id"] for r in keep_one_of_each_group(table).collect())
        assert kept == sorted({d for d, size, least in expected if d == least or not size})


def test_suffix_intervals():
    r = np.random.default_rng(1)
    for _ in range(100):
        symbols, length = r.integers(0, r.integers(1, 5), r.integers(1, 200)), int(r.integers(7, 25))
        rows = [tuple(symbols[i:i + length]) for i in range(len(symbols))]
        expected = [len(x) == length and rows.count(x) > 1 for x in rows]
        assert repeated_starts(symbols, length).tolist() == expected


@pytest.mark.parametrize("anchor_segments", [1000, 3])
def test_repeated_passages(spark, monkeypatch, anchor_segments):
    monkeypatch.setattr(repeated_passages, "ANCHOR_SEGMENTS", anchor_segments)
    pick = random.Random(2)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randrange(2, 6))) for _ in range(300)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    shared = [text(15) for _ in range(4)]
    docs = [(i, " ".join([text(pick.randrange(20)), pick.choice(shared), text(9)])) for i in range(80)]
    docs += [(900, None), (901, ""), (902, "ab" * 100), docs[3], docs[3], (904, shared[0])]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(docs, TEXTS), 40, 12).collect()
    rows = [(r["doc_id"], r["n_bytes"], sum(s["end"] - s["begin"] for s in r["removed"]), bytes(r["kept"])) for r in found]
    assert sorted(rows) == brute.without_repeats(docs, 40)


def test_main_text(spark):
    page = ("<html><head><title>T</title></head><body><header>Site</header><div class='cookie-notice'>We use</div><article>"
            "<header><h1>Head&amp;line</h1></header><p>One <b>two</b>three<br>four&nbsp;five<p>six<div class=share>Share</div>"
            "<form>Sub</form><script>x='</p>'</script></article><article class=comment>I disagree with all of this</article>")
    assert main_text(page, set()) == "Head&line One twothree four five six"
    # Without an article element, only counting tells what the site repeats.
    rows = [(i, f"http://a.example/{i}", f"<body><div><span>Call us</span></div><p>Story {i}</p>") for i in range(6)] + [(7, None, None)]
    texts = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in texts} == {**{i: f"Story {i}" for i in range(6)}, 7: ""}


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><article><p>Long story</article></div>", "Long story"),
    ("<div class='content sidebar-left'><article><p>Long story</article></div><article>More</article>", "Long story More"),
    ("<div class='post no-comments'><article>One</article></div><div class='post no-comments'><article>Two</article></div>", "One Two"),
    ("<form id=page><nav><a>Menu</a></nav><article><p>Long story</article><p>Sign up</form>", "Long story"),
    ("<form><div class=sidebar-left><p>Long story<p>without article</div><div class=ad>Buy</div></form>", "Long story without article"),
    ("<main><header><h1>Title</h1></header><article>One</article><p>Between</p><article>Second</article></main>", "Title One Between Second"),
    ("<article>Story</article><aside><article>Teaser</article></aside><div class=related><article>Teaser</article></div>", "Story"),
    ("<main><article>Story</article><div class=comments><p>A far longer comment on it</p></div></main>", "Story"),
    ("<article class='post comments-open'>One</article><article class='post comments-open'>Two</article>", "One Two"),
])
def test_names_do_not_cost_a_page_its_text(page, text):
    assert main_text(f"<html><body>{page}</body></html>", set()) == text


def test_templates_by_number_of_pages(spark):
    notice = "<div class=x>The office is closed</div>"
    rows = [(i, f"http://big.example/{i}", f"<main>{notice if i < 5 else ''}<p>Story {i} of <b>York</b> today</p></main>") for i in range(60)]
    # One article on three pages that differ elsewhere.
    rows += [(100 + i, f"http://small.example/{i}", f"<div>Menu {i}</div><div><article><div>Copied</div><ul><li>story</ul></article></div>")
             for i in range(3)]
    texts = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in texts} == {
        **{i: f"Story {i} of York today" for i in range(60)}, **{100 + i: "Copied story" for i in range(3)}}


def test_template_counts_equal_a_plain_count(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/pages.parquet").select("page_id", "url", "html")
    # Menus, named or not, are counted like everything else outside the articles.
    made = [(10**9 + i, "http://Shop.example:80/x?" + str(i), f"<nav><a>Home</a></nav><div><i>Sale {i % 3}</i></div>"
             f"<article>Item {i // 2}</article><footer>{i}</footer>") for i in range(9)]
    rows = pages.collect() + [(*r,) for r in made] + [(5, None, None), (6, "odd", "<nav>")]
    pages_with: dict = {}
    for _, url, source in rows:
        host = (urlsplit(url or "").hostname or "") if "//" in (url or "") else ""
        content, found = digests_outside_text(source or "")
        for digest in found:
            pages_with.setdefault((host, digest), {}).setdefault(content, set()).add((url, source))
    expected = Counter()
    for (_, digest), contents in pages_with.items():
        if len(contents) >= 3:
            expected[digest] += len(set().union(*contents.values()))
    found = site_templates(pages.unionByName(spark.createDataFrame(rows[-11:], pages.schema)))
    counts = found.select(F.explode("template").alias("digest")).groupBy("digest").count().collect()
    assert {r["digest"]: r["count"] for r in counts} == expected and len(expected) > 4


def test_neighbours_have_true_distances(spark):
    r = np.random.default_rng(3)
    x = r.normal(size=(600, 16)).astype("f4")
    x[5] = x[4]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found, hits = nearest_neighbours(table, F.col("vec_id") % 20 == 0).toPandas(), 0
    for query, near in found.groupby("query_id"):
        distance = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        near = near.sort_values("rank")
        assert np.allclose(near["score"], distance[near["vec_id"]], rtol=1e-12) and near["rank"].tolist() == list(range(1, 11))
        hits += len(set(near["vec_id"]) & set(np.argsort(distance)[:10]))
    assert hits >= 0.9 * len(found) and len(found) == 300


@pytest.mark.parametrize("distinct, copies", [(1, 1), (2, 1), (8, 1), (30, 1), (3, 7)])
def test_small_tables_give_all_neighbours_asked_for(spark, distinct, copies):
    x = np.tile(np.random.default_rng(5).normal(size=(distinct, 16)), (copies, 1))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") < 4).groupBy("query_id").count().collect()
    expected = min(10, len(x) - 1)
    assert {r["query_id"]: r["count"] for r in found} == ({i: expected for i in range(min(4, len(x)))} if expected else {})


def test_backoff_chances_add_up_to_one(spark):
    pick = random.Random(4)
    words = [f"v{i}" for i in range(12)]
    docs = [(i, " ".join(pick.choices(words, range(1, 13), k=pick.randrange(12)))) for i in range(60)] + [(99, None)]
    model = train_katz(spark.createDataFrame(docs, TEXTS), vocabulary_size=8)
    assert abs(model.chance.sum() - 1) < 1e-12
    total = np.zeros((2, len(model.chance)))
    for row in spark.read.parquet(f"{model.path}/pairs").collect():
        keys, counts = _unpack(bytes(row["keys"])), np.frombuffer(row["counts"], "<i8")
        history, word = (keys >> np.uint64(20)).astype(int), (keys & np.uint64((1 << 20) - 1)).astype(int)
        np.add.at(total[0], history, 10 ** model.history[history] * _discounted(counts, model.pair_factors))
        np.add.at(total[1], history, model.chance[word])
    links = spark.read.parquet(f"{model.path}/links").toPandas()
    value = {key: x for row in spark.read.parquet(f"{model.path}/link_values").collect()
             for key, x in zip(np.frombuffer(row["links"], "<u8"), np.frombuffer(row["link_values"], "<f8"))}
    of_rare = links[links["history"] == RARE].groupby("before")
    for before, after in of_rare:
        before = np.uint64(before % 2 ** 64)
        more = [10 ** value[x] - 1 for x in combine(np.full(len(after), before), after["word"].to_numpy().view(np.uint64))]
        assert np.isclose(10 ** value[before] * (1 + (after["lower"] * more).sum()), 1)
    links = links[links["history"] != RARE]
    np.add.at(total[0], links["history"], 10 ** model.history[links["history"]] * _discounted(links["n"].to_numpy(), model.pair_factors))
    np.add.at(total[1], links["history"], links["lower"])
    seen = total[0] > 0
    assert seen.sum() + len(of_rare) > 8 and np.allclose((total[0] + 10 ** model.backoff * (1 - total[1]))[seen], 1)
    texts = [(1, "v11 v11"), (2, "v11 never"), (3, None), (3, None)]
    rows = {r["doc_id"]: r for r in score_katz(spark.createDataFrame(texts, TEXTS), model).collect()}
    assert [(rows[i]["n_tokens"], rows[i]["n_known"]) for i in (1, 2, 3)] == [(3, 3), (3, 2), (1, 1)]
    assert all(-50 < r["score"] < 0 for r in rows.values())


@pytest.mark.parametrize("size", [0, 1, 5])
def test_pairs_of_rare_words_keep_their_own_counts(spark, size):
    pick = random.Random(8)
    words = [f"v{i}" for i in range(12)]
    docs = [(i, " ".join(pick.choices(words, range(1, 13), k=pick.randrange(12)))) for i in range(60)]
    docs += [(100 + i, "left right") for i in range(3)] + [(110, "left"), (111, "right"), (112, "never seen before")]
    table = spark.createDataFrame(docs, TEXTS)
    train = table.where("doc_id < 112")
    expected, found = ({r["doc_id"]: r for r in score_katz(table, train_katz(train, **limit)).collect()}
                       for limit in ({}, {"vocabulary_size": size}))
    for i, row in expected.items():
        assert np.allclose(found[i][1:], row[1:], rtol=1e-5), docs[i % 100]


def test_segments_of_many_texts_take_little_memory():
    pick = random.Random(9)
    texts = ["".join(pick.choices("abcdefgh ", k=2000)) for _ in range(2000)]
    batch = pa.record_batch({"id": pa.array(range(len(texts))), "text": pa.array(texts)})
    tracemalloc.start()
    try:
        found = sum(part.num_rows for part in repeated_passages._find_segments(iter([batch]), 400, 100))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > len(texts) and peak < 100 << 20


def test_models_tell_held_out_texts_apart(spark):
    """Insults and junk here are made up for the test."""
    pick = random.Random(6)
    words = ["".join(pick.choice("aeioulnrst") for _ in range(pick.randrange(3, 9))) for _ in range(400)]
    docs, labels = [], []
    for i in range(400):
        text = pick.choices(words, k=40)
        toxic, good = i % 4 == 0, i % 3 > 0
        if toxic:
            text[5:5] = pick.choices(["dumbhead", "blockhead", "fumblewit"], k=3)
        docs.append((i, " ".join(text) + "." if good else " ".join(w.upper() + "!!" for w in text)))
        labels.append((i, int(good), int(toxic)))
    table = spark.createDataFrame(docs, TEXTS)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    odd = [(1, "a du.mb.he.ad here"), (2, "such a d u m b h e a d"), (3, " ".join(words[:30])), (4, None), (5, "")]
    toxicity = train_toxicity(table, marks.where("doc_id < 300"))
    score = {r["doc_id"]: r["toxicity"] for r in score_toxicity(table, toxicity).collect()}
    assert np.mean([(score[i] >= 0.5) == bool(t) for i, _, t in labels if i >= 300]) > 0.95
    gapped = {r["doc_id"]: r["toxicity"] for r in score_toxicity(spark.createDataFrame(odd, TEXTS), toxicity).collect()}
    assert min(gapped[1], gapped[2]) > 0.5 > max(gapped[3], gapped[4], gapped[5])
    quality = train_quality(table, marks.where("doc_id < 300"))
    grade = {r["doc_id"]: r["expected_grade"] for r in score_quality(table, quality).collect()}
    assert np.mean([(grade[i] >= 0.5) == bool(q) for i, q, _ in labels if i >= 300]) > 0.95


def test_quoted_insults_stay_insults(spark):
    """Insults here are made up for the test; every one is in some clean texts too."""
    pick = random.Random(7)
    make = lambda letters: ["".join(pick.choice(letters) for _ in range(pick.randrange(3, 9))) for _ in range(200)]
    words, insults = make("aeioulnrst") + make("аеиоулнрст"), ["dumbhead", "fumblewit", "жбыщгэф", "цмюгхыб"]
    docs, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        bad = pick.choices(insults, k=3) if toxic else insults if i % 50 == 1 else []
        docs.append((i, " ".join(pick.choices(words, k=30) + bad)))
        labels.append((i, int(toxic)))
    model = train_toxicity(spark.createDataFrame(docs, TEXTS), spark.createDataFrame(labels, "doc_id long, toxic int"))
    texts = [(i, f"{words[i]} {w} {words[-i - 1]}") for i, w in enumerate(insults + words[100:104] + words[300:304])]
    score = {r["doc_id"]: r["toxicity"] for r in score_toxicity(spark.createDataFrame(texts, TEXTS), model).collect()}
    assert min(score[i] for i in range(4)) > 0.5 > max(score[i] for i in range(4, 12))


def test_pipeline_on_odd_tables(spark, small_dir):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.count() > 0
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_dir).collect() == []


def test_unseen_words_have_a_chance_when_all_others_are_frequent(spark):
    model = train_katz(spark.createDataFrame([(k, "a b") for k in range(10)], TEXTS))
    texts = spark.createDataFrame([(1, "c"), (2, "a b"), (3, "a c"), (4, "")], TEXTS)
    score = {row["doc_id"]: row["score"] for row in score_katz(texts, model).collect()}
    assert all(np.isfinite(value) and value < 0 for value in score.values())
    assert score[2] > score[3] and score[2] > score[1]
