"""Exact duplicates, middle filling and ranked search against plain versions, over small tables of made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from cinerank.llm import queries, ranked_search, text_tries
from cinerank.llm.middle_filling import fill_in_middle, rearranged_texts
from tests.llm.brute import fold

TEXTS = "doc_id long, text string, chars int, part string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_documents() -> list[tuple]:
    """Random prose with copies, odd texts, a very long text and clashing extra columns."""
    r = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["Über", "naïve", "日本", "x_y", "A1"]
    texts = [" ".join(r.choices(words, k=r.randint(1, 60))).replace("w7 ", "w7\n") for _ in range(150)]
    texts += [texts[3], texts[3] + " \n", texts[3].replace(" ", ""), "", None, " \t\n", "\n\n", "a\nb", "a<P>b\nc", "\nx"]
    texts += ["long line\n" * 90_000 + "w1 w2 w3" * 9_000, "long"]
    return [(k, text, 0, "clash") for k, text in enumerate(texts)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = made_up_documents()
    spark.createDataFrame(docs, TEXTS).repartition(5).write.parquet(f"{folder}/documents.parquet")
    items = [(k, docs[3 * k][1]) for k in range(12)] + [(3, "w1 w2"), (3, "w1 w2"), (50, None), (51, "?!"), (None, "Über w9")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, docs, items


@pytest.mark.parametrize("trie_bytes", [text_tries.TRIE_BYTES, 2000])
def test_exact_duplicates_equal_a_plain_grouping(spark, tables, monkeypatch, trie_bytes):
    monkeypatch.setattr(text_tries, "TRIE_BYTES", trie_bytes)
    folder, docs, _ = tables
    groups = defaultdict(list)
    for doc_id, text, *_ in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = [(doc_id, min(rows)[1], len(rows), doc_id == min(rows)[1], hashlib.sha256(text.encode()).hexdigest())
                for text, rows in groups.items() for _, doc_id in rows]
    found = queries.exact_duplicates(spark, folder)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_repeated_rows_and_missing_ids_keep_one_row(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "ab"), (None, "a b"), (None, "c"), (None, "c")], TEXTS[:24])
    rows = text_tries.mark_exact_duplicates(docs).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"], r["kept"]) for r in rows) == [
        (0, 0, 2, False), (0, 0, 2, True), (0, 1, 4, False), (1, 1, 4, False), (1, 1, 4, False), (1, 1, 4, True)]
    assert text_tries.mark_exact_duplicates(docs.limit(0)).count() == 0


def plain_arrangement(doc_id: int, text: str) -> tuple:
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    a, b, _, d = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or re.search("<[PSM]>", text):
        return len(units), "plain", None, None, text
    low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, low), (low, high), (high, None)))
    if d % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middle_filling_equals_a_plain_version_and_restores_texts(spark, tables):
    folder, docs, _ = tables
    found = queries.middle_filling(spark, folder)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    made = {doc_id: plain_arrangement(doc_id, text or "") for doc_id, text, *_ in docs}
    assert sorted(map(tuple, found.collect())) == [
        (doc_id, *made[doc_id][:4], sha(made[doc_id][4]), sha(text or "")) for doc_id, text, *_ in docs]
    texts = rearranged_texts(fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))).collect()
    assert {row["doc_id"]: row["text"] for row in texts} == {k: value[4] for k, value in made.items()}
    twice = spark.createDataFrame([(None, "a\nb"), (None, "a\nb"), (4, "x"), (4, "y\nz")], TEXTS[:24])
    assert rearranged_texts(fill_in_middle(twice)).count() == 4
    assert queries.digest_and_restore(fill_in_middle(twice)).count() == 4
    assert queries.digest_and_restore(fill_in_middle(twice.limit(0))).count() == 0


def plain_search(docs, items, k=50) -> list[tuple]:
    counts = {doc_id: Counter(TERM.findall(fold(text))) for doc_id, text, *_ in docs}
    n_docs, total = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    containing = Counter(term for c in counts.values() for term in c)
    terms = defaultdict(set)
    for item, text in items:
        terms[item] |= set(TERM.findall(fold(text)))
    out = []
    for item, wanted in terms.items():
        scored = []
        for doc_id, c in counts.items():
            m = 50 + 50 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * containing[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t])
            scored += [(-score, doc_id)] if score > 0 else []
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return out


@pytest.mark.parametrize("k, block_bytes, group_terms", [(50, 1000, 1 << 17), (3, 2000, 40), (50, 4 << 20, 1 << 17)])
def test_ranked_search_equals_scoring_all_documents(spark, tables, monkeypatch, tmp_path, k, block_bytes, group_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", block_bytes)
    folder, docs, items = tables
    ranked_search.build_index(spark.read.parquet(f"{folder}/documents.parquet"), str(tmp_path / "index"))
    found = ranked_search.search_index(spark.read.parquet(str(tmp_path / "index")),
                                       spark.read.parquet(f"{folder}/benchmark.parquet"), k, group_terms)
    key = lambda row: (row[0] is None, row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_search(docs, items, k), key=key)


def test_ranked_search_of_nothing(spark, tables, tmp_path):
    folder, *_ = tables
    assert queries.ranked_documents(spark, folder).columns == ["item_id", "rank", "doc_id", "score"]
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    ranked_search.build_index(docs.limit(0), str(tmp_path / "index"))
    index = spark.read.parquet(str(tmp_path / "index"))
    assert ranked_search.search_index(index, items).count() == 0
    assert ranked_search.search_index(index, items.limit(0)).count() == 0
