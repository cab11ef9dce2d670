"""Corpus operators against plain Python, on small rows built here: all texts are made up for the tests."""

import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

import corpus_pipeline
from nestflow.llm import (
    byte_pairs, context_model, decontamination, group_join, neighbour_quality, page_text, quality_trees, token_files, toxicity, url_rules,
)

LONG = " ".join(f"word{i % 700}" for i in range(9000))
ODD_TEXTS = [None, "", " \n\t ", "x", "x", "É é \x1c \u2028 ok", "one two", LONG, LONG, "the " * 200, "a|b #c $d\n\na|b #c $d"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with an extra column that is named like a result."""
    return spark.createDataFrame([(i, t, "extra") for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, score string").repartition(3)


def words(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("settings, percent, length", [({}, 90, 3), ({"percent": 80, "length": 5}, 80, 5)])
def test_similar_documents_match_every_pair(spark, settings, percent, length):
    base = [f"w{i}" for i in range(120)]
    texts = ODD_TEXTS + [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 120, 7)] + [" ".join(base), " ".join(base[:110])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = lambda w: zip(*(w[i:] for i in range(length)))
    sets = [frozenset(runs(w)) if len(w) >= length else frozenset([tuple(w)] if w else []) for w in map(words, texts)]
    component, links = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = [new if c == old else c for c in component]
    assert max(links) > 3
    want = {(i, len(s), component[i], links[i]) for i, s in enumerate(sets)}
    assert {tuple(r) for r in group_join.join_similar(docs, **settings).collect()} == want
    assert group_join.join_similar(docs.limit(0), **settings).count() == 0


def test_members_asking_in_different_slices_are_linked_once(spark):
    shingles = np.arange(50, dtype=np.uint64).tobytes()
    # Each slice gets its own asking member first.
    rows = [(7, part, False, part == i, i, 1, shingles) for part in range(3) for i in sorted(range(3), key=lambda i: i != part)]
    table = spark.createDataFrame(rows, "group long, slice int, is_query boolean, asks boolean, id long, copies long, shingles binary")
    found = group_join.link_groups(table.coalesce(1), 90).collect()
    assert {i: sum(r.links for r in found if r.id == i) for i in range(3)} == {0: 2, 1: 2, 2: 2}
    assert {r.component for r in group_join.connected_sets(spark.createDataFrame([r for r in found if r.other is not None], "id long, other long, links long")).collect()} == {0}


def test_training_text_keeps_one_of_each_group_of_near_copies(spark):
    base = [f"w{i}" for i in range(200)]
    changed = [f"new{i}" if i in (40, 80, 120, 160) else w for i, w in enumerate(base)]
    texts = [" ".join(base), " ".join(changed), " ".join(base[100:] + base[:40])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}


def test_documents_without_an_id_stay_in_the_training_text(spark):
    rows = [(1, "one two three"), (2, "one two three"), (None, "a text of its own"), (None, "and one more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.text for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == ["a text of its own", "and one more", "one two three"]


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 200).selectExpr("id", "id - 1 as other")
    assert {r.component for r in group_join.connected_sets(edges).collect()} == {0}


def test_benchmark_passages_match_direct_search(spark, odd):
    items = [(1, "word1 word2 word3 word4 word5 word6 word7 word8 word9 word10 word11 word12 word13 word14"), (10, "X"), (2, None), (3, ""), (4, "the the")]
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    cut = lambda t: split.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    windows = defaultdict(set)
    for item, text in items:
        w = cut(text)
        n = min(13, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[i : i + n])].add(item)
    want = {}
    for doc, text in enumerate(ODD_TEXTS):
        w, hit, found = cut(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        want[doc] = (len(w), len(hit), sorted(map(str, found)), bool(hit) and 20 * len(hit) >= len(w))
    got = decontamination.find_benchmark_passages(odd, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got} == want


def test_context_model_counts_and_probabilities(odd):
    from pyspark.sql import functions as F

    rows = {r.doc_id: r for r in context_model.score_documents(odd.withColumn("train", F.col("doc_id") != 5)).collect()}
    train = defaultdict(int)
    for i, t in enumerate(ODD_TEXTS):
        for w in words(t) + [b"\n"]:
            train[w] += i != 5
    total, known = sum(train.values()), sum(n > 0 for n in train.values())
    for i, t in enumerate(ODD_TEXTS):
        w = words(t) + [b"\n"]
        base = sum(np.log10((train[x] + 1) / (total + known + 1)) for x in w)
        assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(w), sum(train[x] > 0 for x in w), total)
        assert rows[i].base_score == pytest.approx(base) and rows[i].score < 0
    assert rows[9].score > rows[9].base_score / 5  # a repeated word becomes cheap


def test_new_words_are_spelled_from_every_sequence_seen(spark, monkeypatch):
    monkeypatch.setattr(context_model, "CHUNK", 50_000)
    random = np.random.default_rng(0)
    train = sorted({bytes(w) for w in random.integers(97, 123, (260_000, 8), np.uint8)}) + [context_model.END]
    new = [train[5][:6] + b"q", train[9] + b"s", b"\xc3\xa9t\xc3\xa9", b"a"]
    texts = [b" ".join(train[i:-1:50]).decode() for i in range(50)]
    rows = [(i, t, True) for i, t in enumerate(texts)] + [(100 + i, w.decode(), False) for i, w in enumerate(new)] + [(200, train[5].decode(), False)]
    symbols, _, place = context_model.word_symbols(train + [context_model.END] * (len(texts) - 1))
    grams = [np.unique(context_model.byte_sequences(symbols, o + 1)[place >= max(o, 1)], return_counts=True) for o in range(context_model.ORDER + 1)]
    trie = context_model.ContextTrie([keys for keys, _ in grams], [n.astype(float) for _, n in grams])
    known, tokens = len(train), len(train) - 1 + len(texts)

    def spelled(word):
        symbols, _, place = context_model.word_symbols([word])
        return trie.symbol_scores(symbols, place).sum()

    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean")
    got = {r.doc_id: r.score for r in context_model.score_documents(docs).where("doc_id >= 100").collect()}
    for i, word in enumerate(new):
        want = spelled(word) - np.log10(2) + np.log10((10 ** spelled(context_model.END) + len(texts) / (tokens + known)) / 2)
        assert got[100 + i] == pytest.approx(want)
    old = 10 ** spelled(train[5]) + 1 / (tokens + known)
    assert got[200] == pytest.approx(np.log10(old / 2) + want - spelled(new[-1]) + np.log10(2))  # known words are spelled too


def test_next_symbol_probabilities_sum_to_one():
    symbols, _, place = context_model.word_symbols([b"the", b"then", b"that", b"a", context_model.END])
    grams, counts = [], []
    for order in range(context_model.ORDER + 1):
        keys, n = np.unique(context_model.byte_sequences(symbols, order + 1)[place >= max(order, 1)], return_counts=True)
        grams.append(keys)
        counts.append(n.astype(float))
    trie = context_model.ContextTrie(grams, counts)
    for start in (b"", b"t", b"th", b"zz"):
        every = np.frombuffer(b"".join(b" " + start + bytes([b]) for b in range(256)), np.uint8).astype(np.uint64)
        scores = trie.symbol_scores(every, np.tile(np.arange(len(start) + 2), 256)).reshape(256, -1)[:, -1]
        assert (10**scores).sum() == pytest.approx(1)


def test_encoding_equals_the_tokenizers_library(odd):
    from tokenizers import Tokenizer

    model = byte_pairs.read_tokenizer("byte_bpe_50k.json")
    library, codec = Tokenizer.from_str(model), byte_pairs.Codec(byte_pairs.Vocabulary.parse(model))
    texts = [t or "" for t in ODD_TEXTS] + ["a<|endoftext|> b", "x" * 3000, "日本 👍🏽  \n\n it's 12٣"]
    for text in texts:
        assert codec.encode(text) == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(codec.encode(text)) == text
    ids = odd.select("doc_id", byte_pairs.encode_texts("text", model).alias("ids"))
    back = ids.select("doc_id", byte_pairs.decode_ids("ids", model).alias("text")).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}


def test_token_files_hold_every_id_in_order(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    model = byte_pairs.read_tokenizer("word_bpe_49k.json")
    token_files.write_token_files(odd, str(tmp_path / "tokens"), model, end_id=2)
    got, start = {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).collect()}, 0
    for i, text in enumerate(ODD_TEXTS):
        ids = Tokenizer.from_str(model).encode(text or "", add_special_tokens=False).ids + [2]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_page_text_drops_structure_and_shared_lines(spark):
    rows = [
        (1, "http://a.b/x/1", "<nav>Menu</nav><div>Our shop</div><p>one &amp;  two<b>!</b><script>x('</p>')</script><div class='ad big'>buy</div>"),
        (2, "http://a.b/x/2", "<div>Our shop</div><p>three"),
        (3, None, None), (4, "http://c/", ""), (5, "http://c/1", "<header>Top</header><article><h1>T</h1>a<br>b</article><footer>end</footer>"),
    ]
    got = page_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {1: "one & two!", 2: "three", 3: "", 4: "", 5: "T a b"}
    assert all(r.n_chars == len(r.text) for r in got)


def test_url_rules_pick_the_longest(spark):
    urls = ["http://EXAMPLE.net/en/x?q", "https://a.example.net/de", "http://net", "x://org/fr/#/", "http://notexample.com/de/", "example.net/en/", None, None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.SITE_RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got[0] == ("example.net", "/en/x", "example.net/en/", "allow") and got[1] == ("a.example.net", "/de", "net/", "block")
    assert got[2] == ("net", "", None, "allow") and got[3][2:] == ("org/fr/", "allow") and got[4][2:] == (None, "allow")
    assert got[5] == got[6] == got[7] == ("", "", None, "allow")
    assert {r.verdict for r in url_rules.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_trees_respect_constraints():
    random = np.random.default_rng(0)
    x = random.random((2000, 2))
    trees = quality_trees.train_trees(x, (x[:, 0] + 0.3 * random.random(2000) < 0.6).astype(float), [-1, 0], trees=20)
    line = trees.score(np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)]))
    assert (np.diff(line) <= 1e-12).all() and line[0] > 0.9 and line[-1] < 0.1


def test_learnt_scores_on_odd_texts_and_without_labels(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    judged = odd.select("doc_id", quality_trees.quality_verdict(quality_trees.fit_quality_trees(odd, labels), "text").alias("q")).collect()
    assert not any(r.q.kept for r in judged if r.doc_id < 7)
    score = neighbour_quality.neighbour_score(neighbour_quality.fit_quality_neighbours(odd, labels), "text")
    assert all(0 <= r[0] <= 1 for r in odd.select(score).collect())
    assert odd.select(toxicity.toxic_severity(toxicity.fit_toxicity(odd, labels), "text")).count() == len(ODD_TEXTS)


def test_held_out_accuracy(spark, data_root):
    from nestflow.llm.tables import read_corpus

    tables = f"{data_root}/sf0.1"
    docs, labels = read_corpus(spark, tables, "documents"), read_corpus(spark, tables, "labels")
    scored = neighbour_quality.classify_quality(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.97
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 4 <> 1"))
    rated = docs.where("doc_id % 4 = 1").select("doc_id", toxicity.toxic_severity(model, "text")["toxic"].alias("found")).join(labels, "doc_id").toPandas()
    assert rated[rated["toxic"] == 1]["found"].mean() > 0.8 and rated[rated["toxic"] == 0]["found"].mean() < 0.05
