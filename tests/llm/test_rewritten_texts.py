"""Fill-in-middle texts, sentence pieces and spelling variants against plain Python; all texts are made up for the tests."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from nestflow.llm import (
    byte_pairs, context_model, fill_middle, group_join, neighbour_quality, sentence_pieces, spelling_variants, token_files,
)

TEXTS = [
    None, "", " ", "\n", "\n\n a\n", "one line", "a\nb\nc", "é ü\n日本\n👍🏽\n", "text with <S> inside\nand more", "ends with <\nS>\n", "x" * 5000,
    "tab\t and  two   spaces ", "▁marker ▁▁", "word " * 3000, "line\n" * 2000, "a b　c \x00",
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with an extra column that is named like a result, a repeated row and a null id."""
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(5, "one line", "extra"), (None, "no id\nat all", "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3)


def rearranged(doc_id, text, rate=100, spm_rate=50):
    """The definition over characters instead of bytes."""
    text, lines = text or "", re.findall(r"[^\n]*\n|[^\n]+", text or "")
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    low, high = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < spm_rate:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("settings", [{}, {"rate": 40, "spm_rate": 100}])
def test_rearranged_texts_and_their_restoration(odd, settings):
    found = odd.select("doc_id", "text", fill_middle.fill_middle("text", "doc_id", **settings).alias("t"))
    rows = found.select("*", fill_middle.restore_text("t.output", "t.form").alias("r")).collect()
    assert len(rows) == len(TEXTS) + 2 and len({r.t.form for r in rows}) > 1
    for r in rows:
        assert (r.t.n, r.t.form, r.t.prefix_chars, r.t.middle_chars, r.t.output) == rearranged(r.doc_id, r.text, **settings)
        assert r.t.output_sha256 == sha256(r.t.output.encode()).hexdigest()
        assert (r.r.text, r.r.sha256) == (r.text or "", sha256((r.text or "").encode()).hexdigest())


def test_pieces_equal_the_sentencepiece_library(odd):
    from sentencepiece import SentencePieceProcessor

    model = sentence_pieces.read_model("piece_bpe_32k.model")
    library, table = SentencePieceProcessor(model_proto=model), sentence_pieces.ChunkTable(model, limit=50)
    draw = random.Random(1)
    made = ["".join(draw.choices("ab e▁\n\té日 <>s/", k=draw.randrange(40))) for _ in range(2000)]
    for text in [t or "" for t in TEXTS] + made:
        assert table.encode(text) == library.encode(text)
    ids = odd.select("text", sentence_pieces.encode_pieces("text", model).alias("ids"), sentence_pieces.piece_digests("text", model).alias("d"))
    for r in ids.select("*", sentence_pieces.decode_pieces("ids", model).alias("back")).collect():
        assert r.ids == library.encode(r.text or "") and r.back == library.decode(r.ids) and r.d.n_tokens == len(r.ids)
        assert r.d.ids_sha256 == sha256(",".join(map(str, r.ids)).encode()).hexdigest()
        assert r.d.decoded_sha256 == sha256(r.back.encode()).hexdigest()


def test_variants_match_every_pair(spark):
    draw = random.Random(2)
    words = {"".join(draw.choices("abcé", k=draw.randrange(4, 9))) for _ in range(700)}
    counts = Counter({w: draw.choice([1, 2, 3, 4, 7, 15, 40]) for w in sorted(words)})
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)]
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    partners = {w: [v for v in known if near(w, v)] for w in known}
    best = {w: min(p, key=lambda v: (-known[v], v)) for w, p in partners.items() if p}
    form = {w: v for w, v in best.items() if known[v] >= 2 * known[w]}

    def root(word):
        return root(form[word]) if word in form else word

    want = {(w, form.get(w), root(w), n, len(partners[w]), known.get(form.get(w))) for w, n in known.items()}
    found = spelling_variants.group_variants(spark.createDataFrame(rows, "word string"))
    assert {tuple(r) for r in found.collect()} == want
    assert any(root(w) != form[w] for w in form)


def test_no_words_give_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b c")], "doc_id long, text string")
    assert spelling_variants.group_variants(spelling_variants.word_occurrences(docs)).count() == 0
    assert fill_middle.fill_middle("text", "doc_id") is not None and docs.limit(0).select(fill_middle.fill_middle("text", "doc_id")).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Élan ÉLANS naïveté x1abcde_FGHIJ İstanbul")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.word_occurrences(docs).collect()] == ["Élans", "naïveté", "abcde", "fghij", "stanbul"]


def test_missing_and_repeated_ids_keep_their_rows(spark, tmp_path):
    rows = [(1, "one two three four"), (1, "one two three four"), (1, "another text"), (None, "one two three four"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = context_model.score_documents(docs.withColumn("train", F.lit(True))).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known) for r in scored) == [(0, 1, 1), (0, 5, 5), (1, 3, 3), (1, 5, 5), (1, 5, 5)]
    token_files.write_token_files(docs, str(tmp_path / "tokens"), byte_pairs.read_tokenizer("word_bpe_49k.json"), end_id=2)
    stored = token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert [r.doc_id for r in stored] == [None, None, 1, 1, 1]
    linked = group_join.join_similar(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_links) for r in linked) == [(0, 0, 0), (0, 1, 2), (1, 1, 0), (1, 1, 2), (1, 1, 2)]


def test_shapes_of_long_words_differ_by_their_ends():
    start = b"aB" * 20
    counts = neighbour_quality.term_counts([start + b"1", start + b"-"])
    assert (counts[0] != counts[1]).any()
