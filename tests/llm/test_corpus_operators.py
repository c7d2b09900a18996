"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, credentials and personal data below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tavern.llm import (decontaminate, exact_dedup, main_text, ngram_join, personal_data, piece_encoding, quality, secret_scan, substring_dedup,
                        toxicity)
from tests.conftest import data_dir

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, text string, row string, id string"


def documents(spark, texts):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "x") for i, t in texts], DOCS)


def words(n, start=0):
    return " ".join(f"w{start + i}" for i in range(n))


ODD = [(1, None), (2, ""), (3, "  \n"), (4, "Same"), (5, "sAME"), (5, "sAME"), (None, "same"), (6, "É"), (7, "é"), (8, words(30_000))]


def test_exact_duplicates(spark):
    rows = exact_dedup.exact_duplicates(documents(spark, ODD), keep="largest").collect()
    groups = {}
    for i, text in ODD:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    expected = Counter((i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)
    smallest = {r.doc_id: r.keep_id for r in exact_dedup.exact_duplicates(documents(spark, ODD)).collect()}
    assert smallest[5] == 4 and smallest[2] == 1
    assert exact_dedup.exact_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("n, percent", [(5, 80), (4, 85)])
def test_similar_documents(spark, n, percent):
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = list(ODD)
    for i in range(60):  # copies with a few changed words each, around the threshold
        copy = list(base)
        for at in rng.integers(0, 120, i % 6):
            copy[at] = f"new{i}"
        texts.append((100 + i, " ".join(copy)))
    for i in range(200):  # the same for texts of 4 to 80 and of about 1500 words
        copy = [f"v{i % 40}-{k}" for k in range(4 + 2 * (i % 40) if i % 40 < 39 else 1500)]
        for at in rng.integers(0, len(copy), rng.integers(0, 2 + len(copy) // 30)):
            copy[at] = f"new{i}"
        texts.append((1000 + i, " ".join(copy)))
    sets = []
    for _, text in texts:
        said = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(said[i:i + n]) for i in range(max(len(said) - n + 1, 1))} if said else set())
    part = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            part = [part[a] if p == part[b] else p for p in part]
    name = {p: min((texts[i][0] for i in range(len(texts)) if part[i] == p and texts[i][0] is not None), default=None) for p in part}
    expected = Counter((texts[i][0], len(sets[i]), name[part[i]]) for i in range(len(texts)))
    assert Counter(tuple(r) for r in ngram_join.similar_documents(documents(spark, texts), words=n, percent=percent).collect()) == expected


def test_contaminated_words(spark):
    items = spark.createDataFrame([(1, words(14)), (2, "Lone"), (3, None), (4, words(10)), (None, words(12, 50))], "item_id long, text string")
    texts = [(1, f"x {words(14).upper()} y"), (2, "alone, LONE!"), (3, words(9)), (4, None), (5, words(12, 50)), (6, "..."), (7, f"{words(11)} {words(11)}")]
    found = {r.doc_id: r for r in decontaminate.contaminated_words(documents(spark, texts), items).collect()}
    assert {i: (r.n_words, r.n_hit, r.n_items) for i, r in found.items()} == {
        1: (16, 14, 2), 2: (2, 1, 1), 3: (9, 0, 0), 4: (0, 0, 0), 5: (12, 12, 0), 6: (0, 0, 0), 7: (22, 22, 2)}
    assert found[1].items_sha256 == hashlib.sha256(b"1,4").hexdigest() and not found[3].contaminated


def test_personal_data(spark):
    texts = [(1, "a@b.com_x@y.org +1 (499) 555-7713"), (2, None), (3, "𝔘 1.2.3.4.5 256.1.1.1 x 4111 1111 1111 1111"), (4, "+" * 50 + "1" * 50_000), (5, "a" * 50_000 + "@")]
    found = {r.doc_id: r.spans for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert found == {1: "email:0:7,email:7:15,phone:16:33", 2: "", 3: "ip:2:9,card:24:43", 4: "", 5: ""}


def test_secrets(spark):
    texts = [(1, f'Token = "{hashlib.sha1(b"1").hexdigest()}"'), (2, "AKIA" + "B" * 14 + " password: short"), (3, None), (4, "é api_key=abcdefghijkl")]
    found = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.spans) for r in secret_scan.secrets(documents(spark, texts)).collect()}
    assert found == {1: (1, 0, 1, "assign:0:49,hex:9:49"), 2: (0, 1, 0, "access:0:18"), 3: (0, 0, 0, ""), 4: (1, 0, 0, "assign:2:22")}


def test_secrets_are_judged_by_their_whole_length(spark):
    # All keys are made up for this test.
    rng = np.random.default_rng(5)
    letters = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    named = [(i, f'api_key = "{"".join(rng.choice(letters, 40))}"') for i in range(200)]
    texts = [(1000, "u3juen8ynzNGJfRO"), (1001, "D9nhiZ7y6hyXH9LU1Z32W0pDXEIfkWa6w9d8KDiW"), (1002, "cLXnZXRgQOipw4jTG3CWzqaA/the-long-path-to-some-page-of-the-shop")]
    found = {r.doc_id: r.spans for r in secret_scan.secrets(documents(spark, named + texts)).where("doc_id >= 1000").collect()}
    assert found == {1000: "format:0:16", 1001: "format:0:40", 1002: ""}


def test_every_credential_shapes_the_learned_format(spark):
    # All keys are made up for this test: 1,000 of digits, and 60 of capitals that a part of them could miss.
    rng = np.random.default_rng(6)
    keys = ["".join(rng.choice(list("0123456789"), 20)) for _ in range(1000)] + ["".join(rng.choice(list("GHJKLMNPQR"), 20)) for _ in range(60)]
    model, limit = secret_scan.fitted(spark.createDataFrame([(k,) for k in keys], "value string").repartition(5))
    assert model.visits[0] >= len(keys)
    assert sum(n for moves in model.moves for n, _ in moves.values()) == sum(map(len, keys))
    rates = sorted(model.likelihood(secret_scan.classes(k)) for k in keys)
    assert abs(limit - rates[int(0.02 * (len(keys) - 1))]) < 1e-3


def test_counted_tree_gives_the_automaton_of_its_examples(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(200)]
    model, _ = secret_scan.fitted(spark.createDataFrame([(k,) for k in keys], "value string"))
    direct = secret_scan.FormatAutomaton([secret_scan.classes(k) for k in keys])
    for text in ["0f" * 12, "z" * 24, "0" * 30]:
        assert model.likelihood(text) == pytest.approx(direct.likelihood(text))


def test_format_automaton_prefers_what_it_was_fitted_to():
    keys = [secret_scan.classes(hashlib.sha1(str(i).encode()).hexdigest()) for i in range(200)]
    model = secret_scan.FormatAutomaton(keys)
    assert len(set(m[1] for moves in model.moves for m in moves.values())) < sum(map(len, keys))
    assert model.likelihood(secret_scan.classes("3f" * 12)) > model.likelihood("z" * 24) + 1


def test_repeated_passages(spark):
    texts = [(1, "a" * 300), (2, "ab" * 200), (3, "a" * 150 + "b" * 120), (4, None), (5, "é" * 60 + "x"), (6, "é" * 60), (None, "ab" * 70)]
    seen, expected = set(), Counter()
    for i, text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            piece = data[at:at + 100]
            gone[at:at + 100] |= piece in seen
            seen.add(piece)
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        expected[(i, len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())] += 1
    found = substring_dedup.without_repeats(documents(spark, texts).coalesce(1)).collect()
    assert Counter(tuple(r) for r in found) == expected


def test_repeated_passages_in_late_partitions(spark):
    shared = words(60)
    texts = {1198: words(40, 500) + "a" + shared + "b" + words(40, 600), 1199: words(40, 700) + "c" + shared + "d" + words(40, 800)}
    choice = F.create_map(*(F.lit(x) for pair in texts.items() for x in pair))
    docs = spark.range(0, 1200, 1, 1200).select(F.col("id").alias("doc_id"), F.try_element_at(choice, F.col("id").cast("int")).alias("text"))
    found = substring_dedup.without_repeats(docs.where("doc_id >= 1198")).collect()
    assert {r.doc_id: r.n_removed for r in found} == {1198: 0, 1199: len(shared)}


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_repeated_passages_leave_no_shuffles_on_disk(spark):
    before = shuffle_files(spark)
    substring_dedup.without_repeats(documents(spark, [(i, words(60, i % 3)) for i in range(20)]))
    end = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before


def test_pieces_match_the_library(spark):
    library = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [(1, "Hello  world\n\n é𝔘 \x00a"), (2, None), (3, " " * 40), (4, " " * 17 + "2024"), (5, "a" * 3000), (6, words(2000)), (7, "")]
    own = library.SentencePieceProcessor(model_file=path)
    for row in piece_encoding.encode_documents(documents(spark, texts), piece_encoding.read_pieces(path)).collect():
        assert row.token_ids == own.encode(row.text or "") and row.restored and row.n_tokens == len(row.token_ids)


def test_main_text(spark):
    page = """<html><head><title>T</title></head><body><nav><ul><li><a href=/a>Home</a></li><li><a href=/b>News</a></li></ul></nav>
    <article><h1>Big &amp; small</h1><p>First  line
    goes on.<p>Second <b>bold</b> one.<script>var t="</p>";</script></article><footer>&copy; nobody</footer></body></html>"""
    text = "Big & small\nFirst line goes on.\nSecond bold one."
    open_head = page.replace("</head>", "<meta charset=utf-8><script>document.write('<div>x</div>')</script>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, "<div></div>"), (4, open_head), (5, page.replace("<head>", "").replace("</head>", ""))], "page_id long, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == {1: text, 2: "", 3: "", 4: text, 5: text}


def test_blocks_are_described_by_all_their_words():
    sentence, word, stop = "one two three four. ", slice(main_text.PATH_SIZE, -4), -2
    short, long, other = main_text.page_vectors([(("p",), text.strip(), 0) for text in (sentence * 10, sentence * 200, sentence * 20 + "five " * 400)])
    assert np.allclose(short[word], long[word]) and np.isclose(short[stop], long[stop])
    assert not np.allclose(short[word], other[word], atol=0.1)


@pytest.mark.parametrize("score, label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, score, label):
    rows = score(spark, data_dir("sf0.1")).join(spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet"), "doc_id").where("held_out").toPandas()
    rank, true = rows["score"].rank().to_numpy(), rows[label].to_numpy() == 1
    area = (rank[true].sum() - true.sum() * (true.sum() + 1) / 2) / true.sum() / (~true).sum()
    assert area > 0.97
