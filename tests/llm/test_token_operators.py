"""Packing, tokenizer alignment and periodic runs against brute-force versions.

All texts below are made up for the tests.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tavern.llm.byte_pieces import letter_bytes
from tavern.llm.packing import pack_documents
from tavern.llm.perfect_hash import PerfectHash
from tavern.llm.periodic_runs import periodic_runs
from tavern.llm.token_alignment import align_tokenizers

ODD = [(1, None), (2, ""), (3, " \n"), (4, "a▁b"), (5, "<|endoftext|> <s> x"), (6, "é𝔘\x00 x\n\n"), (7, "日本語のテキスト。"), (8, " " * 200_000),
       (9, "hello hello"), (9, "hello hello"), (None, "The end.")]


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def byte_level():
    return pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def documents(spark, texts):
    """Documents with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "r", "x") for i, t in texts], "doc_id long, text string, row string, id string")


def sequences_of(rows):
    """Sizes of all sequences, whose pieces must follow each other without gaps."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for pieces in held.values():
        assert [at for at, _ in sorted(pieces)] == np.cumsum([0] + [n for _, n in sorted(pieces)])[:-1].tolist()
    return [sum(n for _, n in pieces) for pieces in held.values()]


def padding(sizes, length):
    return sum(length - n for n in sizes if n & (n - 1))


def test_packing_keeps_every_token_once(spark, byte_level):
    texts = ODD + [(100 + i, "One two three. Four five! " * (i * 7 % 50)) for i in range(60)] + [(1000, "word " * 5000)]
    rows = pack_documents(documents(spark, texts).coalesce(1), tokenizer_path("byte_bpe_50k.json"), length=128).collect()
    found = defaultdict(list)
    for r in rows:
        found[r.doc_id].append((r.start, r.doc_tokens, np.frombuffer(r.ids, "<u4").tolist()))
    for name, text in dict(texts).items():
        expected = byte_level.encode(text or "", add_special_tokens=False).ids + [0]
        times = sum(i == name for i, _ in texts)
        assert Counter(t for _, _, ids in found[name] for t in ids) == Counter(expected * times)
        if times == 1:
            assert [t for _, _, ids in sorted(found[name]) for t in ids] == expected and {n for _, n, _ in found[name]} == {len(expected)}
    sizes = sequences_of(rows)
    assert max(sizes) <= 128 and padding(sizes, 128) < 0.03 * sum(sizes)


def test_packing_prefers_whole_documents(spark):
    # Each text has 15 tokens and an end token.
    rows = pack_documents(documents(spark, [(i, " a" * 15) for i in range(50)]).coalesce(1), tokenizer_path("byte_bpe_50k.json"), length=64).collect()
    assert len(rows) == 50 and padding(sequences_of(rows), 64) == 0
    assert pack_documents(documents(spark, []), tokenizer_path("byte_bpe_50k.json")).count() == 0


def test_perfect_hash():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000))
    index = PerfectHash(keys[::2])
    assert sorted(index.find(keys[::2])) == list(range(len(keys[::2]))) and (index.find(keys[1::2]) == -1).all()
    assert (PerfectHash(keys[:0]).find(keys[:3]) == -1).all()


def aligned(texts, byte_level, pieces):
    """Rows of the alignment, token by token."""
    letters, encoded = letter_bytes(), []
    for name, text in texts:
        a, b = byte_level.encode(" " + text, add_special_tokens=False).ids if text else [], pieces.encode(text or "")
        said_a = [bytes(letters[c] for c in byte_level.id_to_token(i)) for i in a]
        said_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace("▁", " ").encode() for p in map(pieces.id_to_piece, b)]
        if not text or not b"".join(said_a) == b"".join(said_b) == (" " + text).encode():
            a, b = [], []
        links, groups, i, j, end_a, end_b, fresh = [], [], 0, 0, 0, 0, True
        while i < len(a):
            if fresh:
                groups.append(([], []))
            links.append((a[i], b[j]))
            stop_a, stop_b = end_a + len(said_a[i]), end_b + len(said_b[j])
            fresh = stop_a == stop_b
            if stop_a <= stop_b:
                groups[-1][0].append(str(a[i]))
                i, end_a = i + 1, stop_a
            if stop_b <= stop_a:
                groups[-1][1].append(str(b[j]))
                j, end_b = j + 1, stop_b
        encoded.append((name, len(a), len(b), links, ";".join(",".join(x) + "|" + ",".join(y) for x, y in groups)))
    count = Counter(link for e in encoded for link in e[3])
    highest = defaultdict(int)
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    return Counter((name, n_a, n_b, groups.count("|"), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links), groups)
                   for name, n_a, n_b, links, groups in encoded)


@pytest.mark.parametrize("table_pairs", [4_000_000, 9])
def test_alignment_equals_brute_force(spark, byte_level, table_pairs):
    pieces = pytest.importorskip("sentencepiece").SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    byte_level.encode_special_tokens = True
    found = align_tokenizers(documents(spark, ODD), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"), table_pairs=table_pairs)
    expected = aligned(ODD, byte_level, pieces)
    byte_level.encode_special_tokens = False
    assert Counter(tuple(r) for r in found.collect()) == expected


def test_alignment_of_no_documents(spark):
    assert align_tokenizers(documents(spark, []), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")).count() == 0


def brute_runs(said, least=6, copies=4):
    found = {}
    for period in range(1, len(said) // copies + 1):
        i = 0
        while i + period < len(said):
            start = i
            while i + period < len(said) and said[i] == said[i + period]:
                i += 1
            if i + period - start >= max(least, copies * period):
                found.setdefault((start, i + period - start), period)
            i = max(i, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs(spark):
    rng = np.random.default_rng(4)
    texts = [(1, None), (2, ""), (3, " \n"), (4, "é " * 700), (5, "a\tb\x0bc  " * 900 + "a b"), (6, "A a " * 5 + "a a a"), (6, "x"), (None, "y " * 6)]
    for i in range(600):
        said = [str(w) for w in rng.integers(0, 1 + i % 3, rng.integers(1, 40))]
        texts.append((10 + i, " ".join(said * (1 + i % 5))))
    expected = Counter()
    for name, text in texts:
        said = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(said)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[(name, len(said), tuple(runs), " ".join(w for i, w in enumerate(said) if i not in gone))] += 1
    rows = periodic_runs(documents(spark, texts)).collect()
    assert Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in rows) == expected
    assert periodic_runs(documents(spark, [])).count() == 0
