"""The piece-wise search for similar texts finds what comparing all pairs finds."""

from __future__ import annotations

import random

from tavern.operators.nearest import nearest_entries


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def changed(rng: random.Random, text: str, times: int) -> str:
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text = text[:at] + rng.choice(["", "a", "é", "剣"]) + text[at + rng.randint(0, 1):]
    return text


def expected(texts, entries):
    rows = set()
    for text in texts:
        distance = min(edits(text, e) for e in entries)
        rows |= {(text, e, distance) for e in entries if edits(text, e) == distance}
    return rows


def search(spark, texts, entries, folder, **options):
    rows = nearest_entries(spark.createDataFrame([(t,) for t in texts], "text string"), "text",
                           spark.createDataFrame([(e,) for e in entries], "entry string"), "entry", str(folder), **options)
    got = [tuple(r) for r in rows.collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_equals_comparing_all_pairs(spark, tmp_path):
    rng = random.Random(5)
    # Few letters and lengths from 0 on, so that pieces repeat, move and run out.
    entries = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(0, 14))) for _ in range(60)})
    texts = {changed(rng, rng.choice(entries), rng.randint(0, 8)) for _ in range(250)} | {"", "剣" * 40, "ab" * 300}
    want = expected(texts, entries)
    assert {d for _, _, d in want} >= {0, 1, 2, 3}
    assert search(spark, [*texts, None, ""], [*entries, None], tmp_path / "few") == want


def test_long_names_are_found_by_their_pieces(spark, tmp_path):
    rng = random.Random(6)
    entries = ["".join(rng.choice("abcdefgh_") for _ in range(rng.randint(8, 25))) for _ in range(80)]
    texts = {changed(rng, rng.choice(entries), rng.randint(0, 6)) for _ in range(200)}
    near = {row for row in expected(texts, entries) if row[2] <= 5}
    got = search(spark, texts, entries, tmp_path / "long")
    assert {row for row in got if row[2] <= 5} == near and {t for t, _, _ in got} == texts


def test_an_empty_list_matches_nothing(spark, tmp_path):
    assert search(spark, ["a"], [], tmp_path / "none") == set()
    assert search(spark, [], ["a"], tmp_path / "no_texts") == set()
