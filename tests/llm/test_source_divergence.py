"""The audit against plain counting with whole numbers, and trees that share their equal parts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from atelier.llm import source_divergence as sd


def expected(docs: list[tuple], least: int, top: int) -> set[tuple]:
    counts, df, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        groups[lang].add(source)
        counts[lang, source].update(terms)
        df[lang].update(set(terms))
    rows = set()
    for lang, sources in groups.items():
        kept = [t for t, n in df[lang].items() if n >= least]

        def share(count: dict) -> dict:
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole = share(sum((counts[lang, s] for s in sources), Counter()))
        shares = {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pair = [(o, sum(abs(shares[s][t] - shares[o][t]) for t in kept)) for o in sources - {s}]
            term = [(t, shares[s][t] - whole[t]) for t in kept if counts[lang, s][t] and shares[s][t] > whole[t]]
            for part, items, most in (("pair", pair, len(pair)), ("term", term, top)):
                ordered = sorted(items, key=lambda x: (-x[1], x[0].encode()))
                rows |= {(lang, s, part, item, value, k + 1) for k, (item, value) in enumerate(ordered[:most])}
    return rows


def documents() -> list[tuple]:
    draw = random.Random(3)
    words = ["The", "the", "Été", "été", "ÉTÉ", "日本", "don't", "a1b", "x_y", "[z]", "\x7fq", *(f"w{chr(97 + i)}" for i in range(26))]
    docs = [(" ".join(draw.choices(words[: draw.randint(5, 37)], k=draw.randint(0, 30))), draw.choice(["en", "fr"]), draw.choice("abcdef")) for _ in range(150)]
    return docs + [(None, None, None), ("", "xx", "only"), ("1 2 3", "en", "no words"), ("the", "en", None), docs[0], docs[0]]


@pytest.mark.parametrize(("block", "side"), [(4096, 128), (4, 2)])
def test_same_as_plain_counting(spark, monkeypatch, block, side):
    monkeypatch.setattr(sd, "BLOCK_TERMS", block)
    monkeypatch.setattr(sd, "SIDE_SOURCES", side)
    docs = spark.createDataFrame([(*d, "x", 1) for d in documents()], "text string, lang string, source string, term string, n int").repartition(3)
    got = [tuple(r) for r in sd.audit(docs, least_docs=8, top_terms=5).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(documents(), 8, 5)


def test_terms_are_handed_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(sd, "HELD_TERMS", 3)
    batches = spark.createDataFrame(documents(), "text string, lang string, source string").fillna("").toArrow().to_batches()
    sums = Counter()
    for batch in sd._counted(iter(batches)):
        for r in batch.to_pylist():
            sums[r["term"]] += r["n"]
    assert sums["the"] == sum(len(re.findall(r"\bthe\b", (t or "").lower())) for t, _, _ in documents())


def test_equal_parts_of_trees_share_nodes():
    leaves = np.zeros((50, 1000), np.int64)
    leaves[0, 3] = leaves[1, 3] = leaves[2, 900] = 1
    levels, roots = sd.consed_trees(leaves)
    assert len(set(roots)) == 3 and roots[0] == roots[1]
    assert sum(map(len, levels)) <= 3 * len(levels)
    left, right, times = sd.meeting_leaves(levels, roots[0], roots[2])
    assert sorted(zip(left.tolist(), right.tolist(), times.tolist())) == [(0, 0, 1022), (0, 1, 1), (1, 0, 1)]


def test_empty_table(spark):
    assert sd.audit(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
