"""Components of near duplicates, against all pairs."""

from __future__ import annotations

import random
import re

from rows import odd_texts, prose, table

from atelier.llm import near_duplicates as nd
from atelier.llm.components import connected_components


def shingles(text: str | None, size: int) -> frozenset:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def expected(texts: list, size: int, percent: int) -> list[int]:
    sets, label = [shingles(t, size) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def edited(text: str, edits: int, seed: int) -> str:
    words, source = text.split(), random.Random(seed)
    for _ in range(edits):
        words[source.randrange(len(words))] = f"w{source.randrange(999)}"
    return " ".join(words)


def test_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 8)
    texts = odd_texts() + [edited(prose(50, 150), i % 9, i) for i in range(60)]
    how = nd.Similarity(words=3, percent=85)
    got = nd.near_duplicates(table(spark, texts), how).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == expected(texts, 3, 85)
    assert [r.n_shingles for r in got] == [len(shingles(t, 3)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_filter_keeps_all_wanted_ids_and_few_others(spark, monkeypatch):
    rows, wanted = spark.range(100_000), spark.range(0, 100_000, 50)
    kept = {r.id for r in nd._among(rows, wanted).collect()}
    assert kept >= set(range(0, 100_000, 50)) and len(kept) < 2100
    monkeypatch.setattr(nd, "FILTER_BITS", 8)
    assert nd._among(rows, wanted).count() == 100_000


def test_pages_with_only_a_frame_in_common_are_not_compared_in_full(spark, monkeypatch):
    """Made-up pages that share half of their words: their bands meet, but no text is fetched for them."""
    frame = prose(80, 60)
    pages = [f"{frame} {prose(1000 + i, 60)}" for i in range(200)]
    compared = spark.sparkContext.accumulator(0)
    links = nd._links

    def counted(group, how):
        compared.add(group.num_rows)
        return links(group, how)

    monkeypatch.setattr(nd, "_links", counted)
    rows = nd.near_duplicates(table(spark, pages + [pages[0] + " more"])).collect()
    assert {r.doc_id: r.component_id for r in rows} == {**{i: i for i in range(200)}, 200: 0}
    assert compared.value <= 20


def test_stage_keeps_one_of_each_and_all_columns(spark):
    docs = table(spark, odd_texts())
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in enumerate(expected(odd_texts(), 5, 80)) if i == c}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (95, 95)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_empty_table(spark):
    assert nd.near_duplicates(table(spark, ["x"]).where("false")).count() == 0
