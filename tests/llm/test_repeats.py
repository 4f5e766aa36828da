"""Removed strings and passages, against a search over every window."""

from __future__ import annotations

import hashlib
import re

import pytest
from rows import odd_texts, prose, table

from atelier.llm.passage_dedup import remove_repeated_passages
from atelier.llm.substring_dedup import remove_repeated_bytes


def left_over(sequences: list, window: int) -> list:
    """Of each sequence, which items no window that starts earlier covers."""
    seen, out = set(), []
    for items in sequences:
        keep = [True] * len(items)
        for i in range(len(items) - window + 1):
            part = tuple(items[i : i + window])
            if part in seen:
                keep[i : i + window] = [False] * window
            seen.add(part)
        out.append(keep)
    return out


def test_repeated_bytes(spark):
    texts = odd_texts()
    data = [(t or "").encode() for t in texts]
    kept = left_over(data, 100)
    got = {r.doc_id: r for r in remove_repeated_bytes(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, (own, keep) in enumerate(zip(data, kept)):
        spans = sum(not k and (j == 0 or keep[j - 1]) for j, k in enumerate(keep))
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(own), keep.count(False), spans), i
        assert bytes(got[i].kept) == bytes(b for b, k in zip(own, keep) if k)


def test_repeated_passages(spark):
    texts = odd_texts()
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    kept = left_over(words, 20)
    got = {r.doc_id: r for r in remove_repeated_passages(table(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, (own, keep) in enumerate(zip(words, kept)):
        assert (got[i].n_words, got[i].n_removed) == (len(own), keep.count(False)), i
        assert got[i].kept == " ".join(w for w, k in zip(own, keep) if k)


def test_common_passage_in_every_document(spark):
    line = prose(9, 22)
    texts = [f"{prose(100 + i, 12)} {line} {prose(300 + i, 12)}" for i in range(150)]
    got = remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_removed for r in got] == [keep.count(False) for keep in left_over([t.split() for t in texts], 20)]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_table(spark, remove):
    assert remove(table(spark, ["x"]).where("false")).count() == 0


def test_hash_of_kept_bytes_is_stable(spark):
    got = remove_repeated_bytes(table(spark, [prose(1, 50)])).first()
    assert hashlib.sha256(bytes(got.kept)).hexdigest() == hashlib.sha256(prose(1, 50).encode()).hexdigest()
