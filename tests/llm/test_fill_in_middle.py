"""Rearranged documents against a plain per-text version, and back to the exact text."""

from __future__ import annotations

import hashlib
import re

import pytest
from rows import odd_texts, prose, table

from atelier.llm.fill_in_middle import fill_in_middle, restored

UNITS = {"line": r"[^\n]*\n|[^\n]+", "character": r"(?s:.)"}


def texts() -> list:
    lines = "\n".join(["né à Łódź", "", "日本語のテキスト", "plain", "😀 smile 😀"])
    return odd_texts() + [lines, lines + "\n", "\n", "\n\n\n", "é", "a <P> mark", "almost <S", "<", "ends >\n<", *(prose(i, 20).replace(" ", "\n", i) for i in range(20))]


def expected(doc_id: int, text: str | None, unit: str, percent: int) -> tuple:
    text, digest = text or "", hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = re.findall(UNITS[unit], text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("unit", "percent"), [("line", 100), ("character", 100), ("line", 60)])
def test_same_as_cutting_each_text_alone(spark, unit, percent):
    made = fill_in_middle(table(spark, texts()), unit, percent)
    rows = made.withColumn("back", restored(made.output, made.form)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [expected(i, t, unit, percent) for i, t in enumerate(texts())]
    assert [r.back for r in rows] == [t or "" for t in texts()]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a\nb\n"), (None, "a\nb\n"), (None, None)], "doc_id long, text string")
    rows = fill_in_middle(docs).collect()
    assert len(rows) == 3 and len({r.output for r in rows}) == 2
    assert fill_in_middle(docs.where("false")).collect() == []
