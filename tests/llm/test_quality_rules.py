"""Measures of texts against plain word lists, and a cascade whose order never changes what passes."""

from __future__ import annotations

import re
from collections import Counter

from rows import odd_texts, prose, table

from atelier.llm.quality_rules import MEASURES, RULES, Text, cascade_order, judge


def texts() -> list:
    body = prose(7, 60)
    return odd_texts() + [body.upper(), body.replace(" ", "### "), f"{body}\n{body}", f"{prose(8, 12)}\n" * 3 + "\n \n \n", "a\fb\vc\rd\te", "é à " * 4, "1234 " * 30, body + " $%&"]


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_and_verdicts(spark):
    rows = judge(table(spark, texts())).orderBy("doc_id").collect()
    assert [tuple(r[name] for name in MEASURES) for r in rows] == [measured(t) for t in texts()]
    assert [r.failed_rule is None for r in rows] == [not any(fails(Text(t)) for fails in RULES.values()) for t in texts()]
    assert all(r.failed_rule is None or RULES[r.failed_rule](Text(t)) for r, t in zip(rows, texts()))
    assert 0 < sum(r.failed_rule is None for r in rows) < len(rows)


def test_rules_that_reject_more_for_less_come_first(spark):
    def slow(t: Text) -> bool:
        return sum(i % 7 for i in range(20_000)) < 0 or len(t.data) > 10

    rules = {"never": lambda t: False, "slow": slow, "cheap": lambda t: len(t.data) > 10}
    docs = table(spark, [prose(i, 8) for i in range(50)])
    assert cascade_order(docs, rules) == ["cheap", "slow", "never"]
    assert {r.failed_rule for r in judge(docs, rules, measures=()).collect()} == {"cheap"}


def test_empty_table(spark):
    assert judge(table(spark, ["x"]).where("false")).collect() == []
