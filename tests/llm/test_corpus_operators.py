"""Languages, archives, leaks, shards, fingerprints, token counts and mixes on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import regex
import zstandard
from rows import odd_texts, prose, table

from atelier.llm import decontamination, language_id, mixing, sharding, token_counts, web_archives, winnowing

LANGUAGES = {"aa": "abcdeé", "bb": "defghü"}


def in_language(lang: str, seed: int, words: int = 40) -> str:
    source = random.Random(f"{lang}{seed}")
    return " ".join("".join(source.choices(LANGUAGES[lang], k=4)) for _ in range(words))


@pytest.fixture(scope="module")
def trees(spark):
    rows = [(in_language(lang, i), lang) for lang in LANGUAGES for i in range(40)] + [(None, "aa"), ("x", None)]
    return language_id.learn(spark.createDataFrame(rows, "text string, lang string"), order=3)


def test_language_of_held_out_texts(spark, trees):
    truth = [lang for lang in LANGUAGES for _ in range(30)]
    texts = [in_language(lang, 1000 + i) for i, lang in enumerate(truth)]
    got = language_id.identify(table(spark, texts), trees).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == truth
    odd = language_id.identify(table(spark, [None, "", "12 !?"]), trees).collect()
    assert {(r.lang_pred, r.score) for r in odd} == {("und", 0.0)}


def test_code_lengths_are_those_of_a_distribution(trees):
    for context in (b"", b"a", b"abc", b"zz"):
        texts = [context + bytes([b]) for b in range(256)]
        rows = np.arange(257) * (len(context) + 1)
        bits = language_id.code_lengths(trees, np.frombuffer(b"".join(texts), np.uint8), rows)
        alone = language_id.code_lengths(trees, np.frombuffer(context, np.uint8), np.array([0, len(context)]))
        assert np.exp2(alone - bits).sum(1) == pytest.approx([1.0, 1.0], abs=1e-3)


def test_language_without_labels(spark):
    nothing = language_id.learn(table(spark, ["text"]))
    assert language_id.identify(table(spark, ["text"]), nothing).first().lang_pred == "und"


def test_every_label_is_learned_from_few_long_texts_and_copies(spark):
    # Made-up languages, each of one letter pair: many labels, and one with copies of a single long text.
    rows = [(f"{chr(0x4E00 + i)}{chr(0x5E00 + i)} " * 20, f"l{i:03}") for i in range(230)]
    rows += [(in_language("aa", 1, 4000), "aa")] * 30 + [(in_language("bb", i, 4000), "bb") for i in range(5)]
    learned = language_id.learn(spark.createDataFrame(rows, "text string, lang string"), order=2, bytes_per_language=3000)
    assert learned.languages == sorted({lang for _, lang in rows})
    got = language_id.identify(table(spark, [in_language("aa", 7), in_language("bb", 7), rows[229][0]]), learned).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "l229"]


def test_archives_round_trip(spark, scratch):
    html = "<p>" + prose(1, 400) + "</p>"
    rows = [(1, "http://a/ b\r\nX: y", html), (2, None, html), (3, "u", None), (4, "u", "é"), (5, "u", "é"), (6, "u", html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    got = {r.page_id: r for r in web_archives.round_trip(pages, f"{scratch}/warc").collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 6, 2: 6, 3: None, 4: None, 5: None, 6: None}
    for i, _, text in rows:
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert got[i].payload is None if got[i].refers_to else bytes(got[i].payload) == payload


def test_damaged_record_is_refused():
    record = web_archives._record(1, "u", b"text", hashlib.sha1(b"text").hexdigest(), None, "2000-01-01T00:00:00Z")
    assert web_archives.parse(record)["payload"] == b"text"
    for damaged in (record[:-1], record.replace(b"text\r", b"tex7\r"), record.replace(b"WARC/1.1", b"WARC/9")):
        with pytest.raises(ValueError):
            web_archives.parse(damaged)
    with pytest.raises(ValueError):
        list(web_archives._frames(zstandard.compress(record)[:-9]))


def test_leaks_under_edits(spark):
    items = [prose(500 + i, 20 + i) for i in range(40)]
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "too short")], "item_id long, text string")

    def changed(text: str, seed: int) -> str:
        words, source = text.upper().split(), random.Random(seed)
        for i in range(0, len(words), 12):
            words[min(len(words) - 1, i + source.randrange(12))] = "other"
        return ", ".join(words)

    texts = [f"{prose(i, 30)}. {t}! {prose(900 + i, 30)}" for i, t in enumerate(items)]
    texts += [f"{prose(i, 30)} {changed(t, i)} {prose(900 + i, 30)}" for i, t in enumerate(items)]
    texts += odd_texts()
    found = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    pairs = {(r.doc_id, r.item_id): r for r in found}
    assert all((i, i) in pairs and pairs[i, i].edits == 0 for i in range(40))
    assert all(texts[i].encode()[r.first_byte : r.end_byte].decode() == items[i] for i, r in ((i, pairs[i, i]) for i in range(40)))
    assert sum((40 + i, i) in pairs for i in range(40)) >= 38
    assert all(d < 80 for d, _ in pairs)


def test_leaks_of_long_items_under_insertions_and_deletions(spark):
    items = [prose(2000 + i, 300).split() for i in range(40)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")

    def changed(words: list, seed: int, kind: str) -> str:
        source, out = random.Random(seed), list(words)
        for at in sorted(source.sample(range(len(words)), len(words) // 10), reverse=True):
            out[at : at + 1] = [] if kind == "deleted" else [out[at], "other"]
        return " ".join(out)

    texts = [f"{prose(i, 30)} {changed(t, i, kind)} {prose(900 + i, 30)}" for kind in ("deleted", "inserted") for i, t in enumerate(items)]
    twice = " ".join(items[0] + items[0])
    found = decontamination.find_leaks(table(spark, [*texts, twice]), benchmark).collect()
    for first in (0, 40):
        assert len({r.item_id for r in found if r.doc_id == first + r.item_id}) >= 39
    assert [(r.item_id, r.edits) for r in found if r.doc_id == 80] == [(0, 0), (0, 0)]


def test_items_of_seven_words_are_found_with_a_word_changed(spark):
    items = [prose(4000 + i, 7).split() for i in range(40)]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    edited = [t[: i % 7] + ["other"] * (i % 2) + t[i % 7 + 1 :] for i, t in enumerate(items)]
    docs = table(spark, [f"{prose(i, 30)} {' '.join(t)} {prose(900 + i, 30)}" for i, t in enumerate(edited)])
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert len({r.doc_id for r in found if r.doc_id == r.item_id}) >= 38
    assert all(r.edits == 1 for r in found if r.doc_id == r.item_id)


def test_short_items_are_found_word_for_word(spark):
    benchmark = spark.createDataFrame([(1, "Who are you?"), (2, "yes"), (3, "?!")], "item_id long, text string")
    docs = table(spark, ["Well, who ARE you then? Yes.", "who is you", "who are", "you", None])
    found = decontamination.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_byte, r.end_byte, r.edits, r.item_words) for r in found) == [(0, 1, 6, 17, 0, 3), (0, 2, 24, 27, 0, 1)]
    assert decontamination.without_leaks(docs, benchmark).count() == 5


def test_shards(spark):
    texts = odd_texts() + [prose(i, 50) for i in range(200)] + ["hot " * 200] * 300
    got = sharding.assign(table(spark, texts), shards=4).collect()
    assert sorted(r.doc_id for r in got) == list(range(len(texts)))
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 1, zlib.crc32((texts[r.doc_id] or "").encode())) for r in got)
    sizes = [sum(r.size for r in got if r.shard == s) for s in range(4)]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in got)
    for s in range(4):
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))
    docs = table(spark, texts)
    assert sharding.with_shards(docs).count() == len(texts)
    assert sharding.assign(docs.where("false")).count() == 0


def test_fingerprints(spark):
    texts = odd_texts()
    got = winnowing.compare_edited(table(spark, texts)).orderBy("doc_id").collect()
    prints = {}
    for i, r in enumerate(got):
        own, after = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert prints.setdefault(own, r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert 0.3 < got[14].near_edited < 0.7 and got[4].near_next > 0.7


def test_next_over_many_ranges(spark):
    docs = table(spark, [str(i) * 50 for i in range(90)]).select("doc_id", "text")
    got = winnowing.with_next(docs, "doc_id", "text", lambda d: d, bytes_per_range=500).collect()
    assert {r.doc_id: r.next.doc_id for r in got} == {i: (i + 1) % 90 for i in range(90)}


def merged(piece: bytes, ranks: dict[bytes, int]) -> int:
    """Number of tokens of a piece: the neighbours of lowest rank are merged until none is in the vocabulary."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while pairs := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return len(parts)


def test_token_histogram(spark):
    texts = [t for t in odd_texts() if len(t or "") < 2000] * 2 + ["It's 12 o'clock, 日本 né!\n\n  ok  "]
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    lengths = [sum(merged(p.encode(), ranks) for p in regex.findall(token_counts.SPLIT_PATTERN, t or "")) for t in texts]
    got = token_counts.context_limits(token_counts.length_histogram(table(spark, texts))).collect()
    assert {r.n_tokens: r.documents for r in got} == Counter(lengths)
    for r in got:
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in lengths)
        assert (r.documents_reaching, r.tokens_reaching) == (sum(n >= r.n_tokens for n in lengths), sum(n for n in lengths if n >= r.n_tokens))
        assert r.quantile == pytest.approx(sum(n <= r.n_tokens for n in lengths) / len(lengths))
    assert token_counts.length_histogram(table(spark, [])).collect() == []


@pytest.mark.parametrize("text", ["a" + " " * 20_000 + "b", "\n" * 15_000, "x" + "\t\n " * 5000 + "y z" + " " * 10_001])
def test_long_white_space_counts_as_if_it_were_split_at_once(text):
    import tiktoken

    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoding = tiktoken.Encoding("ranks", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert token_counts.n_tokens(encoding, text) == len(encoding.encode_ordinary(text))
    assert token_counts.n_tokens(encoding, text * 200) > 0


def test_mix(spark):
    texts = odd_texts() + [prose(i, 30 + i) for i in range(150)]
    got = mixing.mix(table(spark, texts)).collect()
    total = sum(r.size for r in got)
    assert len(got) == len(texts) and abs(sum(r.taken for r in got) - total) <= 0.02 * total
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    by_source = {}
    for r in got:
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    assert sum(t for _, t in by_source) == pytest.approx(total)
    assert all(abs(sum(taken) - target) <= 0.02 * total for (_, target), taken in by_source.items())


def test_small_sources_keep_their_part_of_the_mix(spark):
    rows = [(i, "few words here " * (1 + i % 2), f"small {i}") for i in range(9000)] + [(9000 + i, "word " * 20_000, "large") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(docs).collect()
    assert all(abs(r.taken - r.target) <= 1 for r in got if r.doc_id < 9000)
    assert abs(sum(r.taken for r in got) - sum(r.size for r in got)) <= 9001
    kept = mixing.repeat_to_weights(docs).groupBy("source").count().collect()
    assert len(kept) == 9001


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", False, 100), ("b", False, 1), ("c", False, 9), ("", True, 10)], "name string, unnamed boolean, source_size long")
    got = {r.name: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 60.0, "b": 3.0, "c": 27.0, "": 30.0})


def test_quotas_match_the_highest_quotients(spark):
    weights = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.4}
    targets = spark.createDataFrame([(n, False, t) for n, t in weights.items()], "name string, unnamed boolean, target double")
    won = sorted(((-t / (2 * k + 1), n) for n, t in weights.items() for k in range(30)))[:17]
    got = {r.name: r.quota for r in mixing.block_quotas(targets, 17).collect()}
    assert got == {n: sum(x == n for _, x in won) for n in weights}


def test_quotas_of_many_blocks_match_the_highest_quotients(spark):
    source = random.Random(5)
    weights = {f"s{i}": source.choice([0.01, 1.0, 7.5, 900.0]) * source.random() for i in range(60)}
    targets = spark.createDataFrame([(n, False, t) for n, t in weights.items()], "name string, unnamed boolean, target double")
    for blocks in (20, 5000):
        won = sorted((-t / (2 * k + 1), n) for n, t in weights.items() for k in range(blocks))[:blocks]
        got = {r.name: r.quota for r in mixing.block_quotas(targets, blocks).collect()}
        assert got == {n: sum(x == n for _, x in won) for n in weights}
