"""Text operators against plain computations, with odd rows: null, empty, blank, very long and repeated texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pedalflow.llm import class_ngrams
from pedalflow.llm.class_ngrams import exchange_clusters, score_texts
from pedalflow.llm.components import connected_components
from pedalflow.llm.decontamination import BenchmarkIndex, contaminated
from pedalflow.llm.languages import identify_languages
from pedalflow.llm.mixing import mix_report, mixed
from pedalflow.llm.near_duplicates import near_duplicates
from pedalflow.llm.quality import judge_quality
from pedalflow.llm.token_files import default_tokenizer, tokenized
from pedalflow.llm.toxicity import learn_toxicity, score_toxicity

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("", "n", "r", "st")]
ODD = (None, "", " \n\t", "one", "a, b\x1cc é 中文")


def prose(seed: int, n: int) -> str:
    """Invented words, made up for the tests."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_near_duplicates_equal_brute_force(documents):
    rng, texts = random.Random(1), [*ODD, *ODD, prose(0, 60_000)]
    for origin in range(6):
        base = prose(origin, 60).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randrange(7)):
                copy[rng.randrange(60)] = rng.choice(WORDS)
            texts.append(" ".join(copy).upper())
    docs = documents(*enumerate(texts))
    sets = [{tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set()
            for w in (re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) for t in texts)]
    least = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    least[a] = min(least[a], least[b])
    found = {r["doc_id"]: r for r in near_duplicates(docs, size=2).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == least
    assert [found[i]["n_shingles"] for i in range(len(texts))] == list(map(len, sets))
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found.values())


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(3, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 260))}


def test_benchmark_passages_are_found_and_others_left(spark, documents):
    item = prose(50, 60)
    edited = item.split()
    edited[3] = "changed"
    docs = documents((1, f"{prose(1, 80)}\n{item.upper()} {prose(2, 30)}"), (2, prose(3, 40) + " " + " ".join(edited)),
                     (3, prose(4, 5000)), (4, item[:150]), *((10 + k, t) for k, t in enumerate(ODD)))
    items = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "one")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in contaminated(docs, items).collect()}
    assert set(found) == {(1, 7), (2, 7)}
    assert found[1, 7]["similarity"] == 1 and found[1, 7]["first_word"] == 80 and 0.8 <= found[2, 7]["similarity"] < 1


def test_edited_benchmark_passages_equal_brute_force():
    def shingles(words):
        return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))

    rng = random.Random(2)
    for length, changed in ((130, 9), (100, 6), (70, 3), (24, 1), (14, 1)):
        item = prose(length, length).split()
        copies = [item[:k] + ["changed"] * changed + item[k + changed:] for k in range(length - changed + 1)]
        copies += [["changed" if k in places else w for k, w in enumerate(item)]
                   for places in (rng.sample(range(length), length // 40 + 1) for _ in range(40))]
        copies += [item[k:] + item[:k] for k in range(0, length, 7)] + [item[:k] + ["more"] + item[k:] for k in range(length)]
        texts = [prose(1000 + k, 20).split() + copy + prose(2000 + k, 20).split() for k, copy in enumerate(copies)]
        expected, own = {}, shingles(item)
        for row, text in enumerate(texts):
            stretches = [shingles(text[k:k + length]) for k in range(len(text) - length + 1)]
            alike = max((own & s).total() / (own | s).total() for s in stretches)
            if alike >= 0.8:
                expected[row] = alike
        index = BenchmarkIndex(pa.table({"item_id": [1], "text": [" ".join(item)]}), 0.8)
        assert {row: alike for row, _, alike, _ in index.search(pa.array(map(" ".join, texts)))} == expected
        assert len(expected) > length // 10


def test_quality_measures_and_verdicts(documents):
    noisy = " ".join(w + "$$$" for w in prose(9, 50).split())
    docs = documents(*((k, prose(k, 50), "en", "a") for k in range(150)), (200, noisy, "en", "a"),
                     (201, "x y z a b c " * 4, "en", None), *((300 + k, t, None, "b") for k, t in enumerate(ODD)),
                     (400, "a #\nb\na #\n \n \na #", "en", "a"))
    found = {r["doc_id"]: r for r in judge_quality(docs).collect()}
    assert all(found[k]["kept"] for k in range(150)) and not found[200]["kept"] and not found[200]["base_failed"]
    assert found[201]["n_repeat_words"] == 24 and found[201]["base_failed"]
    assert [found[300 + k]["n_words"] for k in range(5)] == [0, 0, 0, 1, 3]
    row = found[400]
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (7, 7, 3, 2, 0)


def test_mix_meets_targets_and_repeats(documents):
    docs = documents(*((k, prose(k, 20 + k % 50), None, f"s{k % 4}") for k in range(400)), (900, None, None, None), (901, "", None, "s1"))
    rows = mix_report(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_report(docs).collect())) and len(rows) == 402
    by_target: dict[float, int] = {}
    for r in rows:
        assert r["taken"] <= 3 * r["size"]
        by_target[r["source_size"], r["target"]] = by_target.get((r["source_size"], r["target"]), 0) + r["taken"]
    assert all(abs(taken - target) <= 20 for (_, target), taken in by_target.items())
    total = sum(r["size"] for r in rows)
    assert abs(sum(target for _, target in by_target) - total) < 1e-6 * total
    copies = mixed(docs)
    assert copies.columns == docs.columns
    assert sum(len(r["text"].split()) for r in copies.collect() if r["text"]) == sum(r["taken"] for r in rows)


def test_tokens_round_trip(documents):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    texts = [*ODD, "two  spaces, 'quotes' don't\n\nend ", " lead<|endoftext|> x", prose(1, 30_000), "a\nb c.\n"]
    start = 0
    for row, (k, text) in zip(sorted(tokenized(documents(*reversed(list(enumerate(texts)))), default_tokenizer()).collect()),
                              enumerate(texts), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (k, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_languages_and_mixtures(documents):
    other = lambda seed, n: " ".join(w[::-1] + "ze" for w in prose(seed, n).split())
    labelled = documents(*((k, prose(k, 200), "xx") for k in range(20)), *((k, other(k, 200), "yy") for k in range(20)), (99, "q", None))
    docs = documents((1, prose(70, 40)), (2, other(71, 40)), (3, prose(72, 100) + " " + other(73, 300)), (4, "123 ..."), (5, None), (6, ""))
    found = {r["doc_id"]: r for r in identify_languages(docs, labelled).collect()}
    assert [found[k]["lang_pred"] for k in range(1, 7)] == ["xx", "yy", "yy", "und", "und", "und"]
    assert 0.6 < found[3]["score"] < 0.9 and {m["lang"] for m in found[3]["mixture"]} == {"xx", "yy"}
    assert {r["lang_pred"] for r in identify_languages(docs, labelled.limit(0)).collect()} == {"und"}


def test_toxicity_on_held_out_texts(spark):
    text = lambda k: prose(k, 60) + (" foulword badword" if k % 5 == 0 else "")
    rows = [(k, text(k), int(k % 5 == 0)) for k in range(1000)]
    model = learn_toxicity(spark.createDataFrame(rows[:800], "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows[800:]] + [(2000, None), (2001, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs, model).collect()}
    assert all((found[k] >= 0.3) == bool(toxic) for k, _, toxic in rows[800:]) and found[2000] == found[2001] < 0.3


def test_toxic_expressions_of_harmless_words(spark):
    # Made up for the test: all texts hold the same two words, but only toxic ones hold them side by side.
    pair = lambda k: "drop dead" if k % 5 == 0 else "dead drop" if k % 5 == 1 else f"drop {prose(-k - 1, 1)} dead"
    rows = [(k, f"{prose(k, 15)} {pair(k)} {prose(k + 5000, 15)}", int(k % 5 == 0)) for k in range(1000)]
    model = learn_toxicity(spark.createDataFrame(rows[:800], "doc_id long, text string, toxic int"))
    found = {r["doc_id"]: r["score"] for r in score_toxicity(spark.createDataFrame(rows[800:], "doc_id long, text string, toxic int"), model).collect()}
    assert all((found[k] >= 0.3) == bool(toxic) for k, _, toxic in rows[800:])


def test_toxicity_without_labels_or_with_one_class(documents, spark):
    docs = documents((1, "a b"), (2, None), (3, "c"))
    for labelled in ([], [(1, "a b", 1), (2, None, 1), (3, "", 1)]):
        model = learn_toxicity(spark.createDataFrame(labelled, "doc_id long, text string, toxic int"))
        assert len({r["score"] for r in score_toxicity(docs, model).collect()}) == 1
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_class_bigrams_beat_single_words(spark):
    nouns, verbs = WORDS[:60], WORDS[60:120]
    rng = random.Random(4)
    text = lambda: " ".join(w for _ in range(20) for w in (rng.choice(nouns), rng.choice(verbs)))
    rows = [(k, text(), k < 150) for k in range(200)] + [(900, None, False), (901, "neverseen", False)]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    gains = [found[k]["score"] - found[k]["base_score"] for k in range(150, 200)]
    assert min(gains) > 0 and sum(gains) / len(gains) > 5, gains
    assert found[900]["n_tokens"] == found[900]["n_known"] == 1 and (found[901]["n_tokens"], found[901]["n_known"]) == (2, 1)
    assert found[0]["train_tokens"] == 150 * 41


def test_class_bigrams_learn_the_classes_of_less_frequent_words(spark):
    # Invented words of one shape: which of the two kinds a less frequent word belongs to shows only in its neighbours.
    rng, kinds = random.Random(5), [[f"{kind}{k:04d}x" for k in range(1500)] for kind in "ab"]
    pick = lambda words: words[int(1500 * rng.random() ** 3)]
    text = lambda: " ".join(pick(kinds[k % 2]) for k in range(60))
    order = lambda kind: " ".join(kinds[(kind * k) % 2][1400 - k] for k in range(40))
    rows = [(k, text(), True) for k in range(1500)] + [(9001, order(1), False), (9000, order(0), False)]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    gain = {k: found[k]["score"] - found[k]["base_score"] for k in (9000, 9001)}
    assert gain[9001] > gain[9000] + 20, gain


def test_made_up_words_are_less_likely_than_rare_ones(spark):
    rare = [f"{k:05d}rare" for k in range(100)]
    rows = [(k, prose(k, 40) + " " + rare[k], True) for k in range(100)]
    rows += [(1000, " ".join(rare[:20]), False), (1001, " ".join(w[:5] + "made" for w in rare[:20]), False)]
    found = {r["doc_id"]: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    assert found[1001]["score"] < found[1000]["score"] - 3
    assert (found[1000]["n_known"], found[1001]["n_known"]) == (21, 1)


@pytest.mark.parametrize("known", [None, 40])
def test_base_scores_equal_single_word_counts(spark, monkeypatch, known):
    if known:  # most words are then joined
        monkeypatch.setattr(class_ngrams, "KNOWN_WORDS", known)
    texts = [prose(k, k) + " Once" + str(k) for k in range(60)] + [None, "", " ", "A a\u00a0b"]
    rows = [(k, t, k % 3 > 0) for k, t in enumerate(texts)] * 2
    split = lambda t: [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w] + [None]
    counts = Counter(w for _, t, training in rows if training for w in split(t))
    total, distinct = sum(counts.values()), len(counts)
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()
    assert len(found) == len(rows)
    for r in found:
        words = split(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words))
        assert math.isfinite(r["score"]) and r["score"] < 0


def test_exchange_separates_alternating_words():
    pairs = np.zeros((21, 21))
    pairs[:10, 10:20] = pairs[10:20, :10] = 5
    of = exchange_clusters(pairs, 20, classes=4)
    assert not set(of[:10]) & set(of[10:20])


@pytest.mark.parametrize("operator", [near_duplicates, judge_quality, mix_report, lambda d: tokenized(d, default_tokenizer()),
                                      lambda d: identify_languages(d, d)])
def test_empty_tables(documents, operator):
    assert operator(documents((1, "a")).limit(0)).count() == 0
