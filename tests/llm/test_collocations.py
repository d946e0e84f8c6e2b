"""Collocations against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import collocations
from tessera.llm.tries import PhraseTrie


def plain_collocations(docs: list[tuple], least: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    for text, lang in docs:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        n = sum(c for p, c in count.items() if len(p) == 1)
        frequent = {p: c for p, c in count.items() if len(p) > 1 and c >= least}
        within = defaultdict(int)
        for p, c in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    within[p[i:i + size]] = max(within[p[i:i + size]], c)
        rows = []
        for p, a in frequent.items():
            if 100 * within[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def made_up_texts() -> list[tuple]:
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(25)] + ["É", "é", "　", "'s", "x" * 3000]
    texts = []
    for i in range(400):
        words = [vocabulary[min(int(30 * rng.random() ** 2), 29)] for _ in range(rng.randrange(40))]
        if i % 3 == 0:
            words[5:5] = "New York  Stock\tExchange".split(" ")
        texts.append((rng.choice([" ", " ", ", ", "\n", " \t"]).join(words), rng.choice(["en", "en", "fr", None])))
    return texts + [("of the " * 3000, "en"), (None, "en"), ("", None), (" . ", "de"), ("one. two", "de")] + [texts[0]] * 40


@pytest.mark.parametrize("trie_phrases, top", [(500_000, 2000), (100, 7)])
def test_collocations_equal_plain_counts(spark, trie_phrases, top):
    docs = made_up_texts()
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], "text string, lang string, word string, n int").repartition(6)
    found = collocations.mine_collocations(frame, least=12, top=top, trie_phrases=trie_phrases)
    expected = plain_collocations(docs, 12, top)
    assert len(expected) > 10 and sorted(map(tuple, found.collect())) == expected


def test_texts_without_frequent_phrases_give_no_rows(spark):
    frame = spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")
    assert collocations.mine_collocations(frame).count() == 0
    assert collocations.mine_collocations(frame.limit(0)).count() == 0


def test_tries_count_all_phrases_of_a_text():
    rng = np.random.default_rng(0)
    vocabulary = rng.integers(-2 ** 63, 2 ** 63 - 1, 300)
    text = vocabulary[(300 * rng.random(20_000) ** 3).astype(int)]
    text[rng.random(len(text)) < 0.1] = 0
    counts = Counter(tuple(w.tolist()) for size in range(1, 5) for i in range(len(text) - size + 1)
                     if (w := text[i:i + size]).all())
    phrases = [*list(counts)[::7], (1, 2, 3, 4), (int(vocabulary[0]), 7)]
    trie = PhraseTrie(np.array([[*p, 0, 0, 0][:4] for p in phrases], np.int64))
    assert {tuple(x for x in p if x): n for p, n in zip(trie.phrases.tolist(), trie.count(text).tolist())} == \
        {p: counts[p] for p in phrases}


def test_more_tries_do_not_read_the_texts_again(spark):
    def jobs(trie_phrases: int) -> int:
        group = f"collocations-{trie_phrases}"
        spark.sparkContext.setJobGroup(group, "")
        frame = spark.createDataFrame(made_up_texts(), "text string, lang string")
        collocations.mine_collocations(frame, least=12, trie_phrases=trie_phrases).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(20) <= jobs(500_000) + 5
