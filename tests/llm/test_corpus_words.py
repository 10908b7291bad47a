"""Token counts, source divergences and spelling variants against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from usagepulse.llm import source_divergence, spelling, token_counts

DOCS = "doc_id long, text string, lang string, source string, word string, n string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PIECES = ["<|endoftext|>", "<|endof", "text|>", " ", "  ", "\n\n", "\t", "\xa0", "\u3000", "\x1c",
          "\u180e", "'s", "'ll", "'", "word", " Word", "123", "日本語", "é", "。", "!!!", "x" * 70]


def made_documents() -> list[tuple]:
    """Few syllables, so that many words are one letter apart; odd rows at the end."""
    draw = random.Random(5)
    words = ["".join(draw.choice(["ba", "ne", "Ri", "to", "él", "m", "s"]) for _ in range(5))
             for _ in range(250)]
    rows = []
    for k in range(400):
        text = " ".join(words[min(int(draw.expovariate(0.02)), 249)] for _ in range(60))
        rows.append((k, text, draw.choice(["en", "de", None]), f"s{k % 4}", "clash", "clash"))
    odd = [None, "", "12 34 !!", "A\x00b\x7f", "Ärger" * 3000, "one-word", "straße ΣΣ"]
    return rows + [(1000 + k, t, "en", None, None, None) for k, t in enumerate(odd)] + rows[:5]


@pytest.fixture(scope="module")
def rows():
    return made_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_spliced_chunks_count_as_the_whole_text(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    small, large = (token_counts.TokenCounter(tokenizer, *sizes) for sizes in ((100, 66), ()))
    draw = random.Random(1)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randrange(150))) for _ in range(400)]
    texts.append("x" * 3000 + "1" + "y" * 900)  # almost no boundary: the chunk grows
    want = [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert [small.spliced(t) for t in texts] == want
    assert large.counts(texts) == want


def test_token_counts_of_a_table(docs, rows, spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    want = Counter()
    for row in rows:
        tokens = len(tokenizer.encode(row[1] or "", add_special_tokens=False))
        want[row[0], len((row[1] or "").encode()), tokens, tokens > 100] += 1
    assert Counter(map(tuple, token_counts.count_tokens(docs, tokenizer_file, 100).collect())) == want
    assert token_counts.count_tokens(spark.createDataFrame([], DOCS), tokenizer_file).count() == 0


def divergences_by_hand(rows: list[tuple], min_docs: int, listed: int) -> set[tuple]:
    counts, found, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        found[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    result = set()
    for lang, names in sources.items():
        kept = [t for t, n in found[lang].items() if n >= min_docs]

        def shares(count: Counter) -> dict:
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        def ranked(part: str, source: str, values: dict, limit=None) -> set:
            order = sorted(values, key=lambda x: (-values[x], x.encode()))[:limit]
            return {(lang, source, part, x, values[x], k + 1) for k, x in enumerate(order)}

        share = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), Counter()))
        for s, p in share.items():
            apart = lambda q, terms: {t: (p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in terms}
            result |= ranked("pair", s, {o: sum(apart(share[o], kept).values())
                                         for o in names if o != s})
            result |= ranked("term", s, apart(whole, [t for t in kept if counts[lang, s][t]
                                                      and p[t] > whole[t]]), listed)
    return result


@pytest.mark.parametrize("min_docs", [3, 10_000])
def test_source_divergences(docs, rows, min_docs):
    got = source_divergence.source_divergences(docs, min_docs, 5).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == divergences_by_hand(rows, min_docs, 5)


def test_source_divergences_without_rows(spark):
    assert source_divergence.source_divergences(spark.createDataFrame([], DOCS)).count() == 0


def test_shares_are_exact_for_large_counts():
    count, total = np.array([10**14, 7, 0]), np.array([3 * 10**14 + 1, 10**15, 3])
    want = [1 + 10**9 * (int(c) + 2) // int(t) for c, t in zip(count, total)]
    assert source_divergence.shares(count, total).tolist() == want


def variants_by_hand(rows: list[tuple], drop_every: int) -> set[tuple]:
    count = Counter()
    for doc, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            check = zlib.crc32(f"{doc}:{word}".encode())
            place = check % len(word)
            count[word if check % drop_every else word[:place] + word[place + 1:]] += 1
    words = {w: n for w, n in count.items() if len(w) >= 7 and n >= 2}
    gaps = defaultdict(set)
    for w in words:
        for k in range(len(w)):
            gaps[w[:k], w[k + 1:]].add(w)
    near = {w: {x for k in range(len(w)) for x in gaps[w[:k], w[k + 1:]]} - {w} for w in words}
    for w in words:
        for x in {w[:k] + w[k + 1:] for k in range(len(w))} & set(words):
            near[w].add(x)
            near[x].add(w)
    form = {w: min(x, key=lambda y: (-words[y], y)) for w, x in near.items() if x}
    form = {w: x for w, x in form.items() if words[x] >= 10 * words[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w)))
            for w, n in words.items()}


def test_spelling_variants(docs, rows):
    want = variants_by_hand(rows, 31)
    assert sum(r[1] is not None for r in want) > 20
    got = spelling.spelling_variants(docs, drop_every=31).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_spelling_variants_without_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], DOCS)).count() == 0


def test_forms_are_followed_to_the_end(spark):
    links = spark.createDataFrame([(f"w{k}", f"w{k + 1}") for k in range(6)],
                                  "word string, form string")
    assert {r.root for r in spelling.follow_forms(links, 6).collect()} == {"w6"}
