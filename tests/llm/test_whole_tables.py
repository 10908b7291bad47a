"""Digests, containment, word scores and fixed-form secrets against plain Python.

The extracts' conversations, documents and benchmark are compared row by row.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from usagepulse.llm import (chat, decontamination, fingerprints, jobs, language_model, secret_spans,
                            source_divergence, spelling, toxicity, url_rules)


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["sf001", "odd"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_chat_digests(spark, folder):
    talks = defaultdict(list)
    for r in rows(folder, "conversations"):
        talks[r["conv_id"]].append((r["turn"], r["role"] or "", r["text"] or ""))
    want = {}
    for conv, turns in talks.items():
        turns.sort(key=lambda t: (t[0] is not None, t))
        learned = "".join(text for _, role, text in turns if role == "assistant")
        want[conv] = (len(turns), sha256("".join(f"{role}\n{text}\n" for _, role, text in turns)),
                      len(learned), sha256(learned))
    table = jobs.read_table(spark, folder, "conversations")
    got = {r.conv_id: tuple(r)[1:5] for r in chat.chat_digests(chat.format_chats(table)).collect()}
    assert got == want


def test_containment(spark, folder):
    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(len(words) - 4, min(len(words), 1)))}

    items = [(r["item_id"], shingles(r["text"])) for r in rows(folder, "benchmark")]
    want = set()
    for r in rows(folder, "documents"):
        held = shingles(r["text"])
        want |= {(r["doc_id"], item, round(len(s & held) / len(s), 9)) for item, s in items
                 if item is not None and s and len(s & held) / len(s) >= 0.8}
    got = jobs.benchmark_leaks(spark, folder).collect()
    assert len(got) == len(want)
    assert {(r.doc_id, r.item_id, round(r.containment, 9)) for r in got} == want


def test_word_scores(spark, folder):
    docs = [(r["doc_id"], [w.translate({c: c + 32 for c in range(65, 91)}) for w in
                           re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")] + [None])
            for r in rows(folder, "documents")]
    held = {doc: zlib.crc32(str(doc).encode()) % 5 == 1 for doc, _ in docs}
    count = Counter(w for doc, words in docs if not held[doc] for w in words)
    total = sum(count.values())
    want = {doc: (held[doc], len(words), sum(w in count for w in words), total,
                  sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in words))
            for doc, words in docs}
    got = jobs.document_likelihoods(spark, folder).collect()
    assert len(got) == len(docs)
    for r in got:
        assert tuple(r)[1:5] == want[r.doc_id][:4]
        assert r.base_score == pytest.approx(want[r.doc_id][4], rel=1e-9) and r.score < 0


def test_fixed_form_secrets(spark, folder):
    assign = re.compile("(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                        "([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
    want = {}
    for r in rows(folder, "documents"):
        text = r["text"] or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        for k, kind, form, least in ((1, "access", "AKIA[A-Z0-9]+", 20), (2, "hex", "[0-9a-f]+", 24)):
            spans += [(m.start(), k, kind, m.end()) for m in re.finditer(form, text)
                      if len(m[0]) >= least]
        want[r["doc_id"]] = sha256(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans)))
    got = jobs.document_secrets(spark, folder).collect()
    assert {r.doc_id: r.base_sha256 for r in got} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([], "page_id long, url string")
    for result in (chat.chat_digests(chat.format_chats(turns)), url_rules.judge_urls(pages, rules),
                   fingerprints.fingerprint_texts(docs, "text"), secret_spans.scan_secrets(docs),
                   secret_spans.redact_secrets(docs), spelling.spelling_variants(docs),
                   source_divergence.source_divergences(docs),
                   language_model.score_documents(docs, F.lit(True))):
        assert result.count() == 0


def test_a_text_of_several_megabytes(spark):
    # made up: one very long text beside short ones, a secret at its end
    long = " ".join(f"word{k % 50021} of" for k in range(400_000)) + " password=hunter22"
    table = spark.createDataFrame([(1, long), (2, "short words of a text"), (3, None)],
                                  "doc_id long, text string").repartition(1)
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    assert len(long) > 4_000_000
    found = {r.doc_id: r.spans for r in secret_spans.scan_secrets(table).collect()}
    assert found == {1: f"assign:{len(long) - 17}:{len(long)}", 2: "", 3: ""}
    prints = {r.doc_id: r.text_fingerprint for r in
              fingerprints.fingerprint_texts(table, "text").collect()}
    assert len(prints[1]) > 8 * 50_000 and prints[3] == ""
    scores = toxicity.score_toxicity(table, toxicity.fit(table, labels, F.lit(True))).collect()
    assert len(scores) == 3 and all(0 <= r.score <= 1 for r in scores)
