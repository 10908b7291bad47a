"""All stages on a small corpus: copies, a leak, a toxic text, a secret and nulls.

The texts, the rude words and the key are made up for the test.
"""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def text(seed: int, words: int = 50) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(words))


def made_corpus(spark) -> str:
    folder = tempfile.mkdtemp(prefix="corpus-")
    rude = {k for k in range(300) if k % 3 == 0}
    texts = {k: text(k).replace("w1", f"{('zorg', 'blim')[k % 2]} w1") if k in rude else text(k)
             for k in range(300)}
    texts |= {400: text(900), 401: text(900), 402: text(900, 49) + " changed",  # copies
              403: f"{text(901)} {text(902, 20)} {text(903)}",  # holds a benchmark item
              404: f"{text(904)} password=hunter22 {text(905)}", 405: None, 406: ""}
    tables = {
        "documents": ([(k, t, "en", "made", len(t or "")) for k, t in texts.items()],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, 1, int(k in rude)) for k in range(240)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, text(902, 20)), (2, None)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_stage_takes_effect(spark):
    folder = made_corpus(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [{r.doc_id for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = docs.checkpoint()
        kept.append({r.doc_id for r in docs.collect()})
    toxic, copies, leaks, secrets = [a - b for a, b in zip(kept, kept[1:])]
    rude = set(range(0, 300, 3))
    assert len(toxic & rude) >= 95 and not toxic - rude
    assert copies == {401, 402, 406} and leaks == {403} and not secrets
    assert docs.where("doc_id = 404").first().text == f"{text(904)} [SECRET] {text(905)}"

    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == kept[-1]
    assert sum(r.length for r in packed) == sum({r.doc_id: r.doc_tokens for r in packed}.values())
