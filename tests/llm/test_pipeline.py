"""The whole way from documents to packed sequences, with one planted case for each step.

All texts are made up for the test; "grumbonen" stands for a toxic word.
"""

from __future__ import annotations

import random

import corpus_pipeline


def test_every_step_takes_out_its_case_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(3)

    def words(n: int) -> str:
        return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(n))

    item, passage = words(40), words(80)
    texts = [words(120) for _ in range(300)]
    toxic = set(range(0, 300, 5))
    for i in toxic:
        texts[i] = words(60) + " grumbonen " + words(30) + " grumbonen"
    texts[251] = words(100) + " " + item + " " + words(60)
    texts[252] = texts[253] = words(45)  # too short to be cut out as a repeated passage
    texts[254] += "\n" + passage
    texts[256] += "\n" + passage
    documents = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)] + [(300, None, None, None, None), (301, "", "", "", 0)]
    folder = str(tmp_path)
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(250)], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in pieces}
    assert not kept & {i for i in toxic if i < 250} and len(kept & toxic) <= 1
    assert 251 not in kept and len(kept & {252, 253}) == 1 and {254, 256} <= kept
    clean = set(range(300)) - toxic - {251, 252, 253}
    assert len(clean - kept) <= 2
    used: dict[int, int] = {}
    for r in pieces:
        used[r["sequence_id"]] = used.get(r["sequence_id"], 0) + r["length"]
    assert max(used.values()) <= 1024
    size = {i: sum(r["length"] for r in pieces if r["doc_id"] == i) for i in (254, 256)}
    assert size[256] < 0.8 * size[254]  # the later copy of the passage is gone
