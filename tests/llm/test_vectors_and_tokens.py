"""Token alignment, neighbour search and hard negatives against brute force on tables that each test builds."""

from __future__ import annotations

import hashlib
import os
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablesync.llm.hard_negatives import Tree, mine_hard_negatives
from tablesync.llm.hash_forest import Forest, nearest
from tablesync.llm.token_alignment import align_tokens
from tablesync.sinks.workspace import Workspace

BYTE_LEVEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
VECTORS = "vec_id long, embedding array<float>, label int, score string, part string"


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


def bytes_of_a(tokenizer: Tokenizer, ids: list[int]) -> list[bytes]:
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    signs = {chr(b): b for b in plain}
    for b in range(256):
        if b not in plain:
            signs[chr(256 + len(signs) - len(plain))] = b
    return [bytes(signs[c] for c in tokenizer.id_to_token(i)) for i in ids]


def bytes_of_b(model, ids: list[int]) -> list[bytes]:
    return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode() for i in ids]


def groups_by_walking(a: list[int], b: list[int], of_a: list[bytes], of_b: list[bytes]) -> list[tuple[list, list]]:
    groups, left, right, end_a, end_b, i, j = [], [], [], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if end_a <= end_b:
            left.append(a[i])
            end_a += len(of_a[i])
            i += 1
        else:
            right.append(b[j])
            end_b += len(of_b[j])
            j += 1
        if end_a == end_b:
            groups.append((left, right))
            left, right = [], []
    return groups


def test_alignment_equals_a_walk_over_both_token_lists(spark, workspace):
    texts = {1: "The cat sat on the mat.", 2: "Größe und Ähnlichkeit: naïve café 東京 🙂", 3: None, 4: "", 5: " ",
             6: "The cat sat on the mat.", 7: "a▁b is not written back", 8: "<s> <|endoftext|> </s> are plain text",
             9: "def f(x):\n\t\treturn x  # tabs\r\n" * 40, 10: "=" * 5000 + "-" * 3001, 11: "กขฃคฅฆงจฉชซฌญฎฏฐฑฒณดตถทธนบปผฝพฟ" * 50}
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, block string, n_a int").repartition(3)
    a_side, b_side = Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a_side.encode_special_tokens = True
    groups, links, count = {}, {}, Counter()
    for i, text in texts.items():
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        of_a, of_b = bytes_of_a(a_side, a), bytes_of_b(b_side, b)
        same = text and b"".join(of_a) == b"".join(of_b) == (" " + text).encode()
        groups[i] = groups_by_walking(a, b, of_a, of_b) if same else []
        links[i] = Counter((x, y) for left, right in groups[i] for x in left for y in right)
        count.update(links[i].keys())
    most = defaultdict(int)
    for (x, _), n in count.items():
        most[x] = max(most[x], n)
    expected = set()
    for i, found in groups.items():
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        expected.add((i, sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), links[i].total(),
                      sum(n for pair, n in links[i].items() if count[pair] == most[pair[0]]),
                      sum(n * count[pair] for pair, n in links[i].items()),
                      hashlib.sha256(written.encode()).hexdigest() if found else ""))
    assert {tuple(r) for r in align_tokens(documents, BYTE_LEVEL, PIECES, workspace).collect()} == expected
    assert not groups[7] and len(groups[8]) > 3


def test_alignment_takes_very_long_white_space_and_no_rows(spark, workspace):
    documents = spark.createDataFrame([(1, " " * 1_100_000)], "doc_id long, text string")
    row = align_tokens(documents, BYTE_LEVEL, PIECES, workspace).first()
    assert row.n_groups >= 1 and row.n_links >= max(row.n_a, row.n_b)
    assert align_tokens(documents.where("doc_id = 2"), BYTE_LEVEL, PIECES, workspace).count() == 0


def odd_vectors(seed: int, n: int = 900, width: int = 12) -> list[tuple]:
    """Vectors around a few centres, with many copies of one, and rows that take no part."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((6, width))
    rows = []
    for i in range(n):
        v = centres[i % 6] + 0.4 * random.standard_normal(width) if i % 3 else np.ones(width)
        rows.append((i, [float(x) for x in v.astype(np.float32)], int(i % 4), None, None))
    rows += [(n, None, 1, None, None), (n + 1, [0.0] * width, 1, None, None), (n + 2, [None] + [1.0] * (width - 1), 1, None, None),
             (n + 3, [float("nan")] * width, 1, None, None), (n + 4, [float("inf")] + [1.0] * (width - 1), 1, None, None),
             (n + 5, [1.0] * width, None, None, None), (n + 6, [], 1, None, None), rows[7], rows[12]]
    return rows


def usable(rows: list[tuple]) -> dict[int, tuple[np.ndarray, int | None]]:
    return {i: (np.array(v, np.float64), label) for i, v, label, *_ in rows
            if v is not None and None not in v and np.isfinite(np.array(v, float)).all()}


def test_neighbours_are_exact_scores_and_mostly_the_nearest(spark, workspace):
    rows = odd_vectors(3)
    vectors = spark.createDataFrame(rows, VECTORS)
    found = defaultdict(list)
    for r in nearest(vectors, vectors.where("vec_id % 10 = 0"), workspace).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    stored = {i: v for i, (v, _) in usable(rows).items() if len(v) and v.any()}
    assert set(found) == {i for i in stored if i % 10 == 0}
    hits = 0
    for query, results in found.items():
        cosine = {i: v @ stored[query] / np.sqrt((v @ v) * (stored[query] @ stored[query]))
                  for i, v in stored.items() if i != query}
        results.sort()
        assert [r for r, _, _ in results] == [1, 2, 3, 4, 5]
        assert all(abs(score - cosine[i]) < 1e-12 for _, i, score in results)
        assert [(-s, i) for _, i, s in results] == sorted((-s, i) for _, i, s in results)
        hits += len({i for _, i, _ in results} & set(sorted(cosine, key=lambda i: (-round(cosine[i], 12), i))[:5]))
    assert hits >= 0.9 * 5 * len(found)


def test_neighbours_of_few_vectors_are_all_others(spark, workspace):
    rows = [(i, [1.0, float(i)], 0, None, None) for i in range(4)]
    vectors = spark.createDataFrame(rows, VECTORS)
    found = nearest(vectors, vectors.where("vec_id = 0"), workspace).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == [1, 2, 3]
    assert nearest(vectors.where("vec_id < 0"), vectors, workspace).count() == 0


def test_queries_with_a_common_prefix_are_compared_together():
    rows = np.random.default_rng(4).standard_normal((20_000, 32))
    rows[5_000:8_000] = rows[0] + 1e-7 * rows[5_000:8_000]  # almost equal
    rows[9_000:9_020] = rows[1] * np.arange(2, 22)[:, None] / 8  # equal directions
    forest, spent = Forest(rows, 40, 32, 11), {}
    for step in (800, 20):
        start = time.process_time()
        query, row, score = forest.search(rows[::step], 6, 0.9)
        spent[step] = time.process_time() - start
        unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
        cosine = unit[::step] @ unit.T
        assert np.bincount(query).tolist() == [6] * len(cosine)
        assert abs(score - cosine[query, row]).max() < 1e-12
        assert (score >= np.sort(cosine, axis=1)[query, -6] - 1e-12).mean() > 0.9
    assert spent[20] < 25 * spent[800]  # 40 times as many queries


def test_hard_negatives_equal_brute_force(spark, workspace):
    rows = odd_vectors(5)
    vectors = spark.createDataFrame(rows, VECTORS)
    got = {tuple(r) for r in mine_hard_negatives(vectors, vectors.where("vec_id % 10 = 0"), workspace).collect()}
    stored = {i: (np.pad(np.floor(256 * v), (0, 12 - len(v))), label) for i, (v, label) in usable(rows).items()
              if label is not None}
    expected = set()
    for anchor, (v, label) in stored.items():
        if anchor % 10:
            continue
        ranked = sorted((-int(w @ v), i) for i, (w, _) in stored.items() if i != anchor)
        for positive, p in [x for x in ranked if stored[x[1]][1] == label][:5]:
            fitting = [(s, i) for s, i in ranked if stored[i][1] != label and 50 * -positive <= 100 * -s <= 95 * -positive]
            expected |= {(anchor, p, n, i, -positive, -s) for n, (s, i) in enumerate(fitting[:3], 1)}
    assert got == expected and len(expected) > 500
    assert mine_hard_negatives(vectors.where("vec_id < 0"), vectors, workspace).count() == 0


def test_tree_leaves_out_far_groups():
    """Of well separated groups only those that the window can touch are compared, and nothing is lost."""
    random = np.random.default_rng(1)
    centres = 1000 * random.standard_normal((20, 5))
    vectors = np.floor(np.repeat(centres, 100, axis=0) + random.standard_normal((2000, 5)))
    tree, compared = Tree(vectors, points=5, leaf=50), []

    def fits(queries, rows):
        compared.append(len(queries) * len(rows))
        return np.ones((len(queries), len(rows)), bool)

    scores = vectors[:1] @ vectors.T
    low, high = np.array([np.quantile(scores, 0.9)]), np.array([np.quantile(scores, 0.95)])
    _, row, score = tree.search(vectors[:1], low, high, fits, np.arange(2000), 7)
    inside = [(-s, i) for i, s in enumerate(scores[0]) if low[0] <= s <= high[0]]
    assert list(zip(-score, row)) == sorted(inside)[:7]
    assert sum(compared) < 1500
