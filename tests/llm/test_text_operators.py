"""The corpus operators against brute force on small tables that each test builds.

All texts, credentials and chat turns here are made up for the tests. The tables
include NULL, empty and repeated texts, and extra columns whose names the
operators use themselves.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tablesync.llm import contamination, credentials, packing, quality, repeated_lines, sharding, simhash, toxicity
from tablesync.llm import transcripts, url_rules
from tablesync.llm.common import BATCH_BYTES, BATCH_LIMIT, mapped, staged
from tablesync.llm.queries import HOST_RULES, PATTERN_RULES, vocabulary_path
from tablesync.sinks.workspace import Workspace

RNG = random.Random(5)


def words(n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(RNG.choice(letters) for _ in range(RNG.randint(2, 7))) for _ in range(n))


def table(spark, texts, **more):
    rows = [(i, t, "en", "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, spans string, code long").coalesce(2)


@pytest.fixture
def workspace(spark):
    return Workspace(spark)


def test_repeated_passages_go_and_first_ones_stay(spark, workspace):
    passage, short = words(60), words(49)
    texts = [words(30) + "\n" + passage + " " + words(40), words(90) + " " + passage + "\n" + words(10), None, "",
             short + " " + words(9), words(20) + " " + short, " ".join(["in"] * 300), passage, " \n "]
    docs = table(spark, texts)
    found = {r["doc_id"]: r for r in repeated_lines.drop_repeated_lines(docs, workspace).collect()}
    want = list(texts)
    want[1], want[7] = texts[1].replace(passage + "\n", ""), ""
    for i in (0, 1, 2, 3, 4, 5, 7, 8):
        assert found[i]["text"] == want[i]
    assert found[6]["text"].split() == ["in"]  # all later words repeat the run that starts at the first
    assert found[0]["spans"] == "x"
    assert repeated_lines.drop_repeated_lines(docs.limit(0), workspace).count() == 0


@pytest.mark.parametrize("size", [50, 70])
def test_passages_go_though_the_earliest_text_has_only_their_lines(spark, workspace, size):
    passage, base = words(80), words(400).split()
    lines = [" ".join(passage.split()[i:i + 8]) + " " + words(2) for i in range(73)]
    texts = [" ".join(lines), words(30) + " " + passage + " " + words(9), passage, words(5) + " " + passage]
    texts += [" ".join(w if RNG.random() > 0.02 else words(1) for w in base) for _ in range(12)]  # edited copies
    seen, want = set(), []
    for text in texts:
        split, gone = text.split(), set()
        for i in range(len(split) - size + 1):
            run = tuple(split[i:i + size])
            gone |= set(range(i, i + size)) if run in seen else set()
            seen.add(run)
        want.append([w for i, w in enumerate(split) if i not in gone])
    found = repeated_lines.drop_repeated_lines(table(spark, texts), workspace, size).collect()
    assert [r["text"].split() for r in sorted(found, key=lambda r: r["doc_id"])] == want


def test_word_lists_are_compared_for_many_rows_at_once():
    rng = np.random.default_rng(3)
    here = [rng.integers(0, 9, n).astype("<u4") for n in (200, 0, 90, 60, 130)]
    there = [np.where(rng.random(len(x)) < 0.03, 99, x).astype("<u4")[:n] for x, n in zip(here, (200, 0, 70, 60, 130))]
    want = []
    for row, (a, b) in enumerate(zip(here, there)):
        same = "".join("x" if x == y else " " for x, y in zip(a, b))
        want += [(row, m.start(), m.end()) for m in re.finditer("x{20,}", same)]
    found = repeated_lines.equal_stretches(*(pa.array([x.tobytes() for x in side], pa.binary()) for side in (here, there)), 20)
    assert want and list(zip(*(x.tolist() for x in found))) == want


def test_overlapping_ranges_of_one_document_become_one():
    doc, a, known = np.array([7, 3, 3, 7, 3]), np.array([5, 10, 0, 0, 31]), np.array([9, 30, 10, 4, 40])
    found = repeated_lines.without_overlaps(doc, a, known + 49, known)
    assert list(zip(*(x.tolist() for x in found))) == [(3, 0, 79, 30), (3, 31, 89, 40), (7, 0, 53, 4), (7, 5, 58, 9)]


def test_fingerprints_and_groups_equal_brute_force(spark, workspace):
    base = words(300)
    texts = [base, base, base.replace(base.split()[5], "zz", 1), words(200), None, "", "One  two", "one\ttwo", "a b c d"]
    texts += [" ".join(w if RNG.random() > 0.01 else "q" for w in base.split()) for _ in range(12)]

    def code(text):
        split = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = [" ".join(split[i:i + 3]) for i in range(max(1, len(split) - 2))] if split else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes, group = [code(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (codes[i] ^ codes[j]).bit_count() <= 3)
                 for i in range(len(texts))]
    docs = table(spark, texts)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs, workspace).collect()}
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    kept = simhash.drop_near_duplicates(docs.union(docs), workspace)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_measures_equal_brute_force(spark):
    texts = [None, "", " ", "a b c a b c", "x y\nx y\n\n \nx y", words(80), "a " * 70, "#% | ab!! é<", "a b c d a b c"]
    for row in quality.measured(table(spark, texts)).collect():
        text = texts[row["doc_id"]] or ""
        split = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(split[i:i + 3]) for i in range(len(split) - 2)]
        often = {g for g, n in Counter(grams).items() if n > 1}
        covered = {j for i, g in enumerate(grams) if g in often for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(split), sum(map(len, split)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered)), text


def test_binomial_tail_is_exact(spark):
    from math import comb
    cases = [(k, float(n)) for n in (1, 30, 400) for k in range(0, min(n, 12))]
    df = spark.createDataFrame(cases, "k long, n double")
    for r in df.select("k", "n", quality.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p")).collect():
        n = int(r["n"])
        want = 1.0 if r["k"] >= n * 0.05 else sum(comb(n, i) * 0.05**i * 0.95**(n - i) for i in range(r["k"] + 1))
        assert r["p"] == pytest.approx(want, rel=1e-9)


def test_quality_verdicts_equal_exact_tests_of_every_cutoff(spark):
    from math import comb
    rows = []
    for i in range(6000):
        stratum, n = ("en", "de", "few")[0 if i % 2 else 1 if i % 40 else 2], 100
        worse = RNG.random() < 0.01
        rows.append((i, stratum, 40 if i % 97 == 0 else n, 0, RNG.randrange(90) if worse else RNG.randrange(6),
                     RNG.randrange(10) if worse else 0, RNG.randrange(70) if worse else RNG.randrange(12), 10,
                     RNG.randrange(3)))
    names = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_shouts".split()
    measures = spark.createDataFrame(rows, "doc_id long, stratum string, " + ", ".join(f"{c} long" for c in names))
    labels = [(i, 1 if i % 3 else None if i % 2 else 0) for i in range(5000)]
    labelled = spark.createDataFrame(labels + labels[:500], "doc_id long, quality int")

    values = [dict(zip(["doc_id", "stratum", *names], r)) for r in rows]
    fails = [v["n_words"] < 50 or 100 * v["n_repeat_words"] > 50 * v["n_words"] for v in values]
    share, want = quality.MAX_LOSS / len(quality.RULES), {}
    for stratum in ("en", "de", "few"):
        good = [values[i] for i, q in labels if q == 1 and not fails[i] and values[i]["stratum"] == stratum]
        for rule, (measure, grid) in quality.RULES.items():
            for cutoff in reversed(grid):
                lost, n = sum(eval(measure, {}, v) > cutoff for v in good), len(good)
                chance = sum(comb(n, k) * share**k * (1 - share) ** (n - k) for k in range(lost + 1))
                if chance > quality.ERROR_LEVEL / len(quality.RULES) / 3:
                    break
                want[stratum, rule] = cutoff
    cutoffs = quality.safe_cutoffs(measures, labelled)
    assert {(r["stratum"], r["rule"]): r["cutoff"] for r in cutoffs.collect()} == want
    assert {s for s, _ in want} == {"en", "de"}  # too few labels prove nothing
    judged = {r["doc_id"]: r for r in quality.judge_quality(measures, cutoffs).collect()}
    for v, failed in zip(values, fails):
        broken = [rule for rule, (measure, _) in quality.RULES.items()
                  if eval(measure, {}, v) > want.get((v["stratum"], rule), 1e9)]
        found = judged[v["doc_id"]]
        assert (found["base_failed"], found["kept"], found["rejected_by"]) == (failed, not failed and not broken, broken)
    assert any(r["rejected_by"] for r in judged.values())


def test_packing_is_a_round_trip(spark, workspace):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(vocabulary_path())
    texts = [None, "", "Grüße an 12 Leute!", " " * 1_100_000 + "x", "a <|endoftext|> b", words(900), words(40), words(2500)] + [words(k * 9) for k in range(30)]
    rows = packing.pack_documents(table(spark, texts), vocabulary_path(), workspace, capacity=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], 0
        for n, r in enumerate(sorted(by_doc[i], key=lambda r: r["piece"])):
            own = b"".join(x.to_bytes(4, "little") for x in ids[at:at + r["length"]])
            assert (r["piece"], r["start"], r["ids_crc32"]) == (n, at, zlib.crc32(own))
            assert r["length"] == 256 or n == 0
            at += r["length"]
        assert at == len(ids)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256
    assert len(by_sequence) <= sum(r["length"] for r in rows) / 256 * 1.06 + 1


@pytest.mark.parametrize("counts", [{}, {5: 3}, {10: 2, 6: 5, 4: 7, 3: 9}, {7: 100, 2: 1, 1: 1}, {4: 9, 3: 9}])
def test_plan_places_every_rank_once(counts):
    plan, used = packing.Plan(counts, 10), Counter()
    ranks = {k: [] for k in counts}
    for length, a, b, sequence, _ in plan.rows:
        ranks[length] += range(a, b)
        for i in range(b - a):
            used[sequence + i] += length
    assert all(sorted(r) == list(range(counts[k])) for k, r in ranks.items())
    assert all(n <= 10 for n in used.values())


@pytest.mark.parametrize("n", [0, 1, 2, 3, 23, 1000])
def test_shards_are_even_and_repeatable(spark, workspace, n):
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    first = {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shard_documents(docs, 5, workspace).collect()}
    again = {r["doc_id"]: (r["shard"], r["slot"]) for r in sharding.shard_documents(docs, 5, workspace).collect()}
    assert first == again and len(first) == n
    sizes = Counter(s for s, _ in first.values())
    assert n < 5 or max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(x for s, x in first.values() if s == k) == list(range(sizes[k])) for k in sizes)


def test_url_rules(spark):
    urls = {"https://a.example.org/es/1": ("example.org/es/", "block"), "http://EXAMPLE.ORG/en/12?x": ("example.org/en/1", "block"),
            "http://x.org": (None, "allow"), "http://borg/x": (None, "allow"), "http://b.com/de/#a": ("com/de/", "block"),
            None: (None, "allow"), "no address": (None, "allow"), "http://casino-win.example.net/en/5": ("gambling", "block"),
            "http://xorg/": (None, "allow"), "http://a.org/": ("org/", "allow")}
    rows = [(i, u, "x") for i, u in enumerate([*urls, *urls])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    found = url_rules.judge_urls(pages, HOST_RULES + PATTERN_RULES).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["rule"], r["verdict"]) == urls[rows[r["page_id"]][1]]


def test_url_rules_from_a_table_equal_trying_every_rule(spark):
    rules = [url_rules.host_rule("пример.рф/", "block"), url_rules.UrlRule("long", "block", r"/.{30}", ()),
             url_rules.UrlRule("any", "allow", "", (), -1), *HOST_RULES, *PATTERN_RULES]
    hosts = ["a.example.org", "пример.рф", "x.пример.рф", "slots.com", "sub-casino.example.org", "casinos.net", "org", "b.com"]
    paths = ["", "/", "/es/1", "/en/12", "/de/Login", "/x/login/", "/xlogin", "/fr/cart.html", "/" + "y" * 31, "/wp-admin"]
    urls = [(h, p) for h in hosts for p in paths]
    pages = spark.createDataFrame([(i, f"http://{h}{p}?q#x") for i, (h, p) in enumerate(urls)], "page_id long, url string")
    for given in (rules, url_rules.rule_table(spark, rules)):
        found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, given).collect()}
        for i, (host, path) in enumerate(urls):
            fit = [r for r in rules if re.search(r.pattern, host + path)]
            best = min(fit, key=lambda r: (-r.rank, -len(r.name), r.name))
            assert found[i] == (best.name, best.verdict), urls[i]


def test_credentials(spark, workspace):
    key = "".join(RNG.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40))
    texts = [None, "", 'é Password = "abcdefgh1" x', "token=short", "AKIA" + "Q7" * 8, "see " + "0af3" * 8 + ".", key,
             "aaaa-aaaa-aaaa-aaaa-aaaa-0000", "secret=token :abcdefghi"]
    found = {r["doc_id"]: r["spans"] for r in credentials.find_secrets(table(spark, texts), workspace).collect()}
    assert found == {0: "", 1: "", 2: "assign:2:23", 3: "", 4: "access:0:20", 5: "hex:4:36", 6: "random:0:40", 7: "", 8: ""}


def test_identifiers_are_not_reported_among_random_keys(spark, workspace):
    # Identifiers and keys are made up for the test, with other words than the operator's own.
    parts = ("user iso account total payment invoice street colour weather engine driver folder pixel matrix window cursor "
             "button signal thread buffer socket packet router kernel vector shadow camera player").split()
    names = ["ISO8601TimestampFormatter", "getUserById2FromCache", "convertUtf8ToUtf16String", "sha256DigestOfWholeFile",
             "Base64UrlSafeEncoderFactory", "parseHttp2FrameHeaderLength", "test_case_17_empty_input_table"]
    while len(names) < 1000:
        chosen = [RNG.choice(parts) for _ in range(RNG.randint(4, 7))]
        chosen.insert(RNG.randint(1, 4), str(RNG.randrange(300)))
        names.append(RNG.choice(["_".join(chosen), "".join(w.capitalize() for w in chosen), "-".join(chosen)]))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(RNG.choice(letters) for _ in range(RNG.choice((32, 40, 43, 64)))) for _ in range(100)]
    found = credentials.find_secrets(table(spark, ["see " + t + " there" for t in names + keys]), workspace)
    reported = {r["doc_id"] for r in found.where("spans LIKE '%random%'").select("doc_id").collect()}
    assert len({i for i in reported if i >= 1000}) >= 90
    assert len({i for i in reported if i < 1000}) <= 0.05 * len(reported)
    alone = credentials.find_secrets(table(spark, names[:7]), workspace)
    assert alone.where("spans != ''").count() == 0


def test_toxicity_on_held_out_rows(spark, workspace):
    texts = [words(60) + (" grumbo" + RNG.choice(["nen", "lich", "ta"]) + " " + words(5) if i % 4 == 0 else "")
             for i in range(400)]
    docs = table(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(300)] + [(0, 1, 1), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    model = toxicity.train(docs, labels, workspace)
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, model).collect()}
    assert kept >= {i for i in range(300, 402) if i % 4 or i >= 400}
    assert len(kept & {i for i in range(300, 400) if i % 4 == 0}) <= 2
    empty = toxicity.train(docs, labels.limit(0), workspace)
    assert toxicity.drop_toxic(docs, empty).count() == len(texts) + 2


def test_benchmark_leaks(spark, workspace):
    items = [words(n, "abcdefghijklm") for n in (15, 30, 57)] + [None, ""]
    changed = " ".join("other" if i % 4 == 1 and i < 24 else w for i, w in enumerate(items[1].split()))
    texts = [words(90) + " " + items[0] + " " + words(90), words(300) + "\n" + items[2].upper(), words(40) + " " + changed,
             None, "", *(words(200, "abcdefghijklm") for _ in range(40))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_leaks(table(spark, texts), benchmark, workspace).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0), (1, 2), (2, 1)}
    assert contamination.find_leaks(table(spark, texts), benchmark.limit(0), workspace).count() == 0


def test_leaks_with_many_words_that_the_benchmark_lacks(spark, workspace):
    common = words(150, "abcdefghijklm").split()
    text = lambda n: " ".join(RNG.choice(common) for _ in range(n))
    items = [text(40), text(40), words(40, "nopqrstuvw")]
    changed = " ".join(words(1, "xyz") if i % 5 in (1, 3) and i < 36 else w for i, w in enumerate(items[0].split()))
    texts = [words(60, "xyz") + " " + changed + " " + words(60, "xyz"), *(text(300) for _ in range(60))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_leaks(table(spark, texts), benchmark, workspace).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 0)}


def test_latent_space_fits_the_passages_of_all_texts(spark, workspace):
    rng = random.Random(8)
    common = ["".join(rng.choice("abcdefghijklm") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice([*common, "other"]) for _ in range(rng.choice((5, 16, 17, 40)))) for _ in range(1500)]
    items = [contamination.words_of(" ".join(common[i:i + 50])) for i in range(0, 300, 50)]
    lexicon = contamination.Lexicon(items)
    numbers = contamination.numbered(table(spark, [*texts, None, ""]), lexicon, workspace)
    ids = [lexicon.ids(contamination.words_of(t)) for t in texts]
    idf, n = contamination.word_weights(numbers, len(lexicon)), np.bincount(np.concatenate(ids), minlength=len(lexicon))
    assert np.allclose(idf[1:], np.log((n.sum() / 16 + 1) / (n[1:] / 16 + 1)) + 1e-3)
    items = [lexicon.ids(w) for w in items]
    rows = np.vstack([contamination.vectors(x, contamination.starts(len(x), contamination.STRIDE), idf) for x in ids + items])
    together = np.zeros((len(lexicon), len(lexicon)))
    for r in contamination.word_pairs(numbers.select("words").union(
            spark.createDataFrame([(x.tobytes(),) for x in items], "words binary")), idf).collect():
        together[r["word"], r["other"]] += r["weight"] * idf[r["word"]] * idf[r["other"]]
    assert np.allclose(together, rows.T @ rows, atol=1e-3)
    # The best space for 400 of these texts holds 0.87 of what the best one for all of them does.
    held = np.linalg.norm(rows @ contamination.latent_space(numbers, items, idf, workspace)) ** 2
    assert held > 0.9 * np.sort(np.linalg.eigvalsh(rows.T @ rows))[-contamination.RANK:].sum()


def test_word_pairs_are_added_up_before_they_leave_a_task(monkeypatch):
    random = np.random.default_rng(6)
    texts = [random.integers(0, 30, n).astype(np.int32) for n in (0, 5, 400, 90, 300)]
    idf = np.append(0, random.random(29) + 0.5).astype(np.float32)
    batches = [pa.record_batch({"words": pa.array([t.tobytes() for t in some], pa.binary())}) for some in (texts[:3], texts[3:])]
    whole = contamination.paired(np.concatenate(texts), np.array([len(t) for t in texts]), idf).sort_by("pair")
    monkeypatch.setattr(contamination, "SLICE_BYTES", 500)
    for most in (2_000_000, 900, 100):
        monkeypatch.setattr(contamination, "PAIRS", most)
        found = pa.Table.from_batches(contamination.pair_sums(iter(batches), idf))
        assert (len(found) == len(whole)) == (most > 100)
        total = contamination.added_up([found]).sort_by("pair")
        assert total["pair"].equals(whole["pair"])
        assert np.allclose(total["weight"], whole["weight"])


def test_answers_may_hold_words_that_no_item_has(spark, workspace):
    item, rest = words(40), words(20, "nopqrstuvw")
    half = " ".join(item.split()[:26])
    texts = [words(50) + " " + half + " zebra crossing " + rest, words(50) + " " + half + " " + rest, words(90)]
    benchmark = spark.createDataFrame([(7, item, "Zebra crossing")], "item_id long, text string, answer string")
    found = contamination.find_leaks(table(spark, texts), benchmark, workspace, "answer").collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(0, 7)]


def test_turns_of_long_and_unnamed_conversations(spark, workspace, monkeypatch):
    monkeypatch.setattr(transcripts, "CHUNK", 7)
    rows = [(1, i, ("user", "assistant")[i % 2] if i % 5 else None, words(3) + "?" if i % 2 == 0 else words(60))
            for i in range(40)]
    rows += [(2, 0, None, "Human: hi there?\nBot: " + words(50)), (3, 0, "system", None)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["turn"], r["part"]): r for r in transcripts.canonical_turns(chats, workspace).collect()}
    assert all(found[1, i, 0]["role"] == ("user", "assistant")[i % 2] for i in range(40))
    assert [found[2, 0, 0]["role"], found[2, 0, 1]["role"], found[3, 0, 0]["role"]] == ["user", "assistant", "system"]
    assert found[2, 0, 0]["rendered"] == "<|user|>\nhi there?\n<|end|>"
    assert transcripts.canonical_turns(chats.limit(0), workspace).count() == 0


def test_names_inside_turns_stay_and_unnamed_roles_are_found(spark, workspace):
    # Chat turns made up for the test.
    rows = [(c, i, ("user", "assistant")[i % 2], words(6) + "?" if i % 2 == 0 else words(40) + "\n" + words(30))
            for c in range(20) for i in range(6)]
    settings, guess, note = "Use these:\nmodel: small\nagent: none", "A: I guess", "Fine.\n\nNote: it is late"
    rows += [(30, 0, "user", "ok?"), (30, 1, "assistant", settings), (31, 0, "user", guess), (32, 0, None, note),
             (33, 0, None, "Alice: are you there?\nBob Ray: " + words(50) + "\n" + words(20) + "\nAlice: why?"),
             (34, 0, "user", "User: hi\nAssistant: " + words(50)), (35, 0, "assistant", "Warning: hot"), (35, 0, None, "")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["turn"], r["part"]): r for r in transcripts.canonical_turns(chats, workspace).where(
        "conv_id < 35").collect()}
    assert len(found) == 120 + 2 + 1 + 1 + 3 + 2
    body = {k: r["rendered"].split("|>\n", 1)[1].removesuffix("\n<|end|>") for k, r in found.items()}
    assert all(found[c, i, 0]["role"] == role and body[c, i, 0] == text for c, i, role, text in rows[:122])
    assert (found[31, 0, 0]["role"], body[31, 0, 0], body[32, 0, 0]) == ("user", guess, note)
    assert [(found[33, 0, p]["role"], found[33, 0, p]["speaker"]) for p in range(3)] == [
        ("user", "Alice"), ("assistant", "Bob Ray"), ("user", "Alice")]
    assert [(found[34, 0, p]["role"], found[34, 0, p]["speaker"]) for p in range(2)] == [
        ("user", "User"), ("assistant", "Assistant")]
    assert body[33, 0, 2] == "why?" and body[34, 0, 0] == "hi"


def test_word_count_bound_is_never_below_the_common_subsequence():
    rng = np.random.default_rng(5)
    texts = [[b"w%d" % n for n in rng.integers(0, 400, size)] for size in (0, 1, 30, 90)]
    items = [[b"w%d" % n for n in rng.integers(0, 300, size)] for size in (1, 20, 40)]
    lexicon = contamination.Lexicon(items)
    for item in items:
        held = np.bincount(lexicon.ids(item) % contamination.GROUPS, minlength=contamination.GROUPS)
        ids, edge = lexicon.ids([w for t in texts for w in t]), np.cumsum([0, *map(len, texts)])
        totals = contamination.running_totals(ids, 90)
        bound = contamination.shared_at_most(totals, edge[:-1], edge[1:], np.array([held] * len(texts)))
        assert all(b >= contamination.common_words(item, t) for b, t in zip(bound, texts))


def test_workers_get_long_texts_a_few_megabytes_at_a_time(spark, workspace):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    texts = spark.range(0, 100, 1, 1).selectExpr("repeat('a b ', 100000) as text")
    rows = [r["n"] for r in staged(mapped(texts, sizes, "n long"), workspace, "sizes").collect()]
    assert sum(rows) == 100 and max(rows) <= BATCH_BYTES // 400_000 + 1
    assert spark.conf.get(BATCH_LIMIT, None) is None


def test_regions_that_hold_an_answer_are_kept_and_first_keys_found():
    rng = np.random.default_rng(3)
    ids, answers = rng.integers(1, 400, 3000), rng.integers(1, 400, (2900, 2))
    low, high = np.arange(2900), np.arange(2900) + 90
    answers[::3] = np.stack([ids[low[::3] + 5], ids[low[::3] + 70]], 1)
    held = np.vstack([np.bincount(a % contamination.GROUPS, minlength=contamination.GROUPS) for a in answers])
    kept = contamination.may_hold(contamination.running_totals(ids, 90), low, high, held)
    assert kept[::3].all() and not kept.all()
    for keys in (rng.integers(-50, 50, 1000), np.zeros(0, np.int64), np.array([7])):
        assert contamination.firsts(keys).tolist() == np.unique(keys, return_index=True)[1].tolist()
