"""Document operators against brute-force versions, with null, empty, long, tied and repeated rows."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tickforge.llm import benchmark_overlap, language_model, mixing, quality, repeats, simhash

DOCS = "doc_id long, text string, source string"


def _words(rng, n, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: shared passages, copies, odd rows and one long text."""
    rng = random.Random(5)
    passage, other = _words(rng, 70), _words(rng, 60)
    docs = [" ".join(_words(rng, rng.randrange(5, 300))) for _ in range(30)]
    docs += [" ".join(_words(rng, 20) + passage + _words(rng, 20)) for _ in range(4)]
    docs += [" ".join(passage[:55] + other), "\n".join(other + passage[10:]), " ".join(passage[:49])]
    docs += [docs[3], docs[3] + " more", None, "", " \n\t ", "é", "x " * 3000, " ".join(_words(rng, 20_000))]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(docs)]
    return rows + [rows[5], (None, docs[4], None)]


def test_repeated_passages_match_a_table_of_all_windows(spark, corpus):
    df = spark.createDataFrame(corpus, DOCS)
    got = {r["doc_id"]: r for r in repeats.repeated_passages(df, min_words=50, prefix=20).collect()}
    first, want = {}, {}
    docs = sorted({(-1 if i is None else i, t or "") for i, t, _ in corpus})
    for i, t in docs:
        w = t.split()
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j:j + 50]), i)
    for i, t in docs:
        w = t.split()
        held = {k for j in range(len(w) - 49) if first[tuple(w[j:j + 50])] != i for k in range(j, j + 50)}
        if held:
            want[i] = held
    assert {i: {k for s in r["spans"] for k in range(s["start"], s["end"])} for i, r in got.items()} == want
    cut = repeats.remove_repeats(df)
    assert cut.count() == len(corpus) and cut.columns == df.columns
    assert repeats.repeated_passages(cut).count() == 0
    assert {r["text"] for r in cut.filter("doc_id in (0, 39, 40)").collect()} == {corpus[0][1], None, ""}


def test_passage_in_very_many_documents_keeps_one_copy(spark):
    rng = random.Random(6)
    passage = " ".join(_words(rng, 60))
    df = spark.createDataFrame([(i, f"a{i} {passage} b{i}", "s") for i in range(500)], DOCS)
    assert {r["n_repeated"] for r in repeats.repeated_passages(df).collect()} == {60}
    assert repeats.remove_repeats(df).filter(F.contains("text", F.lit(passage))).count() == 1


def test_fingerprint_groups_match_all_pairs(spark, corpus):
    df = spark.createDataFrame(corpus, DOCS)
    got = simhash.near_duplicate_groups(df).collect()
    assert len(got) == len(corpus)

    def bits(text):
        w = (text or "").lower().split()
        runs = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [(i, bits(t)) for i, t, _ in corpus]
    label = {p: p for _, p in prints}
    for _ in label:
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
    least = {}
    for i, p in prints:
        if i is not None:
            least[label[p]] = min(least.get(label[p], i), i)
    assert sorted((str(r["doc_id"]), r["fingerprint"], r["component_id"]) for r in got) == sorted(
        (str(i), f"{p:016x}", least[label[p]]) for i, p in prints)
    kept = simhash.keep_one_per_group(df)
    assert {r["doc_id"] for r in kept.collect()} == set(least.values()) | {None}


def test_documents_of_two_sources_may_share_an_id(spark):
    texts = ["one text of the first source", "another text with the same number", "one text of the first source"]
    df = spark.createDataFrame([(7, texts[0], "a"), (7, texts[1], "b"), (7, texts[2], "a"), (8, texts[0], "b")], DOCS)
    assert sorted(tuple(r)[:2] for r in simhash.keep_one_per_group(df).collect()) == [(7, texts[1]), (7, texts[0])]


def test_close_fingerprints_miss_no_pair_even_in_crowded_lists(spark):
    rng = random.Random(7)
    base = [rng.getrandbits(64) for _ in range(40)]
    near = [base[0] ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(400)]
    prints = sorted({x - (1 << 64) if x >> 63 else x for x in base + near})
    got = simhash.close_fingerprints(spark.createDataFrame([(x,) for x in prints], "fp long")).collect()
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {(r["a"], r["b"]) for r in got} == want and len(got) == len(want)


def test_counts_of_a_text(spark):
    text = "a b c d\na b c d\n\n  \nA# é\n"
    row = quality.with_counts(spark.createDataFrame([(text,), (None,)], "text string")).collect()
    assert row[0]["counts"].asDict() | {"n_stops": 0} == {
        "n_words": 10, "word_chars": 11, "n_symbols": 1, "n_dup_lines": 1, "n_repeat_words": 8, "n_lines": 3,
        "n_letters": 9, "n_capitals": 1, "n_stops": 0, "n_shouts": 0, "n_unspaced": 0}
    assert set(row[1]["counts"].asDict().values()) == {0}


def test_quality_rules_find_planted_junk(spark, corpus):
    rng = random.Random(8)

    def prose():
        return " ".join(" ".join(_words(rng, 9, 5000)).capitalize() + "." for _ in range(20))

    good = [(i, prose(), "s") for i in range(80)]
    junk = [(100 + i, prose().replace(" ", "%%% "), "s") for i in range(20)]
    judged = quality.judge_quality(spark.createDataFrame(good + junk + [(200, None, None), (201, "", None)], DOCS))
    assert {r["doc_id"] for r in judged.filter("kept").collect()} == set(range(80))
    clean = quality.judge_quality(spark.createDataFrame(good, DOCS))
    assert clean.filter("not kept").count() == 0
    assert quality.judge_quality(spark.createDataFrame([], DOCS)).count() == 0
    assert quality.judge_quality(spark.createDataFrame(corpus, DOCS)).count() == len(corpus)


def test_benchmark_windows_and_offsets(spark, corpus):
    items = [("q1", corpus[0][1]), ("q2", "Short, item É"), ("q3", None), ("q4", " ".join(corpus[30][1].split()[15:40]))]
    docs = corpus + [(900, "x. SHORT item É! y short item", "s"), (901, "short, item éé", "s")]
    found = benchmark_overlap.find_benchmark_passages(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id string, text string")).collect()
    norm = {i: benchmark_overlap.normal_words(t) for i, t in items}
    for r in found:
        words, hit, held = benchmark_overlap.normal_words(r["text"]), set(), set()
        for i, w in norm.items():
            size = min(10, len(w))
            runs = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} if w else set()
            for j in range(len(words) - size + 1):
                if tuple(words[j:j + size]) in runs:
                    hit.update(range(j, j + size))
                    held.add(i)
        assert (r["overlap"]["n_hit"], r["overlap"]["item_ids"]) == (len(hit), sorted(held)), r["doc_id"]
        again = [w for s in r["overlap"]["spans"] for w in benchmark_overlap.normal_words(r["text"][s["start"]:s["end"]])]
        assert again == [words[j] for j in sorted(hit)]


def test_short_benchmark_answers_drop_no_document(spark, tmp_path):
    ten = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([("q1", "Paris"), ("q2", ten)], "item_id string, text string")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(1, "We went to Paris.", "s"), (2, f"So: {ten}!", "s")], DOCS)
    assert [r["doc_id"] for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()] == [1]


def test_base_score_counts_and_model_is_a_distribution(spark, corpus):
    rows = [(i, t, i is not None and i % 4 > 0) for i, t, _ in corpus]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), "train")
    tokens = {i: (t or "").lower().encode().split() + [b""] for i, t, _ in corpus}
    seen = Counter(w for i, t, train in rows if train for w in (t or "").lower().encode().split() + [b""])
    n, v = sum(seen.values()), len(seen)
    for r in got.collect():
        w = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(x in seen for x in w), n)
        assert r["base_score"] == pytest.approx(sum(log10((seen[x] + 1) / (n + v + 1)) for x in w))
        assert r["score"] < 0
    # every byte behind one seen context: the probabilities sum to one
    context = b"\0" * (language_model.DEPTH - 1) + b"w"
    items = [(bytearray(context + bytes([b])), 50 if b == 49 else 3 if b == 50 else 0) for b in range(256)]
    scores = language_model.context_tree(spark.createDataFrame(items, "item binary, weight long")).collect()
    p = {r["item"][-1]: 10 ** r["score"] for r in scores}
    assert sum(p.values()) == pytest.approx(1) and p[49] > 0.8 > p[50] > p[51]


def test_model_score_depends_on_the_order_of_words(spark):
    text = "red fox ran home " * 50
    rows = [(i, text, True) for i in range(5)] + [(5, text, False), (6, " ".join(sorted(text.split())), False), (6, "", False)]
    got = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, train boolean"), "train").collect()
    score = {(r["doc_id"], r["n_tokens"]): r["score"] for r in got}
    assert len(got) == 8 and score[5, 201] > score[6, 201] + 10 and score[5, 201] == pytest.approx(score[0, 201])


def test_prose_of_other_scripts_is_kept(spark):
    rng = random.Random(12)

    def prose(letters, stop, space=" ", n=40):  # made-up words and sentences
        return " ".join(space.join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(9)) + stop for _ in range(n))

    latin = [prose("aeinorst", ".") for _ in range(150)]
    junk = ["# $ % <a> | " * 60 + " ".join(_words(rng, 50)) for _ in range(40)]
    others = [prose("कखगतनमरस", "।"), prose("ابتسلمن", "؟"), prose("的一是不了人我在", "。", "", 80), prose("กขคงจนมร", " ", "", 80)]
    rows = [(i, x, "s") for i, x in enumerate(latin + junk + others)]
    kept = {r["doc_id"] for r in quality.judge_quality(spark.createDataFrame(rows, DOCS)).filter("kept").collect()}
    assert kept == set(range(150)) | set(range(190, 194))


def test_sentence_marks_match_a_count_by_character(spark):
    texts = ["a. b! c.d", "क। ख॥", "一。二！三", "é… ؟", "", "ไทย ລາວ", "x\u0700"]
    got = quality.with_counts(spark.createDataFrame([(x,) for x in texts], "text string")).collect()
    for r in got:
        ends = sum(w[-1] in ".!?" for w in r["text"].split()) + sum(c in quality.STOPS for c in r["text"])
        unspaced = sum(a <= c <= b for c in r["text"] for a, b in quality.UNSPACED)
        assert (r["counts"]["n_stops"], r["counts"]["n_unspaced"]) == (ends, unspaced)


def test_tiny_source_with_a_huge_rate(spark):
    rows = [(i, "x", "tiny") for i in range(4)] + [(9, "y" * 400_000, "large")]
    weights = spark.createDataFrame([("tiny", 1.0), ("large", 1.0)], "source string, weight double")
    got = mixing.mix_sources(spark.createDataFrame(rows, DOCS), weights).groupBy("doc_id").count().collect()
    copies = {r["doc_id"]: r["count"] for r in got}
    rate = 50_000.5  # half of all characters, over the four of the tiny source
    assert all(abs(copies[i] - rate) < 5 * rate ** 0.5 for i in range(4)) and len({copies[i] for i in range(4)}) > 1


def test_mixture_reaches_target_weights(spark):
    rows = [(i, "x" * 10, "big") for i in range(6000)] + [(i, "x" * 10, "small") for i in range(6000, 8000)]
    rows += [(9000, None, "empty"), (9001, "", None)]
    df = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("none", 5.0)], "source string, weight double")
    mixed = mixing.mix_sources(df, weights.filter("source != 'none'"))
    counts = Counter(r["source"] for r in mixed.collect())
    assert abs(counts["big"] - 4000) < 300 and abs(counts["small"] - 4000) < 300 and set(counts) == {"big", "small"}
    copies = Counter(Counter(r["doc_id"] for r in mixed.filter("source = 'small'").collect()).values())
    assert abs(copies[2] / 2000 - 2 * np.exp(-2)) < 0.05  # Poisson with mean 2
    assert mixed.collect() == mixing.mix_sources(df, weights.filter("source != 'none'")).collect()
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert repeats.repeated_passages(none).count() == 0 and repeats.remove_repeats(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert language_model.score_texts(none.withColumn("train", F.lit(True)), "train").count() == 0
    items = spark.createDataFrame([], "item_id string, text string")
    assert benchmark_overlap.find_benchmark_passages(none, items).count() == 0
