"""Corpus operators against brute force, on small made-up documents with odd rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from loglens.llm import jobs
from loglens.llm.decontamination import benchmark_leaks
from loglens.llm.ngram_join import near_copy_groups
from loglens.llm.packing import best_plan, pack_documents
from loglens.llm.passage_attention import fit_quality, quality_scores
from loglens.llm.quality_rules import RULES, fitted, rule_verdicts
from loglens.llm.repeated_passages import without_repeated_passages
from loglens.llm.sharding import balanced_shards, write_shards
from loglens.llm.token_totals import CHANGE_SCHEMA, TokenTotals
from loglens.llm.tokens import WordTokenizer, token_counts, tokenizer_path
from loglens.llm.toxic_spans import ToxicField, fit_toxicity, toxicity_scores, word_features

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, label string, id long"


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Random words, with exact and near copies, shared passages, repetition, nulls and empty texts."""
    rng = random.Random(3)
    prose = lambda n: [rng.choice("abcdefgh") + rng.choice("aeiou") * rng.randrange(1, 4) + rng.choice("lmnrst") for _ in range(n)]
    base, passage = prose(120), prose(50)
    found = [" ".join(prose(rng.randrange(1, 90))) for _ in range(40)] + [" ".join(base)] * 5
    for k in range(30):
        copy = list(base)
        for _ in range(k % 6):
            copy[rng.randrange(len(copy))] = f"w{rng.random()}"
        found.append(" ".join(copy))
    found += [" ".join(prose(20) + passage[k : k + 40] + prose(9)) + "\n" for k in range(10)]
    return found + [None, None, "", " \n\t", "one", "One", "be " * 50, "Tab\tand\vline\n" * 30, " ".join(prose(9000))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", "s", len(t or ""), 1.0, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_match_brute_force(documents, texts, nothing):
    seen = Counter(tuple(w[i : i + 35]) for w in map(words_of, texts) for i in range(len(w) - 34))
    result = {r.document.doc_id: r for r in without_repeated_passages(documents).collect()}
    assert result[0].document.label == "clash" and len(result) == len(texts)
    for i, text in enumerate(texts):
        w = words_of(text)
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        assert words_of(result[i].document.text) == [x for k, x in enumerate(w) if k not in gone]
        assert result[i].n_removed == len(gone)
        assert gone or result[i].document.text == text
    assert without_repeated_passages(nothing).count() == 0


def test_near_copies_match_brute_force(documents, texts, nothing):
    sets = []
    for text in texts:
        w = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copy_groups(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_copy_groups(nothing).count() == 0


def test_shards_are_even_and_gapless(spark, documents, texts, nothing, tmp_path):
    placed = balanced_shards(documents.where("n_chars < 2000"), 5)
    rows = placed.collect()
    size = Counter()
    for r in rows:
        assert (r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 8, zlib.crc32((texts[r.doc_id] or "").encode()))
        size[r.shard] += r.size
    assert set(size) == set(range(5)) and max(size.values()) - min(size.values()) <= 2 * max(r.size for r in rows)
    for shard in range(5):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    write_shards(documents, placed, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)
    assert balanced_shards(nothing).count() == 0


def test_packing_keeps_every_token(documents, texts, nothing):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = sorted(pack_documents(documents).collect(), key=lambda r: (r.sequence_id, r.offset))
    filled = Counter()
    for r in rows:
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        assert r.start == 4096 * r.piece and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + 4096].tobytes())
    assert max(filled.values()) <= 4096 and len(filled) <= -(-sum(filled.values()) // 4096) + 1
    assert pack_documents(nothing).count() == 0


def test_word_ids_are_those_of_whole_texts():
    rng = random.Random(2)  # made-up texts of letters, marks, white space and controls that could be parted wrongly
    pieces = [*"aAbsStrd'’.,!?-_*%$<|>/\\`~^@[]{}()0 19\t\n\x01\x02éÉßİıKñ中م😀\u0301\u0308\u00a0\u200b\u2028ﬁǅ", "'s", "'RE", "<|endoftext|>", "<|EndOfText|>"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(5000)] + [None]
    ids, offsets = WordTokenizer(tokenizer_path()).encode(pa.array(texts))
    plain = Tokenizer.from_file(tokenizer_path())
    for k, text in enumerate(texts):
        assert ids[offsets[k] : offsets[k + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_plan_is_near_the_bound():
    rng = random.Random(5)
    counts = Counter(min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(20_000))
    assert best_plan(counts).sequences <= 1.01 * sum(n * c for n, c in counts.items()) / 4096 + 1


def test_token_totals_follow_changes_once(spark, tmp_path):
    totals = TokenTotals(spark, str(tmp_path / "totals"))
    batch = lambda rows: spark.createDataFrame(rows, CHANGE_SCHEMA)
    first = [("a", "en", "t1", None, 5), ("a", "en", "t1", None, 7), (None, "en", "t1", None, 1), ("b", "fr", "t1", None, 2)]
    assert totals.apply("1", batch(first)) and not totals.apply("1", batch(first))
    assert totals.apply("2", batch([("a", "en", "t1", 5, None), ("a", "en", "t1", 7, 9), ("b", "fr", "t1", 2, None)]))
    assert totals.apply("3", batch([]))
    assert sorted(map(tuple, TokenTotals(spark, str(tmp_path / "totals")).totals().collect()), key=str) == [("a", "en", "t1", 1, 9), (None, "en", "t1", 1, 1)]


def test_totals_of_all_documents_come_through_changes(spark, sf001, monkeypatch):
    applied, apply = [], TokenTotals.apply
    monkeypatch.setattr(TokenTotals, "apply", lambda self, batch_id, changes: applied.append((batch_id, apply(self, batch_id, changes))))
    found = jobs.document_token_totals(spark, sf001)
    counts = token_counts(spark.read.parquet(f"{sf001}/documents.parquet"))
    plain = counts.groupBy("source", "lang", "tokenizer").agg(F.count("*"), F.sum("tokens"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert applied == [("arrivals", True), ("revisions", True), ("deletions", True), ("revisions", False), ("returns", True)]


def test_leaks_are_found_and_clean_texts_left(spark, nothing):
    rng = random.Random(1)
    item = [f"word{rng.randrange(10**6)}" for _ in range(40)]
    near, far = [item[0], "changed", *item[2:]], item[:10] + ["x"] + item[11:20] + ["y"] + item[21:30] + ["z"] + item[31:]
    rows = [(0, " ".join(["before", *item, "after"])), (1, " ".join(near).upper()), (2, " ".join(far)), (3, None), (4, ""), (5, " ".join(item[:20]))]
    items = spark.createDataFrame([(8, " ".join(item)), (9, None), (10, "")], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.start) for r in found) == [(0, 8, 1), (1, 8, 0)]
    assert benchmark_leaks(nothing, items).count() == 0


def made_up_words(seed, n):
    rng = random.Random(seed)
    return [f"word{rng.randrange(10**6)}" for _ in range(n)]


def test_pipeline_joins_copies_by_five_words(spark):
    text = made_up_words(2, 50)
    copy = [*text[:25], "changed", *text[26:]]  # similarity 0.80 by five words, 0.84 by four
    docs = spark.createDataFrame([(1, " ".join(text)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()] == [1]


def test_pipeline_keeps_unlike_texts_with_null_and_repeated_ids(spark):
    a, b, c, d = (" ".join(made_up_words(k, 60)) for k in range(4))
    unlike = [(None, a), (None, b), (7, c), (7, d), (None, None), (None, ""), (7, " ")]
    docs = spark.createDataFrame([*unlike, (None, a + " more"), (8, c + " more"), (7, d)], "doc_id long, text string")
    left = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    assert len(left) == len(unlike) and {(i, (t or "none").removesuffix(" more")) for i, t in left} == {(i, "none" if not t else t) for i, t in unlike}


def test_pipeline_keeps_clean_texts_that_share_an_id_with_a_leak(spark, tmp_path):
    item, clean, other = (" ".join(made_up_words(k, 40)) for k in range(3))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(None, item), (None, clean), (None, None), (7, "so " + item), (7, other)], "doc_id long, text string")
    left = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, left), key=str) == sorted([(None, clean), (None, None), (7, other)], key=str)


def test_texts_shorter_than_an_item_can_leak_it(spark):
    sizes = [9, 10, 14, 24, 40, 100]
    items = {100 * k + n: made_up_words(100 * k + n, n) for n in sizes for k in range(20)}
    rows, expected = [], {}
    for i, words in items.items():
        for cut in (1, 2, 5, 8, 20):
            left = len(words) - cut
            rows.append((1000 * i + cut, " ".join(words[:left])))
            if left >= 5 and 5 * (left - 4) >= 4 * (len(words) - 4):
                expected[1000 * i + cut, i] = (left - 4) / (len(words) - 4)
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")
    found = benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == expected and all(r.start == 0 for r in found)


def test_rules_count_and_judge(spark, documents, texts, nothing):
    found = {r.doc_id: r for r in rule_verdicts(documents).collect()}
    for i, text in enumerate(texts):
        w = words_of(text)
        runs = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        seen = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if seen[run] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        r = found[i]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_repeat_words, r.n_dup_lines) == (len(w), sum(map(len, w)), symbols, len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 10 or 5 * len(covered) > len(w)) and not (r.base_failed and r.kept)
    assert rule_verdicts(nothing).count() == 0


def plain_estimate(votes):
    """The share of good texts and both rates of each rule, by the same estimate over single texts."""
    prior, good_right, bad_right = 0.8, [0.95] * len(RULES), [0.6] * len(RULES)
    for _ in range(12):
        posterior = []
        for row in votes:
            good, bad = prior, 1 - prior
            for vote, g, b in zip(row, good_right, bad_right):
                if vote is not None:
                    good, bad = good * (g if vote else 1 - g), bad * (1 - b if vote else b)
            posterior.append(good / (good + bad))
        prior = (sum(posterior) + 16) / (len(votes) + 20)
        for k in range(len(RULES)):
            cast = [(row[k], q) for row, q in zip(votes, posterior) if row[k] is not None]
            good_right[k] = (sum(q for v, q in cast if v) + 19) / (sum(q for _, q in cast) + 20)
            bad_right[k] = max((sum(1 - q for v, q in cast if not v) + 12) / (sum(1 - q for _, q in cast) + 20), 1 - good_right[k])
    return [prior, *good_right, *bad_right]


def test_rule_accuracies_match_a_plain_estimate(spark):
    rng = random.Random(8)
    votes = []
    for _ in range(400):  # the last rule votes at random, the one before against the truth
        good = rng.random() < 0.7
        row = [int(good if rng.random() < 0.8 else not good) for _ in RULES]
        row[-2:] = int(not good), rng.randrange(2)
        votes.append([None if rng.random() < 0.2 else v for v in row])
    table = spark.createDataFrame(votes, ", ".join(f"vote_{n} int" for n in RULES))
    prior, right = fitted(table)
    assert [prior, *right["good"].values(), *right["bad"].values()] == pytest.approx(plain_estimate(votes))
    assert all(right["good"][n] + right["bad"][n] >= 1 - 1e-9 for n in RULES)


def test_rules_reject_junk_that_passes_the_base_test(spark, sf001):
    found = rule_verdicts(spark.read.parquet(f"{sf001}/documents.parquet")).where("NOT base_failed")
    labelled = found.select("doc_id", "kept").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    kept = {r.quality: r.share for r in labelled.where("quality IS NOT NULL").groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.1 and kept[1] > 0.98


def held_out_auc(scored, label):
    rows = sorted((r.score, r[label]) for r in scored.collect())
    good = [k for k, (_, y) in enumerate(rows, 1) if y == 1]
    return (sum(good) - len(good) * (len(good) + 1) / 2) / len(good) / (len(rows) - len(good))


@pytest.mark.parametrize("label, least", [("quality", 0.95), ("toxic", 0.75)])
def test_models_rank_unseen_documents(spark, sf001, nothing, label, least):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where(F.col(label).isNotNull())
    seen = F.col("doc_id") % 3 != 0
    if label == "quality":
        model = fit_quality(documents, labels.where(seen))
        score = lambda df: quality_scores(df, model)
    else:
        model = fit_toxicity(documents, labels.where(seen))
        score = lambda df: toxicity_scores(df, model).select("*", "toxicity.score")
    assert held_out_auc(score(documents.join(labels.where(~seen), "doc_id")), label) > least
    assert score(nothing.drop("score", "label")).count() == 0
    odd = score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")).collect()
    assert all(0 <= r.score <= 1 for r in odd)


def test_long_texts_are_tagged_as_one_chain():
    texts = pa.array([" ".join(random.Random(4).choices("abcdefgh", k=n)) for n in (300, 1, 64, 65)] + [None])
    features, which, offsets = word_features(texts)
    known = np.unique(features)
    field = ToxicField(known, np.append(0, np.random.default_rng(4).normal(size=len(known))), 0.0, np.array([[0.8, -0.8], [-0.8, 0.8]]))
    emission = field.emit[field.numbered(features)].sum(axis=1)[which]
    found, _ = field.word_probabilities(texts)
    whole = [field.tagged(emission[None, a:b], np.array([b - a]))[0][0] for a, b in zip(offsets[:-1], offsets[1:]) if b > a]
    gap = np.abs(found - np.concatenate(whole)).max()
    assert gap < 1e-3, gap


def test_models_without_labels(documents, nothing):
    none = nothing.select("doc_id", F.lit(1).alias("quality"), F.lit(1).alias("toxic"))
    assert fit_quality(documents, none) is None and fit_toxicity(documents, none) is None
    assert quality_scores(documents.select("text"), None).first().score == 0.5
