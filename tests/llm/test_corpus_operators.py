"""Operators over whole corpora, each against a plain version, a round trip or its stated law."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from canteiro.llm.lm_score import score_documents
from canteiro.llm.mixing import apportion, capped_targets, mix_sources, mixed_documents
from canteiro.llm.near_dedup import near_copy_classes, one_of_each_class, pack_bags, rare_shingle_pairs, sequence_hashes
from canteiro.llm.sharding import interleaved_shards
from canteiro.llm.token_files import read_tokens, tokens_of, write_token_shards
from canteiro.llm.topk_search import nearest, whole_numbers
from canteiro.llm.words import words


def shingle_bag(text):
    own = words(text)
    return Counter(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))) if own else None


def alike_pairs(bags):
    """All pairs of keys whose bags have a weighted Jaccard similarity of 0.8 or more."""
    filled = {doc: bag for doc, bag in bags.items() if bag}
    return {(a, b) for a in filled for b in filled if a < b and 5 * (filled[a] & filled[b]).total() >= 4 * (filled[a] | filled[b]).total()}


def plain_classes(texts):
    """The smallest key that each key reaches over pairs of similar texts."""
    root = {doc: doc for doc in texts}
    for a, b in alike_pairs({doc: shingle_bag(text) for doc, text in texts.items()}):
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = {doc: new if r == old else r for doc, r in root.items()}
    return root


@pytest.fixture(scope="module")
def edited_texts():
    """Chains of texts, each an edit of the one before, that all hold one long common passage."""
    rng = random.Random(11)
    common = [f"c{i}" for i in range(60)]
    texts = []
    for _ in range(8):
        own = [f"w{rng.randrange(3000)}" for _ in range(50)]
        for _ in range(14):
            own[rng.randrange(50)] = f"w{rng.randrange(3000)}"
            texts.append(" ".join(common + own))
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_near_copies_share_the_class_of_exact_similarity(odd, odd_rows, empty):
    root = plain_classes({doc: text for doc, text, *_ in odd_rows})
    assert {r.doc_id: r.class_id for r in near_copy_classes(odd).collect()} == root
    assert len(set(root.values())) < len(root)
    kept = one_of_each_class(odd.unionByName(odd))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))
    assert near_copy_classes(empty).count() == 0


def test_texts_unlike_their_hub_keep_their_other_links(spark, edited_texts):
    root = plain_classes(edited_texts)
    assert 8 <= len(set(root.values())) < len(root) / 2
    rows = spark.createDataFrame(list(edited_texts.items()), "doc_id bigint, text string")
    assert {r.doc_id: r.class_id for r in near_copy_classes(rows).collect()} == root


def test_rare_shingles_find_every_similar_pair(spark, edited_texts):
    texts = edited_texts | {1000: "a b c d e " * 30, 1001: "a b c d e " * 33, 1002: "x y", 1003: "x y z"}
    rows = spark.createDataFrame(list(texts.items()), "key bigint, text string")
    packed = rows.select("text").mapInArrow(pack_bags, "node binary, shingles binary, counts binary")
    alone = spark.createDataFrame([], "node binary, root binary")
    node = {bytes(n): doc for doc, n in zip(texts, sequence_hashes(list(texts.values())), strict=True)}
    pairs = [tuple(sorted((node[bytes(r.node)], node[bytes(r.hub)]))) for r in rare_shingle_pairs(packed, alone, 0.8).collect()]
    expected = alike_pairs({doc: shingle_bag(text) for doc, text in texts.items()})
    assert expected <= set(pairs) and (1000, 1001) in expected
    assert len(pairs) == len(set(pairs)) < len(texts) ** 2 / 8


def test_a_common_passage_brings_no_pairs(spark):
    common = " ".join(f"c{i}" for i in range(140))
    pages = [(f"{' '.join(f'a{page}w{i}' for i in range(15))} {common} {' '.join(f'b{page}w{i}' for i in range(9))}",) for page in range(300)]
    packed = spark.createDataFrame(pages, "text string").mapInArrow(pack_bags, "node binary, shingles binary, counts binary")
    assert rare_shingle_pairs(packed, spark.createDataFrame([], "node binary, root binary"), 0.8).isEmpty()


def ngram_counts(text, most):
    return Counter(tuple(text[i : i + n]) for n in range(1, most + 1) for i in range(len(text) - n + 1))


@pytest.mark.parametrize("order", [2, 3])
def test_backoff_scores_match_plain_counts(odd, odd_rows, empty, order):
    texts = {doc: words(text) for doc, text, *_ in odd_rows}
    counts = sum((ngram_counts(t, order) for t in texts.values()), Counter())
    total = sum(map(len, texts.values()))
    got = {r.doc_id: r for r in score_documents(odd, order=order).collect()}
    for doc, text in texts.items():
        own, expected = ngram_counts(text, order), 0.0
        for i in range(len(text)):
            longest = min(i + 1, order)
            for n in range(longest, 0, -1):
                ngram = tuple(text[i - n + 1 : i + 1])
                others = counts[ngram] - own[ngram]
                if others or n == 1:
                    before = counts[ngram[:-1]] - own[ngram[:-1]] if n > 1 else total - len(text)
                    expected += math.log(max(others, 0.5) / before) + (longest - n) * math.log(0.4)
                    break
        assert got[doc].log_score == pytest.approx(expected, abs=1e-6)
        assert (got[doc].score is None) == (not text)
    assert score_documents(empty, order=order).count() == 0


def test_known_pairs_in_a_new_order_score_lower(spark):
    # All pairs of "a b y" are in other texts, but the three words in a row are not.
    rows = [(1, "a b c"), (2, "a b c"), (3, "x b y"), (4, "x b y"), (5, "a b y")]
    scored = score_documents(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    score = {r.doc_id: r.score for r in scored}
    assert score[5] < score[1]


def test_shards_are_even_and_mixed(spark, odd, odd_rows, empty):
    rows = spark.range(1000).selectExpr("id doc_id", "if(id % 3 = 0, null, concat('s', id % 2)) source")
    placed = interleaved_shards(rows, "doc_id", "source", 7).collect()
    for shard in range(7):
        own = [r for r in placed if r.shard == shard]
        assert len(own) in (142, 143) and sorted(r.slot for r in own) == list(range(len(own)))
        counts = Counter(r.source for r in own)
        assert max(counts.values()) - min(counts.values()) <= 3
    dealt = interleaved_shards(odd, "doc_id", "source", 8)
    assert Counter(r.shard for r in dealt.collect()).total() == len(odd_rows)
    assert interleaved_shards(empty, "doc_id", "source", 8).count() == 0


def test_apportionment_is_the_highest_quotient_sequence():
    targets = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.4}
    held = dict.fromkeys(targets, 0)
    for seats in range(1, 60):
        winner = max(targets, key=lambda s: targets[s] / (2 * held[s] + 1))
        held[winner] += 1
        assert apportion(targets, seats) == held
    assert capped_targets({"a": 10, "b": 90}, {"a": 5, "b": 1}) == {"a": 30.0, "b": 70.0}


def test_mix_reaches_its_targets(spark, odd, empty):
    rows = spark.range(3000).selectExpr("id doc_id", "concat('s', id % 4) source", "id % 50 n", "repeat('w ', int(id % 50)) text")
    mixed = mix_sources(rows, "n", shards=3).selectExpr(
        "source", "target", "n", "aggregate(spans, 0L, (t, s) -> t + s.end_word - s.first_word) taken"
    ).collect()
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert all(r.taken <= 3 * r.n for r in own)
    texts = mixed_documents(rows)
    assert texts.selectExpr("sum(size(split(trim(text), ' ')))").first()[0] == sum(r.taken for r in mixed_of(rows))
    assert mixed_documents(odd).columns == odd.columns and mixed_documents(empty).count() == 0


def mixed_of(rows):
    return mix_sources(rows, "n").selectExpr("aggregate(spans, 0L, (t, s) -> t + s.end_word - s.first_word) taken").collect()


def test_tokens_come_back_as_written(spark, odd, odd_rows, empty, tokenizer, scratch):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    extra = "Don't <|endoftext|> <|ENDOFTEXT|> 3.14 a...b ÇÀ ΣΑΣ 名前 é x, y."
    rows = [r[:2] for r in odd_rows] + [(500, extra), (500, "twice"), (None, "no key")]
    write_token_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), scratch, tokenizer)
    expected = sorted(
        (-1 if doc is None else doc, plain.encode(text or "", add_special_tokens=False).ids + [1]) for doc, text in rows
    )
    back = read_tokens(spark, scratch).orderBy("start").collect()
    got = [(-1 if r.key is None else r.key, np.frombuffer(r.ids, "<u4").tolist()) for r in back]
    assert sorted(got) == expected and [k for k, _ in got] == [k for k, _ in expected]
    assert [r.start for r in back] == np.cumsum([0] + [len(ids) for _, ids in got])[:-1].tolist()
    assert sorted(t.tolist() for t in tokens_of(scratch, 500)) == sorted(ids for k, ids in expected if k == 500)
    assert tokens_of(scratch, 499) == []


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + 0.05 * rng.normal(size=8)).tolist() for i in range(900)]
    rows = list(enumerate(vectors)) + [(901 + i, vectors[0]) for i in range(200)]
    rows += [(2000, None), (2001, [1.0, None] * 4), (2002, [float("nan")] * 8), (2003, [1.0, 2.0])]
    df = whole_numbers(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    found = nearest(df, df.where("vec_id % 50 = 0"), 5, queries_per_pass=10).collect()
    fit = [(i, np.floor(np.array(v) * 256)) for i, v in rows[:1100]]
    ids, matrix = np.array([i for i, _ in fit]), np.array([v for _, v in fit])
    expected = set()
    for query, vector in (f for f in fit if f[0] % 50 == 0):
        scores = np.where(ids == query, -np.inf, matrix @ vector)
        expected |= {(query, k, int(ids[j]), int(scores[j])) for k, j in enumerate(np.lexsort((ids, -scores))[:5], 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert nearest(df.limit(0), df.limit(0), 5).count() == 0
    empty_vectors = df.limit(3).unionByName(spark.createDataFrame([(50, [], []), (51, [], [])], df.schema))
    assert [tuple(r) for r in nearest(empty_vectors, empty_vectors.where("vec_id = 50"), 5).collect()] == [(50, 1, 51, 0)]
