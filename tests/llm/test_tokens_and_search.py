"""Byte-level tokens, ranked search and hard negatives against plain Python on small invented rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import hard_negatives
from starledger.llm.byte_pairs import VOCABULARY, TreeEncoder, decode_tokens, encode_texts, read_ranks
from starledger.llm.hard_negatives import AnchorIndex, mine_negatives
from starledger.llm.ranked_search import search_documents, share_sums
from starledger.llm.secrets import find_secrets
from starledger.llm.tokens import PIECE


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def reference(vocabulary):
    import tiktoken
    with open(vocabulary, "rb") as file:
        return tiktoken.Encoding("reference", pat_str=PIECE.pattern, mergeable_ranks=read_ranks(file.read()), special_tokens={})


@pytest.fixture(scope="module")
def odd_texts():
    draw = random.Random(5)
    letters = ["a", "ab", " ", "  ", "\n", "　", "\xa0", "é", "中", "1", "'s", "=", "\x1c", "the", " tion", "😀", "x" * 70]
    made = ["".join(draw.choices(draw.sample(letters, 4), k=draw.choice([1, 5, 40, 200]))) for _ in range(300)]
    return [*made, None, "", " ", " a", "a" * 9000, "ab=" * 3000, "中文" * 5000, "".join(draw.choices("abcde", k=20000))]


def test_tokens_match_the_library_and_decode_to_the_text(spark, vocabulary, reference, odd_texts):
    docs = spark.createDataFrame(list(enumerate(odd_texts)), "doc_id long, text string").withColumn("token_ids", F.lit("clash"))
    encoded = encode_texts(docs, vocabulary)
    rows = decode_tokens(encoded, vocabulary).collect()
    assert len(rows) == len(odd_texts)
    for r in rows:
        assert r.token_ids == reference.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_decoding_of_missing_and_unknown_ids(spark, vocabulary):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [64, None, -5, 10 ** 9, 65])], "k int, token_ids array<int>")
    assert [bytes(r.decoded) for r in decode_tokens(rows, vocabulary).orderBy("k").collect()] == [b"", b"", b"ab"]


def test_joined_encodings_equal_whole_ones(vocabulary):
    with open(vocabulary, "rb") as file:
        encoder = TreeEncoder(read_ranks(file.read()))
    draw = random.Random(6)
    for _ in range(500):
        left, right = ("".join(draw.choices("aabehnt", k=draw.randint(1, 40))).encode() for _ in range(2))
        assert encoder.join(encoder.merge(left), encoder.merge(right)) == encoder.merge(left + right)
        assert encoder.merge_leaves([left])[0].tolist() == encoder.merge(left)


def plain_search(docs, items, best):
    words = lambda t: PLAIN.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    counts = [(i, Counter(words(t))) for i, t in docs]
    n_docs, size = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        places = []
        for i, c in counts:
            norm = 75 + 25 * sum(c.values()) * n_docs // max(size, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * norm))
                        for t in words(text) if t in c)
            if score > 0:
                places.append((-score, math.inf if i is None else i))
        found += [(item, k, None if i == math.inf else i, -s) for k, (s, i) in enumerate(sorted(places)[:best], 1)]
    return found


PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_ranked_search_matches_plain_scores(spark):
    draw = random.Random(9)
    text = lambda k: " ".join(draw.choices(["Red", "red", "blue", "été", "x1", "no", *map(str, range(40))], k=k))
    docs = [(i, text(draw.choice([1, 8, 60]))) for i in range(200)] + [(200, None), (201, ""), (202, "?!"), (None, "red blue"), (3, "red")]
    docs += docs[:20]
    items = [(1, "red red blue"), (2, "RED blue été"), (3, text(30)), (4, None), (5, "..."), (6, "absent"), (7, text(30) + " red blue")]
    out = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(7),
                           spark.createDataFrame(items + items[:1], "item_id int, text string"), best=15)
    key = lambda r: (r[0], r[1])
    assert sorted((tuple(r) for r in out.collect()), key=key) == sorted(plain_search(docs, items, 15), key=key)


def test_shared_sums_cover_every_text():
    texts = [[0, 1, 2, 3], [0, 1, 2], [2, 1, 0, 0], [5], [0, 1, 2, 3, 3]]
    levels, covers = share_sums(texts, 6)
    parts = {new: (a, b) for level in levels for new, a, b in zip(*(x.tolist() for x in level))}
    expand = lambda s: expand(parts[s][0]) + expand(parts[s][1]) if s in parts else [s]
    assert [sorted(t for s in cover for t in expand(s)) for cover in covers] == [sorted(t) for t in texts]
    assert sum(map(len, covers)) + len(parts) < sum(map(len, texts))


def plain_negatives(rows):
    rows = [(i, label, np.floor(256 * np.array(v, np.float64))) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, label, v in rows:
        if a % 10:
            continue
        ranked = sorted((-int(w @ v), i, other) for i, other, w in rows if i != a)
        for s, p, _ in [x for x in ranked if x[2] == label][:5]:
            near = [x for x in ranked if x[2] != label and 30 * -s <= 100 * -x[0] <= 90 * -s][:10]
            found += [(a, p, k, n, -s, -t) for k, (t, n, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 7])
def test_hard_negatives_match_plain_ranking(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    draw = np.random.default_rng(2)
    centres = draw.normal(0, 1, (4, 12))
    rows = [(i, (centres[i % 4] + draw.normal(0, 0.8, 12)).round(3).tolist(), i % 4) for i in range(400)]
    rows += [(400 + i, rows[10][1], 1) for i in range(60)]  # copies tie
    rows += [(1000, None, 1), (1010, [math.nan] * 12, 1), (1020, [None] * 12, 2), (1030, rows[0][1], None), (1040, [0.0] * 12, 9)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    assert sorted(map(tuple, mine_negatives(df, F.col("vec_id") % 10 == 0).collect())) == plain_negatives(rows)


def test_index_finds_all_pairs_above_the_threshold():
    draw = np.random.default_rng(4)
    anchors, rows = (draw.integers(-90, 90, (n, 20)).astype(float) for n in (30, 50))
    for least in (-10 ** 6, 0, 9000, 40000):
        row, anchor, score = AnchorIndex(anchors, np.full(30, least)).reach(rows)
        exact = rows @ anchors.T
        assert sorted(zip(row, anchor)) == sorted(zip(*np.nonzero(exact >= least)))
        assert (score == exact[row, anchor]).all()


def test_many_secrets_in_one_text(spark):
    text = " ".join("%032x" % (k * 7919 ** 5) for k in range(1000))  # made-up digests
    found = find_secrets(spark.createDataFrame([(1, text, "a")], "doc_id long, text string, source string")).first()
    assert found.base_spans == ",".join(f"hex:{33 * k}:{33 * k + 32}" for k in range(1000))


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert decode_tokens(encode_texts(none, vocabulary), vocabulary).count() == 0
    assert search_documents(none, items).count() == 0
    assert search_documents(none, spark.createDataFrame([(1, "a")], items.schema)).count() == 0
    assert mine_negatives(vectors, F.col("vec_id") % 100 == 0).count() == 0
