"""Text operators against plain Python on small invented texts; credentials and insults in them are made up."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from starledger.llm import repeated_bytes
from starledger.llm.decontaminate import mark_benchmark_words
from starledger.llm.lines import drop_repeated_lines
from starledger.llm.mixing import mix_sources
from starledger.llm.repeated_bytes import drop_repeated_bytes
from starledger.llm.secrets import find_secrets
from starledger.llm.similar_texts import frequent_shingles, link_similar
from starledger.llm.tokens import VOCABULARY, PrefixCounter, token_counts
from starledger.llm.toxicity import train
from starledger.session import stored

SCHEMA = "doc_id bigint, text string, source string, n_words string"


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, odd texts, and rows that repeat."""
    base, passage = prose(1, 120), prose(2, 70)
    near = base.split()
    near[60] = "changed"
    listed = [base, base, " ".join(near), prose(3, 30) + "\n" + passage + "\nend", "start\n" + passage, None, "", " \n\n ",
              "é世👍 " + passage, "x" * 1000, "a b c", "A b\tc", prose(4, 3000), "ab " * 400, base.upper()]
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", "clash") for i, t in enumerate(listed)]
    return rows + [rows[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def test_repeated_bytes_match_brute_force(docs, texts):
    length = 100
    raw = [(i, (t or "").encode()) for i, t, *_ in texts]
    seen = Counter(b[k:k + length] for _, b in raw for k in range(len(b) - length + 1))
    wanted = []
    for i, b in raw:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - length + 1):
            if seen[b[k:k + length]] > 1:
                gone[k:k + length] = True
        wanted.append((i, int(gone.sum()), np.frombuffer(b, np.uint8)[~gone].tobytes()))
    got = [(r.doc_id, r.n_removed, bytes(r.kept)) for r in drop_repeated_bytes(docs, length).collect()]
    assert sorted(got) == sorted(wanted)


def test_copies_are_compared_with_other_texts_once(spark, monkeypatch):
    tables, shared = {}, prose(1, 60)
    monkeypatch.setattr(repeated_bytes, "stored", lambda df, label: tables.setdefault(label, stored(df, label)))
    copied, other = f"{prose(2, 60)}1{shared}2{prose(3, 60)}", (f"{prose(4, 60)}3", f"4{prose(5, 60)}")
    opened = []
    for copies in (2, 20):
        tables.clear()
        rows = [(i, copied) for i in range(copies)] + [(copies, shared.join(other))]
        got = {r.doc_id: bytes(r.kept).decode() for r in drop_repeated_bytes(
            spark.createDataFrame(rows, "doc_id bigint, text string"), 100).collect()}
        assert got == dict.fromkeys(range(copies), "") | {copies: "".join(other)}
        opened.append(tables["string-contexts"].count())
    assert opened[0] == opened[1] > 0


def test_similar_texts_match_brute_force(docs, texts):
    sets = {}
    for i, t, *_ in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in link_similar(docs).collect()}
    assert got == {(i, len(s), group[i]) for i, s in sets.items()}


def test_texts_of_common_passages_link_like_brute_force(spark):
    # Single words as shingles.  Long carriers make the passages frequent, the openings a little less, so that these come first.
    words = lambda name, n: {f"{name}w{k}" for k in range(n)}
    sets = []
    for f in range(6):
        opening, body = words(f"open{f}", 6), words(f"body{f}", 74)
        sets += [opening | body, opening | body | words(f"own{f}", 20)]
        sets += [opening | words(f"other{k}", 74) for k in range(8)]
    openings = set().union(*(words(f"open{f}", 6) for f in range(6)))
    passages = set().union(*sets) - openings - set().union(*(words(f"own{f}", 20) for f in range(6)))
    sets += [passages | words(f"carrier{k}", 1500) | (openings if k < 32 else set()) for k in range(48)]
    group = list(range(len(sets)))
    for _ in range(3):
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = [(i, " ".join(sorted(s))) for i, s in enumerate(sets)]
    linked = link_similar(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), size=1)
    assert {r.doc_id: r.component_id for r in linked.collect()} == dict(enumerate(group))


@pytest.mark.parametrize("parts", [1, 40])
def test_frequent_shingles_do_not_depend_on_partitions(spark, parts):
    rows = [(f"one two three four five {prose(k, 9)}",) for k in range(40)]
    spread = spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), "text string")
    assert [r.copies for r in frequent_shingles(spread, "text", 5).collect()] == [40]


def test_later_line_runs_are_cut(spark):
    run = prose(5, 30) + "\n" + prose(6, 30)
    rows = [(1, "one\n" + run + "\ntail"), (2, run), (3, prose(5, 30)), (4, None), (5, ""), (6, run + "\n" + run)]
    got = {r.doc_id: (r.text, r.n_lines_removed) for r in drop_repeated_lines(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("", 2), 3: (rows[2][1], 0), 4: (None, 0), 5: ("", 0), 6: ("", 4)}


def test_benchmark_words(spark, docs):
    long, short = prose(2, 70), "x" * 1000
    items = spark.createDataFrame([(1, long), (2, short), (3, None), (4, "..."), (None, "a b c")], "item_id bigint, text string")
    got = {r.doc_id: (r.n_hit, r.hit_items) for r in mark_benchmark_words(docs, items).collect()}
    assert got[4] == (70, ["1"]) and got[8] == (70, ["1"]) and got[9] == (1, ["2"]) and got[10] == (3, [])
    assert got[5] == got[6] == got[7] == got[0] == (0, [])


def test_benchmark_words_match_brute_force(spark):
    draw = random.Random(7)
    text = lambda n: "".join(draw.choice(["a", "B", "cd", "é", "longerthaneight", "longerthanother"]) + draw.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(draw.choice([0, 1, 3, 4, 5, 9]))) for i in range(60)] + [(60, text(40))]
    items += [(61, items[60][1]), (62, None)]
    texts = [(i, text(draw.randint(0, 60))) for i in range(60)] + [(60, "x " + items[60][1])]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    wanted = {}
    for i, t in texts:
        own, hit, found = words(t), set(), set()
        for item, passage in items:
            of = words(passage)
            size = min(4, len(of))
            runs = {tuple(of[k:k + size]) for k in range(len(of) - size + 1)} if of else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k:k + size]) in runs:
                    hit |= set(range(k, k + size))
                    found.add(str(item))
        wanted[i] = (len(own), len(hit), sorted(found))
    marked = mark_benchmark_words(spark.createDataFrame(texts, "doc_id bigint, text string"),
                                  spark.createDataFrame(items, "item_id bigint, text string"), window=4)
    assert {r.doc_id: (r.n_words, r.n_hit, r.hit_items) for r in marked.collect()} == wanted


def test_secrets_and_owners(spark):
    # Made-up credentials.
    key, copied = "AKIA" + "Q7" * 10, "Zx9" * 10
    rows = [(1, f"é password = 'hunter22' {key}", "a"), (2, f"see {copied}", "a"), (3, f"{copied}!", None),
            (4, "token: abc secret=token:abcdefgh", "b"), (5, None, "b"), (6, "own " + "Yw8" * 10, "b")]
    got = {r.doc_id: r for r in find_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert got[1].base_spans == f"assign:2:22,access:24:{24 + len(key)}" and got[1].n_live == 2
    assert got[2].spans == got[3].spans == got[4].spans == got[5].spans == ""
    assert (got[6].base_spans, got[6].spans) == ("", "owned:4:34")


def test_token_counts_match_the_tokenizer(spark, texts, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    reference = Tokenizer.from_file(path)
    count = lambda t: len(reference.encode(t or "", add_special_tokens=False).ids)
    for r in token_counts(docs, path, limit=50).collect():
        assert r.n_tokens == count(r.text) and r.over_limit == (r.n_tokens > 50)
        assert count((r.text or "")[:r.fit_chars]) <= 50
    with open(path, encoding="utf-8") as file:
        counter = PrefixCounter(file.read())
    draw = random.Random(8)
    for _ in range(2000):
        text = "".join(draw.choices([*"ab 'srev\n\té世👍1!._", "<|endoftext|>", "'re", "the ", "  "], k=draw.randint(0, 20)))
        assert counter.count(text) == count(text), text
    piece = b"internationalization"
    assert counter.prefix_counts(piece) == [count(piece[:k].decode()) for k in range(len(piece) + 1)]


def test_mix_meets_targets_and_bounds(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else f"s{i % 4}") for i in range(6000)] + [(-1, None, None), (-2, "", "none")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mix_sources(table.selectExpr("*", "'clash' AS mix_size", "'clash' AS mix_copies")).collect()
    assert len(mixed) == len(rows) and max(r.mix_copies for r in mixed) <= 3
    for source in {r.source for r in mixed}:
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.mix_copies * r.mix_size for r in own) - own[0].mix_target) <= 7
        assert own[0].mix_target <= 3 * own[0].mix_source_size
    total = sum(r.mix_size for r in mixed)
    assert abs(sum({r.source: r.mix_target for r in mixed}.values()) - total) < 1e-6 * total


def test_classifier_knows_misspelt_words():
    # Made-up insults among invented prose.
    draw = random.Random(4)
    sample = lambda toxic, seed: prose(seed, 60) + (" " + " ".join(draw.choices(["grumblehead", "snotface"], k=3)) if toxic else "")
    model = train([sample(k % 4 == 0, k) for k in range(400)], [int(k % 4 == 0) for k in range(400)])
    unseen = [prose(900, 60) + " grumblehed snotfaces grumbleheads", prose(901, 60), ""]
    raw = [t.encode() for t in unseen]
    scores = model.scores(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0] + [len(b) for b in raw]))
    assert scores[0] >= 0.5 > scores[1] and 0 <= scores[2] <= 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, source string")
    items = spark.createDataFrame([], "item_id bigint, text string")
    for result in (drop_repeated_bytes(none), link_similar(none), drop_repeated_lines(none), mark_benchmark_words(none, items),
                   find_secrets(none), mix_sources(none)):
        assert result.count() == 0
