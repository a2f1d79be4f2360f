"""Stages of the corpus pipeline on small invented texts."""

import random

from corpus_pipeline import cut_repeated_lines, drop_toxic, keep_one_of_similar

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, words=80):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 8))) for _ in range(words))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], SCHEMA)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    near = lambda seed: prose(seed) + " end"
    rows = [(None, prose(1)), (None, prose(2)), (None, near(2)), (None, None), (None, prose(3)), (4, near(3)),
            (5, prose(4)), (5, prose(4)), (5, prose(4)), (6, near(4)), (5, prose(5)), (2, near(5)), (7, None), (7, None), (8, "")]
    kept = [(r.doc_id, r.text) for r in keep_one_of_similar(spark, table(spark, rows), "").collect()]
    unnamed = [t for i, t in kept if i is None]
    assert len(unnamed) == 3 and prose(1) in unnamed and None in unnamed and {prose(2), near(2)} & set(unnamed)
    assert sorted((i, t or "") for i, t in kept if i is not None) == [(2, near(5)), (4, near(3)), (5, prose(4)), (7, ""), (8, "")]


def test_repeated_rows_and_rows_without_id_pass_line_cuts_and_leave_one(spark):
    rows = [(None, prose(6)), (1, prose(7)), (1, prose(7)), (2, prose(8) + "\n" + prose(7))]
    cut = cut_repeated_lines(spark, table(spark, rows), "")
    assert cut.count() == 4
    kept = {(r.doc_id, r.text) for r in keep_one_of_similar(spark, cut, "").collect()}
    assert kept == {(None, prose(6)), (1, prose(7)), (2, prose(8))}
    assert keep_one_of_similar(spark, cut, "").count() == 3


def test_one_insult_in_a_long_text_is_enough(spark, tmp_path):
    """Made-up texts of common words, one in ten with a made-up insult."""
    common = ["house", "river", "market", "garden", "letter", "window", "summer", "bridge", "doctor", "number"]
    text = lambda seed, words, insults: " ".join(random.Random(seed).choices(common, k=words) + ["grumblehead"] * insults)
    labelled = [(k, text(k, 20 + k * 7 % 180, k % 10 == 0)) for k in range(400)]
    spark.createDataFrame([(k, 0, int(k % 10 == 0)) for k, _ in labelled], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    clean = [(2000 + k, text(2000 + k, 150, 0)) for k in range(20)] + [(3000, None), (3001, ""), (3002, " \n")]
    unseen = clean + [(1000 + k, text(1000 + k, 150, 1)) for k in range(20)]
    kept = drop_toxic(spark, table(spark, labelled + unseen), str(tmp_path)).where("doc_id >= 1000")
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _ in clean]
