"""Clean a document collection for language-model training and mix its sources.

Each stage reads what the one before it has kept: toxic documents go, repeated
line runs are cut out, one document of each near-duplicate group stays,
documents with benchmark passages go, and the rest is mixed by source weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.decontaminate import mark_benchmark_words
from starledger.llm.lines import drop_repeated_lines
from starledger.llm.mixing import mix_sources
from starledger.llm.similar_texts import link_similar
from starledger.llm.toxicity import fit_toxicity, score_toxicity
from starledger.session import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are no likelier toxic than the labelled ones at large."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model).where(F.col("toxicity") <= model.limit).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of line runs out of the texts; every document stays."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id, or one without an id if none has any.

    Ids may be NULL or repeated, so the whole row tells documents apart.  Rows
    that are equal in all columns are one document.
    """
    whole = F.xxhash64(*docs.columns, *[F.isnull(c) for c in docs.columns])
    rows = docs.withColumn("_row", F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", whole.alias("whole")))
    linked = link_similar(rows.select("_row", "text"), id_col="_row").where("_row = component_id")
    first = stored(linked.groupBy("_row").agg(F.count("*").alias("copies")), "kept-rows")
    once = rows.join(first.where("copies = 1"), "_row", "left_semi")
    # Only repeated rows are brought together with their texts.
    repeated = rows.join(first.where("copies > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return once.unionByName(repeated).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a benchmark passage."""
    marked = mark_benchmark_words(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where("n_hit = 0").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with how often it takes each (``copies``)."""
    mixed = mix_sources(docs).where("mix_copies > 0")
    return mixed.select(*docs.columns, F.col("mix_copies").alias("copies"), F.col("mix_size").alias("n_words"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
