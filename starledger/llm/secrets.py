"""Find credentials in documents and tell live ones from examples that everybody copies.

Fixed patterns give the base findings.  Beyond them, long mixed tokens are
candidates, and the corpus decides: a token that appears in the documents of one
owner only looks like a live credential, one that many owners share is a widely
copied example.  Everything runs as SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import stored

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ASSIGNED_LENGTH = 6
KINDS = ("assign", "access", "hex", "owned")
#: More owners than this make a token a copied example.
OWNERS = 1
#: Matches whose places are worked out together.
BLOCK = 64


def spans(text: Column, pattern: str) -> Column:
    """All matches from the left as ``{found, start, end}`` in characters.

    The text between the matches gives their places: each starts where all
    earlier pieces and matches end.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<found:string,start:int,end:int>>")
    pieces = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<found:string,start:int,end:int>>>").alias("out"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.char_length(pair["before"])
        end = begin + F.char_length(pair["found"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(
            pair["found"].alias("found"), begin.alias("start"), end.alias("end")))).alias("out"))

    def step_block(state: Column, block: Column) -> Column:
        inner = F.aggregate(block, F.struct(state["at"].alias("at"), empty.alias("out")), step)
        return F.struct(inner["at"].alias("at"), F.concat(state["out"], F.array(inner["out"])).alias("out"))

    pairs = F.arrays_zip(F.slice(pieces, 1, F.size(found)).alias("before"), found.alias("found"))
    def places(pairs: Column) -> Column:
        # Appending copies a list, so long lists grow by blocks.
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / BLOCK).cast("int")),
                             lambda b: F.slice(pairs, b * BLOCK + 1, F.lit(BLOCK)))
        return F.aggregate(blocks, start, step_block, lambda s: F.flatten(s["out"]))

    # The list of one element names the pairs, which would else be found anew for every block.
    return F.when(F.regexp_count(text, F.lit(pattern)) > 0, F.transform(F.array(pairs), places)[0]).otherwise(empty)


def _listed(found: Column) -> Column:
    """``kind:start:end`` by start, then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(found), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                 owners: int = OWNERS) -> DataFrame:
    """One row per document: ``id_col, n_assign, n_access, n_hex, n_live, base_spans`` and ``spans``.

    ``n_live`` counts the findings whose secret at most ``owners`` owners have.
    ``spans`` adds to the base findings every other long token with upper-case
    and lower-case letters and digits that at most ``owners`` owners have; a
    NULL owner is one of its own.  A NULL text is empty and has no findings.
    Repeated rows give repeated results and add no owners.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    assigned = F.filter(spans(text, ASSIGN),
                        lambda m: F.char_length(F.regexp_extract(m["found"], ASSIGN, 2)) >= ASSIGNED_LENGTH)
    mixed = lambda m: m["found"].rlike("[A-Z]") & m["found"].rlike("[a-z]") & m["found"].rlike("[0-9]")
    token = lambda found, kind: lambda m: F.struct(
        F.xxhash64(found(m)).alias("token"), F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"),
        m["end"].alias("end"))
    whole = lambda m: m["found"]
    per_doc = stored(docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(owner_col)).alias("owner"),
        F.concat(F.transform(assigned, token(lambda m: F.regexp_extract(m["found"], ASSIGN, 2), "assign")),
                 F.transform(spans(text, ACCESS), token(whole, "access")),
                 F.transform(spans(text, HEX), token(whole, "hex"))).alias("base"),
        F.transform(F.filter(spans(text, CANDIDATE), mixed), token(whole, "owned")).alias("others"),
    ).select("id", "owner", F.transform("base", lambda b: F.struct(b["start"].alias("start"), b["kind"].alias("kind"),
                                                                 b["end"].alias("end"))).alias("base"), F.concat("base", F.filter(
        "others", lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))).alias(
        "tokens")), "secret-spans")
    # Rows of one document differ from each other only by this number, which is stored with them.
    numbered = stored(per_doc.where(F.size("tokens") > 0).withColumn("row", F.monotonically_increasing_id()),
                      "secret-tokens")
    each = numbered.select("row", "owner", F.explode("tokens").alias("t")).select("row", "owner", "t.*")
    owned = (each.groupBy("token", "owner").agg(F.count("*").alias("copies"))
             .groupBy("token").agg(F.count("*").alias("owners")).where(F.col("owners") <= owners))
    live = each.join(owned, "token").groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("live"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    rows = (numbered.join(live, "row", "left").select("id", "base", F.coalesce("live", none).alias("live"))
            .unionByName(per_doc.where(F.size("tokens") == 0).select("id", "base", none.alias("live"))))
    of = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return rows.select(
        F.col("id").alias(id_col), *[of(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.size("live").cast("long").alias("n_live"), _listed(F.col("base")).alias("base_spans"),
        _listed(F.concat("base", F.filter("live", lambda s: s["kind"] == KINDS.index("owned")))).alias("spans"))


def secret_scan(spark: SparkSession, base_path: str) -> DataFrame:
    """Credentials in all documents."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text", "source")
    return find_secrets(docs).select("doc_id", "n_assign", "n_access", "n_hex",
                                     F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_live")
