"""Score texts for toxicity with a subword-bag classifier.

A text is the average of the vectors of all character n-grams of its words,
followed by a linear softmax layer; vectors and layer are trained together.
A misspelt word that was never seen still shares most n-grams with the word it
stands for.  Training runs on a bounded sample of labelled documents; scoring
reads every whole text inside Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.decontaminate import TO_BLANKS
from starledger.llm.textbatch import append_columns, lower_ascii, mix, text_pieces

GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 18
DIMENSIONS = 4
#: Bound of the training sample: documents, and bytes of each; longer labelled texts are not drawn.
SAMPLE_ROWS = 4000
SAMPLE_BYTES = 1 << 15
EPOCHS = 80
RATE = 0.1
DECAY = 1e-4
LEAST_DOCUMENTS = 5
#: Averages of many n-grams are small; this factor brings them to the layer's range.
SCALE = 100.0
FOLDS = 5


def blank_separated(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words between blanks, with a blank in front of each row, and where the rows start."""
    clean = np.frombuffer(lower_ascii(data).tobytes().translate(TO_BLANKS), np.uint8)
    starts = offsets + np.arange(len(offsets))
    out = np.full(len(data) + len(offsets) + 8, 0x20, np.uint8)
    for row in range(len(offsets) - 1):
        out[starts[row] + 1:starts[row + 1]] = clean[offsets[row]:offsets[row + 1]]
    return out, starts


def gram_buckets(text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram at each byte, and whether it lies in one word with its borders."""
    count = len(text) - 8
    eights = np.ndarray((count,), "<u8", buffer=text, strides=(1,))
    buckets = mix((eights & np.uint64((1 << 8 * size) - 1)) + np.uint64(size)) >> np.uint64(64 - BUCKET_BITS)
    inside = np.ones(count, bool)
    for k in range(1, size - 1):
        inside &= text[k:count + k] != 0x20
    return buckets.astype(np.int32), inside


@dataclass
class Classifier:
    """What the trained network adds to the toxic side for each n-gram bucket, and its constant."""

    weights: np.ndarray
    constant: float
    #: The share of toxic texts among those that it learned from.
    share: float

    @property
    def limit(self) -> float:
        """The highest score of a text that a filter should keep.

        Toxic texts are rare, so one with few toxic words may well score below
        one half.  What counts is whether it is likelier toxic than the labelled
        texts at large; then both kinds have the same weight, however rare one
        is.  A text without words is no likelier toxic than any other.
        """
        nothing = 1 / (1 + np.exp(-self.constant))
        return float(min(0.5, max(self.share, nothing * (1 + 1e-9))))

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text, starts = blank_separated(data, offsets)
        total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
        for size in GRAMS:
            buckets, inside = gram_buckets(text, size)
            # The last byte stands for rows that start behind the text.
            sums = np.concatenate([[0.0], np.cumsum(np.where(inside, self.weights[buckets], 0.0), dtype=np.float64)])
            counts = np.concatenate([[0], np.cumsum(inside)])
            at = np.minimum(starts, len(buckets))
            total += sums[at[1:]] - sums[at[:-1]]
            count += counts[at[1:]] - counts[at[:-1]]
        logits = np.clip(total / np.maximum(count, 1) + self.constant, -60, 60)
        return 1 / (1 + np.exp(-logits))


def _segments(keys: np.ndarray, size: int) -> np.ndarray:
    return np.searchsorted(keys, np.arange(size + 1))


def train(texts: list[str], toxic: list[int], epochs: int = EPOCHS, rate: float = RATE, decay: float = DECAY,
          least: int = LEAST_DOCUMENTS) -> Classifier:
    """Fit vectors and softmax layer to labelled texts by full-batch gradient steps (Adam)."""
    buckets, share = 1 << BUCKET_BITS, sum(toxic) / max(len(toxic), 1)
    if not 0 < share < 1:
        return Classifier(np.zeros(buckets, np.float32), 60.0 if share else -60.0, share)
    words: dict[bytes, int] = {}
    doc_of, word_of, times = [], [], []
    for k, text in enumerate(texts):
        data = lower_ascii(np.frombuffer(text.encode("utf-8"), np.uint8)).tobytes().translate(TO_BLANKS)
        found, counts = np.unique([words.setdefault(w, len(words)) for w in data.split()], return_counts=True)
        doc_of += [k] * len(found)
        word_of += found.tolist()
        times += counts.tolist()
    doc, word, times = np.array(doc_of, np.int64), np.array(word_of, np.int64), np.array(times, np.float64)
    # Words of very few documents would let the network learn these documents by heart.
    common = np.bincount(word, minlength=len(words)) >= least
    listed = b" " + b" ".join(words) + b" " * 9
    flat = np.frombuffer(listed, np.uint8)
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    grams, owners = [], []
    for size in GRAMS:
        bucket, inside = gram_buckets(flat, size)
        at = np.flatnonzero(inside[:starts[-1]])
        grams.append(bucket[at])
        owners.append(np.searchsorted(starts, at, "right") - 1)
    gram, owner = np.concatenate(grams), np.concatenate(owners)
    length = np.bincount(owner, minlength=len(words))
    factor = times * SCALE / np.maximum(np.bincount(doc, times * length[word], len(texts)), 1)[doc]
    shown = common[word]
    doc, word, factor = doc[shown], word[shown], factor[shown]
    learned = common[owner]
    gram, owner = gram[learned], owner[learned]

    random = np.random.default_rng(7)
    vectors = random.normal(0, 0.001, (DIMENSIONS, buckets))
    layer, bias = random.normal(0, 1, (DIMENSIONS, 2)), np.log([1 - share, share])
    wanted = np.eye(2)[np.array(toxic)]
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, layer, bias)]
    for epoch in range(1, epochs + 1):
        by_word = np.stack([np.bincount(owner, v[gram], len(words)) for v in vectors])
        by_doc = np.stack([np.bincount(doc, v[word] * factor, len(texts)) for v in by_word])
        logits = by_doc.T @ layer + bias
        odds = np.exp(logits - logits.max(1, keepdims=True))
        miss = (odds / odds.sum(1, keepdims=True) - wanted) / len(texts)
        back = layer @ miss.T
        to_word = np.stack([np.bincount(word, b[doc] * factor, len(words)) for b in back])
        slopes = (np.stack([np.bincount(gram, w[owner], buckets) for w in to_word]), by_doc @ miss, miss.sum(0))
        slopes[0][:] += decay * vectors
        for p, slope, (mean, square) in zip((vectors, layer, bias), slopes, state):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            p -= rate * (mean / (1 - 0.9 ** epoch)) / (np.sqrt(square / (1 - 0.99 ** epoch)) + 1e-8)
    toward = layer[:, 1] - layer[:, 0]
    return Classifier((SCALE * toward @ vectors).astype(np.float32), float(bias[1] - bias[0]), share)


def held_out(doc_id: Column) -> Column:
    """Rows whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Classifier:
    """Train on at most ``rows`` labelled documents outside the held-out fold, picked by the hash of their id."""
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    short = docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
    picked = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    sample = short.join(F.broadcast(picked), "doc_id").orderBy("doc_id", "text").collect()
    return train([r.text for r in sample], [int(r.toxic > 0) for r in sample])


def score_toxicity(docs: DataFrame, model: Classifier, text_col: str = "text",
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1.

    NULL and empty texts, and texts without words, get the score that the
    model gives to nothing, its constant; equal texts get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per n-gram bucket

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = [shared.value.scores(data, offsets) for _, data, offsets in text_pieces(texts, 1 << 18)]
        return [pa.array(np.concatenate(parts) if parts else [], pa.float64())]

    return append_columns(docs, text_col, {"toxicity": "double"}, compute, keep)


def toxicity_scores(spark: SparkSession, base_path: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{base_path}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{base_path}/labels.parquet"))
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
