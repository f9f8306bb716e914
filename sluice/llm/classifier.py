"""Text quality scores from a factorisation machine.

Inputs are hashed words and statistics of the text's structure.  Every input
has a weight and a short vector; the score adds all weighted inputs and the
dot products of all pairs of vectors.  The pair sum is half of "square of the
sum minus sum of the squares", so scoring takes linear time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.common import text_bytes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 2048  # hashed words
LEVELS = 8      # steps into which each statistic is divided
SENTENCE_ENDS, UPPER, DIGITS = b".?!", bytes(range(65, 91)), bytes(range(48, 58))
SYMBOLS = b"#*$%&|<>{}[]=_~^\\/@+"


def structure(text: bytes, words: list[bytes]) -> list[float]:
    """Statistics of one text: its length, and ratios between 0 and 1."""
    def share(chars: bytes, of: int) -> float:
        return (len(text) - len(text.translate(None, chars))) / max(of, 1)

    n, lines = len(words), [line for line in text.split(b"\n") if line.strip()]
    distinct = len(set(words))
    return [min(n, 10_000) ** 0.5 / 100, distinct / max(n, 1), 1 - len(set(lines)) / max(len(lines), 1),
            min(len(text) / max(n, 1) / 20, 1), share(UPPER, len(text)), share(DIGITS, len(text)),
            share(SYMBOLS, len(text)), share(b"!?", n), share(b".", n), share(b",", n),
            min(n / max(len(lines), 1) / 200, 1),
            sum(line.rstrip()[-1:] in SENTENCE_ENDS for line in lines) / max(len(lines), 1)]


N_STATS = 12
WIDTH = BUCKETS + N_STATS * LEVELS


def text_inputs(texts: list[bytes]):
    """The input matrix of some texts: hashed word counts, damped and scaled to
    length one, and for each statistic the level that it falls in."""
    import zlib

    import numpy as np

    out = np.zeros((len(texts), WIDTH), np.float32)
    for row, text in enumerate(texts):
        words = text.split()
        if words:
            hashed = np.fromiter((zlib.crc32(w) for w in words), np.int64, len(words)) % BUCKETS
            counts = np.log1p(np.bincount(hashed, minlength=BUCKETS))
            out[row, :BUCKETS] = counts / np.linalg.norm(counts)
        levels = np.minimum(np.sqrt(np.clip(structure(text, words), 0, 1)) * LEVELS, LEVELS - 1)
        out[row, BUCKETS + np.arange(N_STATS) * LEVELS + levels.astype(int)] = 1
    return out


def raw_scores(inputs, bias: float, weights, vectors):
    """Factorisation-machine scores before the logistic function."""
    mixed = inputs @ vectors
    pairs = (mixed ** 2).sum(axis=1) - (inputs ** 2 @ vectors ** 2).sum(axis=1)
    return bias + inputs @ weights + 0.5 * pairs


def fit_machine(inputs, labels, rank: int = 8, epochs: int = 12, rate: float = 0.02,
                decay: float = 1e-4, seed: int = 7):
    """Fit (bias, weights, vectors) by Adam on the logistic loss; both classes
    weigh the same.  Without labels of both classes all scores are equal."""
    import numpy as np

    rng = np.random.default_rng(seed)
    values = [np.zeros(1), np.zeros(WIDTH), rng.normal(0, 0.05, (WIDTH, rank))]
    labels = np.asarray(labels, float)
    if 0 < labels.sum() < len(labels):
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        first, second, step = [0 * v for v in values], [0 * v for v in values], 0
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for rows in np.array_split(order, -(-len(order) // 256)):
                x = inputs[rows].astype(float)
                mixed = x @ values[2]
                error = weight[rows] * (1 / (1 + np.exp(-raw_scores(x, values[0], *values[1:])))
                                        - labels[rows]) / len(rows)
                slopes = [error.sum(keepdims=True), x.T @ error + decay * values[1],
                          x.T @ (error[:, None] * mixed)
                          - (x ** 2).T @ error[:, None] * values[2] + decay * values[2]]
                step += 1
                for i, slope in enumerate(slopes):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.99 * second[i] + 0.01 * slope ** 2
                    values[i] = values[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)
    return float(values[0][0]), values[1].astype(np.float32), values[2].astype(np.float32)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 8000):
    """Fit the machine on at most ``max_rows`` labelled documents, taken in the
    order of a hash of their id.

    ``labels`` has doc_id and quality (0 or 1); ids with null or contradicting
    labels are left out.
    """
    import numpy as np

    agreed = (labels.where("doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("most"))
              .where("quality = most and quality in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", "quality"))
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))

    def run(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = text_inputs(text_bytes(part.column(1))).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([row.tobytes() for row in rows], pa.binary())],
                    names=["quality", "inputs"])

    sample = (texts.join(F.broadcast(agreed), "doc_id").select(F.col("quality").cast("int"), "text")
              .mapInArrow(run, "quality int, inputs binary").limit(max_rows).toArrow())
    inputs = np.frombuffer(b"".join(sample.column("inputs").to_pylist()), np.float16)
    return fit_machine(inputs.reshape(-1, WIDTH), sample.column("quality").to_numpy())


def score_quality(docs: DataFrame, machine) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text; more columns are
    ignored): doc_id and score, 0 to 1, higher for good quality.  A null text
    is scored as an empty one."""
    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            texts, scores = text_bytes(batch.column(1)), []
            for at in range(0, len(texts), 256):
                raw = raw_scores(text_inputs(texts[at:at + 256]), *machine)
                scores.append(1 / (1 + np.exp(-np.clip(raw, -30, 30).astype(float))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double")
