"""A quality classifier on document statistics.

Random Fourier features approximate a Gaussian kernel over a dozen ratios of
each text. Every partition of labelled rows sums its part of the normal
equations, which are then solved once for a ridge regression; isotonic
regression on rows kept apart turns its output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.llm.statistics import COUNTS, with_counts
from meridian.llm.storage import stored

FEATURES = 256
RIDGE = 1e-3
# Partial sums (half a megabyte each) that reach the driver.
SUM_PARTS = 16
SCORE_BINS = 1000
THRESHOLD = 0.3


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 4; fold 0 is never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5))


def ratios(batch: pa.RecordBatch) -> np.ndarray:
    """The classifier's inputs, one row per document."""
    c = {name: batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False).astype(float) for name in COUNTS}
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    shares = [c[k] / chars for k in ("n_symbols", "n_upper", "n_digits", "n_points", "n_bangs", "n_wide")]
    return np.column_stack(
        [
            np.log1p(c["n_words"]), c["word_chars"] / words, np.log1p(words / lines), c["n_dup_lines"] / lines,
            c["n_repeat_words"] / words, c["n_distinct_words"] / words, *(np.sqrt(s) for s in shares),
        ]
    )


@dataclass
class Kernel:
    """Standardized inputs mapped to random cosines."""

    mean: np.ndarray
    scale: np.ndarray

    def __post_init__(self) -> None:
        rng = np.random.Generator(np.random.PCG64(7))
        width = np.sqrt(len(self.mean))
        self.directions = rng.normal(size=(len(self.mean), FEATURES)) / width
        self.phases = rng.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.mean) / self.scale, -6, 6)
        cosines = np.sqrt(2 / FEATURES) * np.cos(x @ self.directions + self.phases)
        return np.column_stack([cosines, np.ones(len(x))])


def _summed(rows: DataFrame, terms) -> list[np.ndarray] | None:
    """Add up ``terms(batch)``, a list of arrays, over all rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = terms(batch)
                total = new if total is None else [a + b for a, b in zip(total, new)]
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([[a.tobytes() for a in total]])], names=["sums"])

    parts = [r["sums"] for r in rows.coalesce(SUM_PARTS).mapInArrow(partial, "sums array<binary>").collect()]
    return [sum(np.frombuffer(p[i], float) for p in parts) for i in range(len(parts[0]))] if parts else None


def isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``positives / counts`` (pool adjacent
    violators); bins without rows take the value of their neighbours."""
    blocks: list[list[float]] = []
    for hit, n in zip(positives, counts):
        blocks.append([hit, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            hit, n, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + hit, blocks[-1][1] + n, blocks[-1][2] + width]
    return np.concatenate([np.full(int(width), hit / n if n else 0.0) for hit, n, width in blocks])


@dataclass
class Classifier:
    kernel: Kernel
    weights: np.ndarray
    levels: np.ndarray

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.kernel(x) @ self.weights, 0, 1)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        raw = self.raw(x)
        level = self.levels[np.minimum((raw * SCORE_BINS).astype(int), SCORE_BINS - 1)]
        # Keep the order within a flat stretch of the calibration.
        return 0.999 * level + 0.001 * raw


def fit(labelled: DataFrame) -> Classifier | None:
    """Learn from ``COUNTS``, ``fold`` and ``quality`` (0 or 1); fold 1 calibrates,
    the others fit. None if there is nothing to learn from."""
    quality = lambda batch: batch.column(batch.schema.get_field_index("quality")).to_numpy(zero_copy_only=False).astype(float)
    learned, calibrating = labelled.filter("fold > 1"), labelled.filter("fold = 1")

    def moments(batch):
        x = ratios(batch)
        return [np.array([float(len(x))]), x.sum(0), (x * x).sum(0)]

    sums = _summed(learned, moments)
    if sums is None:
        return None
    n, first, second = sums
    mean = first / n
    kernel = Kernel(mean, np.sqrt(np.maximum(second / n - mean**2, 1e-6)))

    def normal_equations(batch):
        z = kernel(ratios(batch))
        return [(z.T @ z).ravel(), z.T @ quality(batch)]

    gram, moment = _summed(learned, normal_equations)
    width = len(moment)
    weights = np.linalg.solve(gram.reshape(width, width) + RIDGE * n * np.eye(width) / width, moment)
    model = Classifier(kernel, weights, np.linspace(0, 1, SCORE_BINS))

    def histogram(batch):
        bins = np.minimum((model.raw(ratios(batch)) * SCORE_BINS).astype(int), SCORE_BINS - 1)
        return [np.bincount(bins, quality(batch), SCORE_BINS), np.bincount(bins, minlength=SCORE_BINS).astype(float)]

    counted = _summed(calibrating, histogram)
    if counted is not None:
        # One pseudo-row of the raw score per bin keeps empty bins in order.
        centers = (np.arange(SCORE_BINS) + 0.5) / SCORE_BINS
        model.levels = isotonic(counted[0] + 0.05 * centers, counted[1] + 0.05)
    return model


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted for each row of ``documents``
    (doc_id, text), learned from ``labels`` (doc_id, quality).

    Only statistics of the whole text enter a score. A null or empty text is
    scored as one without words; rows without a usable label aren't learned
    from; without any label every score is 0.5. Repeated rows get equal scores
    and other columns are ignored."""
    counted = with_counts(documents, ["doc_id"]).withColumn("fold", F.coalesce(fold(F.col("doc_id")), F.lit(0)))
    measured = stored(counted, "quality-statistics")
    marks = labels.filter("quality IN (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").cast("double"))
    labelled = stored(
        measured.filter("fold > 0").join(marks, F.col("doc_id") == F.col("_id")).select("fold", "quality", *COUNTS),
        "quality-labelled",
    )
    model = fit(labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.full(batch.num_rows, 0.5) if model is None or not batch.num_rows else model(ratios(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pc.equal(batch.column(batch.schema.get_field_index("fold")), 0), pa.array(values)],
                names=["doc_id", "held_out", "score"],
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return measured.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int")
    )
