"""A quality score learned from labelled documents.

Random Fourier features turn the statistics of a text into an approximation of a
Gaussian kernel. Each task adds up its part of the normal equations, whose size
depends on ``FEATURES`` alone; the driver solves their sum (ridge regression).
Isotonic calibration on binned raw scores makes the result a probability.

Null texts count as empty and are scored like every other text. Labels of unknown
documents and null labels are left out, and a document with several labels counts once
for each. Without labels every score is 0.5. An empty table gives an empty result. Only
``doc_id`` and ``text`` are read, so other columns can't clash, and texts are worked on
in slices of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inboxlens.llm.columnar import map_batches
from inboxlens.llm.quality_rules import with_stats
from inboxlens.llm.storage import stored

FEATURES = 256
# Width of the Gaussian kernel in standard deviations, weight of the ridge, and bins of the calibration.
WIDTH = 2.0
RIDGE = 1.0
BINS = 1000
SEED = 17
# Scores from here on predict label 1.
THRESHOLD = 0.3

STATISTICS = [
    "ln(1 + n_words)",
    "word_chars / greatest(n_words, 1)",
    "n_symbols / greatest(n_words, 1)",
    "n_dup_lines / greatest(n_lines, 1)",
    "n_repeat_words / greatest(n_words, 1)",
    "ln(1 + n_words / greatest(n_lines, 1))",
    "n_upper / greatest(n_letters, 1)",
    "n_letters / greatest(word_chars, 1)",
]


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of each whole text in standard deviations from their mean."""
    values = with_stats(docs, ["doc_id"]).select("doc.doc_id", *[F.expr(s).alias(f"x{k}") for k, s in enumerate(STATISTICS)])
    values = stored(values, "text-statistics")
    names = [f"x{k}" for k in range(len(STATISTICS))]
    usual = values.agg(*[F.avg(n) for n in names], *[F.stddev_pop(n) for n in names]).first()
    scaled = [(F.col(n) - (usual[k] or 0.0)) / (usual[k + len(names)] or 1.0) for k, n in enumerate(names)]
    return values.select("doc_id", F.array(*scaled).alias("x"))


def features(x: pa.Array) -> np.ndarray:
    """Random Fourier features and a constant for a batch of statistics."""
    rng = np.random.default_rng(SEED)
    weights = rng.normal(size=(len(STATISTICS), FEATURES)) / WIDTH
    shift = rng.uniform(0, 2 * np.pi, FEATURES)
    rows = x.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
    waves = np.cos(np.clip(rows, -20, 20) @ weights + shift) * np.sqrt(2 / FEATURES)
    return np.concatenate([waves, np.ones((len(rows), 1))], 1)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up rows of equal number."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sums[number] = sums.get(number, 0) + np.frombuffer(values)
    rows = [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())]
    yield pa.RecordBatch.from_arrays(rows, ["number", "values"])


def fitted(examples: DataFrame) -> np.ndarray:
    """Ridge weights from ``x`` and ``label``."""

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = features(batch.column(0))
            total += z.T @ np.concatenate([z, batch.column(1).to_numpy().astype(float)[:, None]], 1)
        rows = [pa.array(range(FEATURES + 1), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())]
        yield pa.RecordBatch.from_arrays(rows, ["number", "values"])

    schema = "number int, values binary"
    parts = examples.select("x", "label").mapInArrow(equations, schema)
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    for number, values in parts.repartition("number").mapInArrow(_summed, schema).collect():
        total[number] = np.frombuffer(values)
    return np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])


def with_raw_score(rows: DataFrame, weights: np.ndarray, curve: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """``doc`` (a struct of the other columns) and ``score``, calibrated if a curve is given."""
    others = [c for c in rows.columns if c != "x"]
    source = rows.select(F.struct(*others).alias("doc"), "x")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        raw = np.clip(features(batch.column(1)) @ weights, 0, 1)
        score = raw if curve is None else np.interp(raw, *curve)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["doc", "score"])

    return map_batches(source, run, f"doc {source.schema['doc'].dataType.simpleString()}, score double")


def isotonic(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising curve closest to the mean labels: neighbouring groups that fall are pooled."""
    groups: list[list[float]] = []  # mean label, weight, sum of scores
    for s, y, w in zip(score, label, weight):
        groups.append([y, w, s * w])
        while len(groups) > 1 and groups[-2][0] >= groups[-1][0]:
            b, a = groups.pop(), groups.pop()
            w = a[1] + b[1]
            groups.append([(a[0] * a[1] + b[0] * b[1]) / w, w, a[2] + b[2]])
    return np.array([g[2] / g[1] for g in groups]), np.array([g[0] for g in groups])


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1, and ``predicted`` for every row of ``docs``."""
    values = statistics(docs)
    known = labels.filter("quality is not null").select("doc_id", F.col("quality").alias("label"))
    examples = stored(values.join(known, "doc_id").filter(~held_out(F.col("doc_id"))).select("x", "label"), "examples")
    if examples.limit(1).count():
        weights = fitted(examples)
        bins = with_raw_score(examples, weights).groupBy(F.floor(F.col("score") * BINS).alias("bin"))
        rows = bins.agg(F.avg("score"), F.avg("doc.label"), F.count("*")).orderBy("bin").collect()
        curve = isotonic(*np.array([r[1:] for r in rows], float).T)
        scored = with_raw_score(values, weights, curve)
    else:
        scored = values.select(F.struct("doc_id").alias("doc"), F.lit(0.5).alias("score"))
    return scored.select(
        "doc.doc_id",
        held_out(F.col("doc.doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
