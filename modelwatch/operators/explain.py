"""Explanation tables and local linear explanations (LIME) on Spark.

Positive-class attribution rows feed the importance jobs. LIME explains one
row at a time: binary masks switch features off (to a baseline value),
the model scores every perturbed copy, and a weighted ridge regression of
the score on the mask bits gives each feature's attribution. Copies live
only within an Arrow batch, so explaining a table moves no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPLANATION_SCHEMA = T.StructType([
    T.StructField("inference_id", T.StringType()), T.StructField("explainer_algo", T.StringType()),
    T.StructField("explainer_attribute", T.StringType()), T.StructField("explainer_score", T.DoubleType()),
    T.StructField("explainer_predicted_attribute", T.StringType()),
])


def positive_class_rows(explanations: DataFrame, predicted_attribute: str = "prediction_1") -> DataFrame:
    """Attribution rows of the positive class with a score."""
    return explanations.where((F.col("explainer_predicted_attribute") == predicted_attribute)
                              & F.col("explainer_score").isNotNull())


_ROWS = 8  # rows whose copies are scored together: few enough for a processor's cache


@dataclass(frozen=True)
class AdditiveScore:
    """A score that is ``link`` of a sum with one part for each feature, as that of a linear or logistic model.

    ``parts`` maps a matrix of rows to their parts, of the same shape.
    """
    parts: Callable[[np.ndarray], np.ndarray]
    link: Callable[[np.ndarray], np.ndarray]

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        return self.link(self.parts(rows).sum(axis=1))

    def of_copies(self, rows: np.ndarray, off_values: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Scores (rows x masks) of the copies of each row that have the features of a mask on and the others off.

        A feature has two parts, on and off, so the sums of all copies are one matrix product.
        """
        off = self.parts(off_values[None, :].copy())
        return self.link((self.parts(rows.copy()) - off) @ bits.T + off.sum())


def _scores_of_copies(score: Callable[[np.ndarray], np.ndarray], rows: np.ndarray, off_values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    if isinstance(score, AdditiveScore):
        return score.of_copies(rows, off_values, bits.astype(float))
    return score(np.where(bits, rows[:, None, :], off_values).reshape(-1, rows.shape[1])).reshape(len(rows), len(bits))


def explain_rows(rows: DataFrame, features: Sequence[str], score: Callable[[np.ndarray], np.ndarray],
                 off_values: Sequence[float], n_samples: int = 1000, seed: int = 5, id_col: str = "inference_id",
                 predicted_attribute: str = "prediction_1", kernel_width: float = 0.75, alpha: float = 1.0) -> DataFrame:
    """LIME for every row: one attribution per feature from ``n_samples`` perturbed copies.

    ``score`` maps a matrix of copies (NaN for NULL) to one score each; a switched-off feature takes its value in
    ``off_values``. Copies are scored and fitted within an Arrow batch and never become rows; an ``AdditiveScore`` spares
    making them. All rows share one set of masks, so the ridge regression is solved once per task and results do not depend on partitioning.
    """
    names, k = list(features), len(features)

    def run(batches):
        bits = np.random.default_rng(seed).integers(0, 2, size=(n_samples, k)).astype(bool)
        bits[0] = True
        w = np.exp(-((1.0 - bits.mean(axis=1)) ** 2) / kernel_width ** 2)
        centred = bits - np.average(bits, axis=0, weights=w)
        weighted = centred * w[:, None]
        solve = np.linalg.solve(weighted.T @ centred + alpha * np.eye(k), weighted.T)
        for pdf in batches:
            values = pdf[names].to_numpy(dtype=float)
            beta = np.empty((len(values), k))
            for at in range(0, len(values), _ROWS):
                y = _scores_of_copies(score, values[at:at + _ROWS], np.asarray(off_values, dtype=float), bits)
                beta[at:at + _ROWS] = (y - np.average(y, axis=1, weights=w)[:, None]) @ solve.T
            # One table for a whole batch: handing one back costs more than scoring a few rows.
            yield pd.DataFrame({
                "inference_id": np.repeat(pdf[id_col].to_numpy(), k), "explainer_algo": "lime",
                "explainer_attribute": np.tile(names, len(values)), "explainer_score": beta.reshape(-1),
                "explainer_predicted_attribute": predicted_attribute})

    return rows.select(id_col, *names).mapInPandas(run, EXPLANATION_SCHEMA)


def explain_linear_text(doc_terms: DataFrame, coefficients: np.ndarray, intercepts: np.ndarray,
                        idf: np.ndarray, terms: Sequence[str], classes: Sequence[str], n_samples: int = 1000,
                        seed: int = 5, kernel_width: float = 0.25, alpha: float = 1e-6) -> DataFrame:
    """LIME over the vocabulary terms of each document, scored by a linear TF-IDF classifier.

    ``doc_terms`` has inference_id, idx (array of vocabulary indices present)
    and tf (their counts). Each masked variant drops a random subset of the
    document's terms; its TF-IDF vector is L2-normalised and scored with
    softmax(W x + b); the probability of the document's own predicted class is
    fitted on the mask bits by weighted least squares. A variant weighs less the
    larger its cosine distance from the whole document is. Documents with equally
    many terms share their masks, so the regression is solved once for them, and
    results depend neither on partitioning nor on other documents.
    """
    weights, b, w_idf = np.asarray(coefficients), np.asarray(intercepts), np.asarray(idf)
    vocab, labels = np.asarray(terms, dtype=object), np.asarray(classes, dtype=object)

    def masks(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct masks of ``n`` terms, that of the whole document last, and the fit's matrix from their scores to a coefficient per term."""
        drawn = np.random.default_rng([seed, n]).integers(0, 2, size=(n_samples, n))
        drawn[0] = 1
        bits, times = np.unique(drawn, axis=0, return_counts=True)
        bits = bits.astype(float)
        w = times * np.exp(-(1.0 - np.sqrt(bits.mean(axis=1))) ** 2 / (2 * kernel_width ** 2))
        centred = bits - np.average(bits, axis=0, weights=w)
        weighted = centred * w[:, None]
        # The centred columns take care of the intercept.
        return bits, np.linalg.solve(weighted.T @ centred + alpha * np.eye(n), weighted.T)

    def run(batches):
        known = {}
        for pdf in batches:
            ids, places, scores, targets = [], [], [], []
            for doc, idx, tf in zip(pdf["inference_id"], pdf["idx"], pdf["tf"]):
                n = len(idx)
                if n == 0:
                    continue
                if n not in known:
                    known[n] = masks(n)
                bits, solve = known[n]
                base = np.asarray(tf, dtype=float) * w_idf[idx]
                norm = np.sqrt(bits @ (base * base))
                z = (weights[:, idx] * base) @ bits.T / np.where(norm > 0, norm, 1.0) + b[:, None]
                target = int(np.argmax(z[:, -1]))
                z -= z.max(axis=0)
                np.exp(z, out=z)
                ids.append(doc)
                places.append(idx)
                scores.append(solve @ (z[target] / z.sum(axis=0)))
                targets.append(target)
            sizes = [len(p) for p in places]
            yield pd.DataFrame({
                "inference_id": np.repeat(np.asarray(ids, dtype=object), sizes), "explainer_algo": "lime",
                "explainer_attribute": vocab[np.concatenate([np.empty(0, dtype=int), *places])],
                "explainer_score": np.concatenate([np.empty(0), *scores]),
                "explainer_predicted_attribute": np.repeat(labels[np.asarray(targets, dtype=int)], sizes)})

    return doc_terms.select("inference_id", "idx", "tf").mapInPandas(run, EXPLANATION_SCHEMA)


_BLOCK = 1 << 23  # pixels of image variants that are scored together

IMAGE_EXPLANATION_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("region", T.IntegerType()),
    T.StructField("row0", T.IntegerType()), T.StructField("col0", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])


def explain_image_regions(masks: DataFrame, make_model, grid: int = 4, n_samples: int = 2000, seed: int = 5,
                          fill: int = 255, kernel_width: float = 0.25, alpha: float = 1.0) -> DataFrame:
    """LIME over a grid of image regions: each variant blanks a random subset of regions.

    ``masks`` has image_id, height, width and pixels (row-major codes).
    ``make_model()`` returns a function from a stack of images (n, h, w) to n
    scores; it is built once per task. Each image is explained on its own
    executor. Its variants are made and scored in blocks of about
    ``_BLOCK`` pixels, so memory does not grow with their number. Results do
    not depend on partitioning (the generator is seeded by the image ID).
    """
    def run(batches):
        model = make_model()
        for pdf in batches:
            out = []
            for image_id, h, w, pixels in zip(pdf["image_id"], pdf["height"], pdf["width"], pdf["pixels"]):
                h, w = int(h), int(w)
                img = np.asarray(pixels, dtype=np.int32).reshape(h, w)
                rows = np.linspace(0, h, grid + 1).astype(int)
                cols = np.linspace(0, w, grid + 1).astype(int)
                region = np.zeros((h, w), dtype=int)
                for r in range(grid):
                    for c in range(grid):
                        region[rows[r]:rows[r + 1], cols[c]:cols[c + 1]] = r * grid + c
                rng = np.random.default_rng(seed * 1_000_003 + int(image_id))
                shown = rng.integers(0, 2, size=(n_samples, grid * grid)).astype(bool)
                shown[0] = True
                step = max(1, _BLOCK // max(1, h * w))
                y = np.concatenate([np.asarray(model(np.where(shown[at:at + step, region], img, np.int32(fill))), dtype=float)
                                    for at in range(0, n_samples, step)])
                bits = shown.astype(float)
                wgt = np.exp(-((1.0 - bits.mean(axis=1)) ** 2) / kernel_width ** 2)
                xm = (wgt[:, None] * bits).sum(0) / wgt.sum()
                ym = (wgt * y).sum() / wgt.sum()
                xc = bits - xm
                A = (xc * wgt[:, None]).T @ xc + alpha * np.eye(grid * grid)
                beta = np.linalg.solve(A, (xc * wgt[:, None]).T @ (y - ym))
                for k, s in enumerate(beta):
                    out.append((int(image_id), k, int(rows[k // grid]), int(cols[k % grid]), float(s)))
            yield pd.DataFrame(out, columns=[f.name for f in IMAGE_EXPLANATION_SCHEMA.fields])

    return masks.select("image_id", "height", "width", "pixels").mapInPandas(run, IMAGE_EXPLANATION_SCHEMA)
