"""Text quality from positive and unlabelled examples.

Only trusted good texts and unlabelled web text are used to fit the model. The
unlabelled texts are a mixture of good ones (a share known as the class prior)
and others, so the risk of taking them all as bad is too high by what the good
ones add to it. That part is subtracted, and the remainder is kept from going
negative, which would mean overfitting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.llm.text import SPACE, byte_values, slices, text_bytes, word_hashes, word_starts

VALUES = byte_values(SPACE)

#: Kinds of bytes whose shares of a text are features, one for each line of characters.
KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "\n", ".", ",", ";:", "!", "?", "'\"", "()[]{}", "|", "#$%&*@^~", "<>/\\", "-_=+"]


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, len(KINDS))
    for k, letters in enumerate(KINDS):
        kinds[[ord(c) for c in letters]] = k
    kinds[128:] = len(KINDS) + 1
    return kinds


KIND = _kind_of_byte()


def text_features(column: pa.Array) -> np.ndarray:
    """A row for each text: shares of kinds of characters, repeated words, word length and text length."""
    data, offsets = text_bytes(column)
    size = np.diff(offsets)
    row = np.repeat(np.arange(len(size)), size)
    shares = np.bincount(row * (len(KINDS) + 2) + KIND[data], minlength=len(size) * (len(KINDS) + 2))
    shares = shares.reshape(len(size), len(KINDS) + 2) / np.maximum(size, 1)[:, None]
    starts, firsts = word_starts(data, offsets)
    words = word_hashes(data, starts, VALUES)
    n = np.diff(firsts)
    of = np.repeat(np.arange(len(n)), n)
    again = np.bincount(of[1:][(words[1:] == words[:-1]) & (of[1:] == of[:-1])], minlength=len(n))
    order = np.lexsort((words, of))
    fresh = np.bincount(of[order][1:][(words[order][1:] != words[order][:-1]) | (of[1:] != of[:-1])], minlength=len(n)) if len(of) else n
    return np.column_stack([np.log1p(200 * shares[:, :-2]), shares[:, -1], np.log1p(200 * again / np.maximum(n, 1)),
                            fresh / np.maximum(n, 1), np.log1p(size / np.maximum(n, 1)), np.log1p(size) / 5])


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over scaled features."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    out: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        return _forward(self.hidden, self.out, self._scaled(text_features(column)))[1]

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((features - self.mean) / self.scale, -8, 8), np.ones(len(features))])


def _forward(hidden: np.ndarray, out: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner = np.column_stack([np.tanh(x @ hidden), np.ones(len(x))])
    return inner, 1 / (1 + np.exp(-np.clip(inner @ out, -30, 30)))


def train_quality(good: list[str | None], unlabelled: list[str | None], prior: float, units: int = 16, steps: int = 1500,
                  rate: float = 0.01) -> QualityModel:
    """Fit a model to trusted good texts and unlabelled ones, of which the share prior is good.

    Without texts of either kind every score is near the prior.
    """
    p, u = text_features(pa.array(good, pa.string())), text_features(pa.array(unlabelled, pa.string()))
    both = np.concatenate([p, u, np.zeros((1, p.shape[1]))])
    random = np.random.default_rng(7)
    model = QualityModel(both.mean(0), both.std(0) + 1e-3, random.normal(0, 0.3, (p.shape[1] + 1, units)), np.zeros(units + 1))
    model.out[-1] = np.log(prior / (1 - prior)) if 0 < prior < 1 else 0.0
    if not len(p) or not len(u):
        return model
    p, u = model._scaled(p), model._scaled(u)
    weights = [model.hidden, model.out]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        (hp, sp), (hu, su) = _forward(*weights, p), _forward(*weights, u)
        # logistic losses: of good texts as good (-log s), and of either as bad (-log (1 - s))
        rest = -np.log1p(-su * (1 - 1e-9)).mean() + prior * np.log1p(-sp * (1 - 1e-9)).mean()
        if rest >= 0:
            dp, du = (prior * (sp - 1) - prior * sp) / len(p), su / len(u)
        else:  # give back what was overfitted
            dp, du = prior * sp / len(p), -su / len(u)
        out = hp.T @ dp + hu.T @ du + 1e-4 * weights[1]
        back = [x.T @ (np.outer(d, weights[1][:-1]) * (1 - h[:, :-1] ** 2)) for x, h, d in ((p, hp, dp), (u, hu, du))]
        for k, g in enumerate((back[0] + back[1] + 1e-4 * weights[0], out)):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            weights[k] -= rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns id_column and score double (0 to 1, higher: more likely good), one row per input row.

    Null texts score as empty ones. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array(shared.value.score(batch[text_column]), pa.float64())],
                                             [id_column, "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, score double")
