"""Toxicity of texts by a support vector machine on a subsequence string kernel.

Two words are alike as far as they share subsequences of three characters,
which may have gaps: a gap costs DECAY for each character it spans, so an
insult with inserted characters stays close to the plain one. Nyström
landmarks (words of the training sentences) make the machine linear. The
decision for a word is then a sum over its own subsequences of a weight for
each, so scoring a text needs one table and no kernel values.

A sentence is as toxic as its worst word and a text as its worst sentence.
Only whole texts are labelled: every sentence of a clean text is a clean one;
of a toxic text, the sentence found worst so far is trained as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from varloom.llm.text import LOWER, SPACE, slices, text_bytes, word_starts

#: The last character of a subsequence is at most this far from its first, and what each character spanned costs.
REACH, DECAY = 5, np.float32(0.6)

#: Landmarks taken from words typical of toxic texts, and from other words.
LANDMARKS = (96, 32)

#: Texts of each label that half of a sample must have, or scores are fitted to the texts trained on.
LEAST_HALF = 20


def _symbols() -> np.ndarray:
    """64 symbols for bytes: letters in any case, the second bytes of accented letters, one for all else; 0 is a word's start."""
    symbols = np.full(256, 27, np.int32)
    symbols[97:123] = np.arange(1, 27)
    symbols[128:192] = 32 + (np.arange(64) & 31)
    symbols[192:] = 28
    return symbols[LOWER]


SYMBOLS = _symbols()


@dataclass
class Words:
    """The words of a batch of texts as symbols; each has a 0 before it. Spelled-out letters (w o r d) are one word."""

    symbols: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        data, offsets = text_bytes(column)
        starts, firsts = word_starts(data, offsets)
        kept = np.flatnonzero(~SPACE[data])
        single = np.diff(np.searchsorted(kept, starts), append=len(kept)) == 1
        begins = ~(single & np.concatenate([[False], single[:-1]])) if len(starts) else np.zeros(0, bool)
        begins[np.minimum(firsts[:-1], max(len(starts) - 1, 0))[firsts[:-1] < len(starts)]] = True
        firsts = np.concatenate([[0], np.cumsum(begins)])[firsts]
        starts = starts[begins]
        word = np.searchsorted(starts, kept, "right")
        symbols = np.zeros(len(kept) + len(starts), np.int32)
        symbols[np.arange(len(kept)) + word] = SYMBOLS[data[kept]]
        return cls(symbols, np.searchsorted(kept, starts) + np.arange(len(starts)), firsts, starts)

    def only(self, numbers: np.ndarray) -> Words:
        """The words of these numbers, without their places in texts."""
        lengths = np.diff(self.starts, append=len(self.symbols))[numbers]
        starts = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.starts[numbers] - starts, lengths)
        return Words(self.symbols[at], starts, np.zeros(1, int), np.zeros(0, int))

    def decide(self, weights: np.ndarray) -> np.ndarray:
        """For each word, the weighted sum of its subsequences over the norm of a word of that length."""
        if not len(self.starts):
            return np.zeros(0, np.float32)
        lengths = np.diff(self.starts, append=len(self.symbols))
        left = np.repeat(self.starts + lengths, lengths) - np.arange(len(self.symbols))
        total = np.zeros(len(self.symbols), np.float32)
        for last in range(2, REACH + 1):
            n = len(self.symbols) - last
            if n <= 0:
                break
            found = np.zeros(n, np.float32)
            ends = (self.symbols[:n] << 12) | self.symbols[last:]
            for middle in range(1, last):
                found += weights[ends | (self.symbols[middle:n + middle] << 6)]
            total[:n] += found * (left[:n] > last) * DECAY ** (last + 1)
        return np.add.reduceat(total, self.starts) / word_norm(lengths)

    def subsequences(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of one word's own subsequences and the weight of each by what it spans, at unit norm."""
        end = self.starts[word + 1] if word + 1 < len(self.starts) else len(self.symbols)
        s = self.symbols[self.starts[word]:end]
        found, weights = [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
        for last in range(2, min(REACH, len(s) - 1) + 1):
            for middle in range(1, last):
                n = len(s) - last
                found.append((s[:n] << 12) | (s[middle:n + middle] << 6) | s[last:])
                weights.append(np.full(n, DECAY ** (last + 1)))
        return np.concatenate(found), np.concatenate(weights) / word_norm(np.array([len(s)]))[0]


def word_norm(lengths: np.ndarray) -> np.ndarray:
    """The norm of words of so many symbols whose subsequences all differ; 1 for the shortest."""
    squares = sum((last - 1) * np.maximum(lengths - last, 0) * DECAY ** (2 * last + 2) for last in range(2, REACH + 1))
    return np.sqrt(np.where(squares > 0, squares, 1)).astype(np.float32)


def worst(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The largest value of each group, -1 for an empty one; firsts has one more than groups."""
    out = np.full(len(firsts) - 1, -1.0)
    full = np.flatnonzero(np.diff(firsts) > 0)
    if len(full):
        out[full] = np.maximum.reduceat(values, firsts[full])
    return out


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of subsequences, and points of the rising curve that turns the worst word's decision into a probability."""

    weights: np.ndarray
    decisions: np.ndarray
    chances: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        words = Words.of(column)
        return np.interp(worst(words.decide(self.weights), words.firsts), self.decisions, self.chances)


@dataclass
class Sample:
    """Labelled texts as numbers of distinct words. Only a few texts at a time are taken apart, to bound the memory."""

    distinct: Words
    word: np.ndarray
    text: np.ndarray
    closing: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], at_once: int = 50) -> Sample:
        number: dict[bytes, int] = {}
        parts = []
        for first in range(0, len(texts), at_once):
            some = texts[first:first + at_once]
            words = Words.of(pa.array(some, pa.string()))
            ends = np.append(words.starts[1:], len(words.symbols))
            spelled = (words.symbols[a:b].tobytes() for a, b in zip(words.starts.tolist(), ends.tolist()))
            parts.append((np.array([number.setdefault(s, len(number)) for s in spelled], np.int32),
                          np.repeat(np.arange(first, first + len(some), dtype=np.int32), np.diff(words.firsts)),
                          _sentence_ends(some, words) if len(words.starts) else np.zeros(0, bool)))
        lengths = np.array([len(s) // 4 for s in number], np.int64)
        distinct = Words(np.frombuffer(b"".join(number), np.int32), np.cumsum(lengths) - lengths, np.zeros(1, int), np.zeros(0, int))
        return cls(distinct, *(np.concatenate(part) for part in zip(*parts)))

    def worst(self, decision: np.ndarray, texts: int) -> np.ndarray:
        """The largest decision of each text's words, -1 for a text without any."""
        return worst(decision[self.word], np.searchsorted(self.text, np.arange(texts + 1)))


def train_toxicity(texts: list[str | None], labels: list[int], share: float = 0.1, rounds: int = 4) -> ToxicityModel:
    """Fit a model to labelled texts; share is the expected share of toxic ones where it will be used.

    Without both labels the model gives every text the share as its score. The curve
    from decisions to scores is fitted to the half of the texts that a machine trained
    on the other half decides. Texts that it knows would look further apart than new
    ones are.
    """
    label = np.asarray(labels, bool)
    if label.all() or not label.any():
        return ToxicityModel(np.zeros(1 << 18, np.float32), np.zeros(1), np.array([share]))
    sample = Sample.of(texts)
    everything, half = np.ones(len(label), bool), np.zeros(len(label), bool)
    for kind in (label, ~label):
        half[np.flatnonzero(kind)[::2]] = True
    weights = _train(sample, label, everything, rounds)
    if min((label & ~half).sum(), (~label & ~half).sum()) < LEAST_HALF:
        value, new = sample.worst(sample.distinct.decide(weights), len(label)), everything
    else:
        value, new = sample.worst(sample.distinct.decide(_train(sample, label, half, rounds)), len(label)), ~half
    return ToxicityModel(weights, *_calibrate(value[new], label[new], share))


def _train(sample: Sample, label: np.ndarray, used: np.ndarray, rounds: int) -> np.ndarray:
    """Weights of subsequences learnt from the used texts, which have both labels."""
    rows = used[sample.text]
    numbers, word = np.unique(sample.word[rows], return_inverse=True)
    text, closing, distinct = sample.text[rows], sample.closing[rows], sample.distinct.only(numbers)
    kinds = len(numbers)
    pairs = np.unique(text.astype(np.int64) * kinds + word)
    toxic = np.bincount(pairs[label[pairs // kinds]] % kinds, minlength=kinds)
    clean = np.bincount(pairs[~label[pairs // kinds]] % kinds, minlength=kinds)
    odds = np.log((toxic + 0.5) / (label & used).sum()) - np.log((clean + 2.0) / (~label & used).sum())
    typical = np.argsort(-odds, kind="stable")[:LANDMARKS[0]]
    others = np.argsort(-clean, kind="stable")[:LANDMARKS[1]]
    landmarks = np.unique(np.concatenate([typical, others]))

    own = [distinct.subsequences(k) for k in landmarks.tolist()]
    table = np.zeros(1 << 18, np.float32)

    def likeness(numbers: np.ndarray) -> np.ndarray:
        """Kernel values of words with the landmarks. One table serves all in turn: each fills only a few places of it."""
        words, near = distinct.only(numbers), np.empty((len(numbers), len(landmarks)))
        for column, (places, weights) in enumerate(own):
            table[:] = 0
            np.add.at(table, places, weights)
            near[:, column] = words.decide(table)
        return near

    values, vectors = np.linalg.eigh(likeness(landmarks) + 1e-3 * np.eye(len(landmarks)))
    root = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T

    breaks = np.array([0, *np.flatnonzero(np.diff(text)) + 1])  # a text's first word starts a sentence
    sentence = np.unique(np.concatenate([breaks, np.flatnonzero(closing[:-1]) + 1]))
    owner = text[sentence]
    decision = odds.astype(float)
    for _ in range(rounds):
        each = decision[word]
        witness = _argmax(each, sentence)
        best = _argmax(each[witness], np.flatnonzero(np.diff(owner, prepend=-1)))
        toxic, toxic_count = np.unique(word[witness[best][label[owner[best]]]], return_counts=True)
        clean, clean_count = np.unique(word[witness[~label[owner]]], return_counts=True)
        weight, bias = _support_vectors(likeness(np.concatenate([toxic, clean])) @ root,
                                        np.concatenate([toxic_count / toxic_count.sum(), -clean_count / clean_count.sum()]))
        table[:] = 0
        for share, (places, weights) in zip(root @ weight, own):
            np.add.at(table, places, (share * weights).astype(np.float32))
        decision = distinct.decide(table) + bias
    return table


def _sentence_ends(texts: list[str | None], words: Words) -> np.ndarray:
    """Whether each word ends its sentence: a full stop, question or exclamation mark or a line's end comes after it."""
    data, _ = text_bytes(pa.array(texts, pa.string()))
    marks = np.concatenate([[0], np.cumsum(np.isin(data, list(b".!?\n")))])
    return np.diff(marks[np.append(words.places, len(data))]) > 0


def _argmax(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Where the largest value of each group is; groups are not empty."""
    group = np.repeat(np.arange(len(firsts)), np.diff(firsts, append=len(values)))
    order = np.lexsort((values, group))
    return order[np.append(firsts[1:], len(values)) - 1]


def _support_vectors(x: np.ndarray, share: np.ndarray, steps: int = 30, cost: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss; share is each row's part of its class, below 0 for the clean one."""
    y, share = np.sign(share), np.abs(share) / 2
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), cost)
    ridge[-1] = 0
    for _ in range(steps):  # Newton steps on the rows within the margin
        inside = y * (x @ w) < 1
        a = x[inside] * share[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + np.diag(ridge + 1e-9), a.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], float(w[-1])


def _calibrate(value: np.ndarray, label: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Points of a rising curve from decisions to chances of label, for the given share of toxic texts.

    Neighbouring texts are pooled until the pools' shares of toxic ones rise (isotonic
    regression). The curve goes straight from pool to pool and rises slightly within each,
    so a higher decision gets a higher score.
    """
    order = np.argsort(value, kind="stable")
    weight = np.where(label, share / label.mean(), (1 - share) / (1 - label.mean()))[order]
    pools: list[list[float]] = []  # weight, toxic weight, lowest and highest decision
    for w, toxic, v in zip(weight.tolist(), label[order].tolist(), value[order].tolist()):
        pool = [w, w * toxic, v, v]
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            before = pools.pop()
            pool = [before[0] + pool[0], before[1] + pool[1], before[2], pool[3]]
        pools.append(pool)
    all_, toxic, low, high = np.array(pools).T
    # A text's weight of doubt in each pool keeps the ends away from 0 and 1.
    chance = np.maximum.accumulate((toxic + share) / (all_ + 1))
    at = np.concatenate([[low[0] - 1], np.column_stack([low, high + 1e-6]).ravel(), [high[-1] + 1]])
    within = np.column_stack([chance * 0.99, chance * 0.99 + 0.01 * np.append(chance[1:], 1.0)]).ravel()
    return at, np.maximum.accumulate(np.concatenate([[0.0], within, [1.0]]))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Returns id_column and score double (0 to 1, higher: more likely toxic), one row per input row.

    Null and empty texts have no toxic word and get the lowest scores. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array(shared.value.score(batch[text_column]), pa.float64())],
                                             [id_column, "score"])

    kind = documents.schema[id_column].dataType.simpleString()
    return documents.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, score double")
