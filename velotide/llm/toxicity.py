"""Toxicity of documents and the sentences that cause it, learned from document labels.

A label says that a document is toxic, not where. Each sentence gets a probability from its
words and their stems, which inflected insults share, and a document is toxic unless every sentence is harmless (noisy-or). Fitting the
document labels through that rule teaches the words' weights, which then point out the
offending sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.llm.words import PUNCTUATION, SPACE, find_words, stems, text_slices

#: Labelled documents to learn from, at most; they are chosen by a hash of their ids.
TRAINING_DOCUMENTS = 5000
THRESHOLD = 0.7
_FEATURE_BITS = 18
#: Features of fewer training documents get no weight.
_LEAST_DOCUMENTS = 5
#: Share of documents taken to be labelled toxic for no visible reason.
_LABEL_NOISE = 0.005
#: Evidence, in documents, that a feature needs before it gets any weight.
_SPARSITY = 1.0
#: Bytes of the beginnings of words that are features besides the whole word.
_STEMS = (4, 5)
_STEPS = 120
_PRUNE_STEPS = 20
_SENTENCE_END = b".!?\n"


@dataclass
class Sentences:
    """Features of a run of texts, a few for each word, and the first of each sentence."""

    feature: np.ndarray
    begin: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def split_sentences(data: np.ndarray, borders: np.ndarray) -> Sentences:
    """Sentences end at ``.``, ``!``, ``?``, a line's end or the text's end."""
    words = find_words(data, borders, SPACE + PUNCTUATION)
    owner = words.text_of()
    stops = np.cumsum(np.isin(data, np.frombuffer(_SENTENCE_END, np.uint8)))
    part = stops[words.start] + owner
    begin = np.flatnonzero(np.diff(part, prepend=-1))
    last = np.append(begin[1:], len(part))[:len(begin)] - 1
    hashes = np.stack([words.hash, *(stems(data, words, n) for n in _STEMS)], axis=1).ravel()
    return Sentences((hashes >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32),
                     begin * (1 + len(_STEMS)), owner[begin], words.start[begin], words.end[last])


@dataclass
class ToxicityModel:
    """A weight for each hashed feature, and the log-odds of a sentence without known ones."""

    weight: np.ndarray
    bias: float

    def harm(self, feature: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Log-odds of each sentence."""
        if not len(begin):
            return np.zeros(0)
        return np.add.reduceat(self.weight[feature], begin) + self.bias


def fit(documents: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS
        ) -> ToxicityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``toxic``) marks 0 or 1.

    Of more than ``most`` labels a hashed sample is used. An id that is labelled twice counts
    as toxic if either label says so. Without labels every document scores next to nothing.
    """
    chosen = (labels.where("doc_id is not null and toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, borders in text_slices(batch.column(0)):
                s = split_sentences(data, borders)
                rows = len(borders) - 1
                words = np.searchsorted(s.text, np.arange(rows + 1))
                ends = np.append(s.begin, len(s.feature))[words]
                yield pa.RecordBatch.from_arrays([
                    batch.column(1).slice(row, rows),
                    pa.array([s.feature[a:b] for a, b in zip(ends[:-1], ends[1:])],
                             pa.list_(pa.int32())),
                    pa.array([s.begin[a:b] - e for a, b, e in zip(words[:-1], words[1:], ends)],
                             pa.list_(pa.int32()))], names=["toxic", "feature", "begin"])

    # At most ``most`` rows of an id and a label are broadcast.
    rows = (documents.join(F.broadcast(chosen), "doc_id").select("text", "toxic")
            .mapInArrow(features, "toxic int, feature array<int>, begin array<int>").toPandas())
    rows = rows[rows["begin"].map(len) > 0]
    bias = -7.0
    if not len(rows):
        return ToxicityModel(np.zeros(1 << _FEATURE_BITS, np.float32), bias)
    toxic = rows["toxic"].to_numpy() == 1
    sizes, sentences = (rows[c].map(len).to_numpy() for c in ("feature", "begin"))
    feature = np.concatenate(rows["feature"].tolist())
    begin = (np.concatenate(rows["begin"].tolist())
             + np.repeat(np.cumsum(sizes) - sizes, sentences))
    # Only what is more frequent in toxic documents can speak for toxicity.
    documents_with = np.zeros((2, 1 << _FEATURE_BITS))
    for own, label in zip(rows["feature"], toxic):
        documents_with[int(label), np.unique(own)] += 1
    share = documents_with / np.maximum(np.bincount(toxic, minlength=2), 1)[:, None]
    used = (documents_with.sum(axis=0) >= _LEAST_DOCUMENTS) & (share[1] > share[0])
    del rows
    return _descend(toxic, feature, begin, sentences, used, bias)


def _descend(toxic: np.ndarray, feature: np.ndarray, begin: np.ndarray, sentences: np.ndarray,
             used: np.ndarray, bias: float) -> ToxicityModel:
    """Fit the labels by gradient descent with a step size for each weight.

    ``begin`` is the first feature of each sentence and ``sentences`` their number in each
    document. Weights stay at zero or above: harmless words cannot excuse an insult.
    """
    first = np.cumsum(sentences) - sentences
    sentence = np.repeat(np.arange(len(begin), dtype=np.int32),
                         np.diff(np.append(begin, len(feature))))
    live = used[feature]
    column, sentence = (np.cumsum(used) - 1)[feature[live]], sentence[live]
    weight, mean, square = np.zeros((3, int(used.sum())))
    for step in range(1, _STEPS + 1):
        if step % _PRUNE_STEPS == 0:
            # Most features have fallen back to zero by now and stay there.
            live = weight[column] > 0
            column, sentence = column[live], sentence[live]
        odds = np.clip(np.bincount(sentence, weight[column], len(begin)) + bias, -30, 30)
        clean = (1 - _LABEL_NOISE) * np.exp(-np.add.reduceat(np.log1p(np.exp(odds)), first))
        pull = np.where(toxic, -clean / (1 - clean), 1.0)
        slope = np.repeat(pull, sentences) / (1 + np.exp(-odds))
        gradient = np.bincount(column, slope[sentence], len(weight)) + _SPARSITY
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        weight -= 0.2 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-3)
        np.maximum(weight, 0, out=weight)
    table = np.zeros(1 << _FEATURE_BITS, np.float32)
    table[used] = weight
    return ToxicityModel(table, bias)


def toxicity_column(model: ToxicityModel, text: str = "text"):
    """A column ``struct<score double, offending array<string>>`` for a text column.

    ``score`` is the chance that at least one sentence is toxic; null and empty texts get 0.
    ``offending`` lists the sentences that are more likely toxic than not.
    """
    def judge(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        offending: list[list[str]] = [[] for _ in range(len(texts))]
        for row, data, borders in text_slices(texts):
            s = split_sentences(data, borders)
            odds = model.harm(s.feature, s.begin)
            calm = np.bincount(s.text, np.logaddexp(0, odds), len(borders) - 1)
            scores[row:row + len(calm)] = -np.expm1(-calm)
            for i in np.flatnonzero(odds > 0):
                offending[row + s.text[i]].append(
                    data[s.start[i]:s.end[i]].tobytes().decode("utf-8", "replace"))
        return pa.StructArray.from_arrays(
            [pa.array(scores), pa.array(offending, pa.list_(pa.string()))],
            names=["score", "offending"])

    judge.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(judge, "score double, offending array<string>")(text)
