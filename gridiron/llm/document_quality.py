"""Document quality without hand labels.

Several rough heuristics vote on each document: good, bad or no opinion.
Expectation-maximisation over the counts of vote patterns estimates how far
each heuristic can be trusted and with that how likely each pattern is to be a
good document. These soft labels train a linear scorer on hashed word shapes,
which judges every document, also where the heuristics disagree.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm import logistic
from gridiron.sources.tables import read_table

#: Documents on which the scorer is trained, about.
SAMPLE = 8_000
#: Buckets for hashed features.
BUCKETS = 512
#: Documents whose features are held at once; the last ones of a batch may be up to twice as many.
BATCH = 2048
#: Documents scoring below this are rejected.
MIN_SCORE = 0.7

_UPPER = bytes(range(65, 91))
_PLAIN = bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256), *b" \n\t\r.,;:'\"-?()"])
# Letters become A or a, digits 0; all else stays.
_SHAPE = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))


def votes(text: str | None) -> list[int]:
    """What each heuristic says: 1 good, -1 bad, 0 no opinion. A text without words has only bad votes."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [-1] * 6
    n, letters = len(words), len(data) - data.count(b" ")
    between = lambda value, good, bad: 1 if value <= good else -1 if value >= bad else 0
    upper = (letters - len(data.translate(None, _UPPER)) + data.count(b" ")) / letters
    symbols = len(data.translate(None, _PLAIN)) / letters
    repeated = sum(map(eq, words, words[1:])) / n
    commonest = Counter(words).most_common(1)[0][1] / n if n >= 20 else None
    sentences = len(words) / (1 + data.count(b". ") + data.count(b".\n") + data.count(b"? ") + data.count(b"! "))
    bare = sum(map(data.count, (b" | ", b" - ", b" * "))) / n
    return [
        between(upper, 0.15, 0.4),
        between(symbols, 0.01, 0.06),
        between(repeated, 0.02, 0.15),
        0 if commonest is None else between(commonest, 0.12, 0.25),
        between(sentences, 30, 60),
        between(bare, 0.02, 0.15),
    ]


def weak_labels(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[dict[tuple[int, ...], float], np.ndarray]:
    """Probability that each vote pattern is a good document, and each heuristic's accuracy where it votes.

    ``patterns`` counts documents by their votes. Heuristics are taken to err
    independently, given what the document is; the majority starts them off.
    """
    seen = np.array(list(patterns), np.int64).reshape(len(patterns), -1)
    counts = np.array(list(patterns.values()), float)
    good = np.clip(0.5 + seen.mean(axis=1) / 2, 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([counts * (1 - good), counts * good])  # bad, good
        prior = weight.sum(axis=1) / counts.sum()
        chance = np.stack([(weight @ (seen == v) + 1) / (weight.sum(axis=1)[:, None] + 3) for v in (-1, 0, 1)])
        log = np.log(prior) + sum(np.log(chance[seen[:, j] + 1, :, j]) for j in range(seen.shape[1]))
        good = logistic.softmax(log)[:, 1]
    right = (np.stack([1 - good, good], 1)[:, None] * np.stack([seen == -1, seen == 1], 2)).sum(axis=2)
    accuracy = counts @ right / np.maximum(counts @ (seen != 0), 1)
    return dict(zip(map(tuple, seen.tolist()), good.tolist())), accuracy


def features(text: str | None) -> np.ndarray:
    """Hashed shares of word shapes, pairs of shapes and repeated words, square-rooted."""
    data = (text or "").encode()
    shapes = data.translate(_SHAPE)
    for pair in (b"aa", b"AA", b"00") * 5:  # shapes don't depend on a word's length
        shapes = shapes.replace(pair, pair[:1])
    shapes, words = shapes.split(), data.split()
    counts = Counter(shapes)
    counts.update(Counter(zip(shapes, shapes[1:])))
    counts["again"] = sum(map(eq, words, words[1:]))
    out = np.zeros(BUCKETS, np.float32)
    for name, n in counts.items():
        out[crc32(repr(name).encode()) % BUCKETS] += n
    return np.sqrt(out / max(1, len(words)))


def train(docs: DataFrame) -> tuple[dict[tuple[int, ...], float], np.ndarray]:
    """Soft label of each vote pattern in ``docs``, and the weights of the scorer trained on them."""

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = pa.array([votes(t.as_py()) for t in batch["text"]], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([given], ["votes"])

    counted = docs.select("text").mapInArrow(vote, "votes array<int>").groupBy("votes").count().collect()  # 3 ** 6 patterns at most
    patterns = {tuple(r.votes): r["count"] for r in counted}
    if not patterns:
        return {}, np.zeros((BUCKETS + 1, 2))
    labels, _ = weak_labels(patterns)

    def example(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch["text"]]
            label = [labels.get(tuple(votes(t)), 0.5) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array([features(t).tobytes() for t in texts], pa.binary()), pa.array(label, pa.float64())], ["row", "label"])

    share = min(1.0, SAMPLE / sum(patterns.values()))
    chosen = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000_007)) <= int(share * 1_000_000_007)
    sample = docs.where(chosen).select("text").mapInArrow(example, "row binary, label double").limit(2 * SAMPLE).toPandas()
    rows = np.frombuffer(b"".join(sample["row"]), np.float32).reshape(-1, BUCKETS)
    good = sample["label"].to_numpy(float)
    return labels, logistic.fit(rows, np.stack([1 - good, good], 1)) if len(rows) else np.zeros((BUCKETS + 1, 2))


def _scores(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    edges = [*range(0, max(1, len(texts) - BATCH + 1), BATCH), len(texts)]
    return np.concatenate([_batch_scores(texts[a:b], weights) for a, b in zip(edges, edges[1:])])


def _batch_scores(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    rows = np.zeros((len(texts), BUCKETS), np.float32)
    for i, text in enumerate(texts):
        rows[i] = features(text)
    return np.where([bool((t or "").strip()) for t in texts], logistic.predict(rows, weights)[:, 1], 0.0)


def quality(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``); other columns are ignored.

    Gives ``doc_id``, ``votes`` of the heuristics, ``weak_label`` (chance of
    being good by the votes alone), ``score`` (by the trained scorer) and
    ``accepted``. Texts without words score 0. Equal texts score alike.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    labels, weights = train(docs)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            given = [votes(t) for t in texts]
            value = _scores(texts, weights)
            weak = [labels.get(tuple(v), 0.5) for v in given]
            columns = [batch["doc_id"], pa.array(given, pa.list_(pa.int32())), pa.array(weak, pa.float64()), pa.array(value, pa.float64()), pa.array(value >= MIN_SCORE, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "votes", "weak_label", "score", "accepted"])

    return docs.mapInArrow(score, "doc_id bigint, votes array<int>, weak_label double, score double, accepted boolean")


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``quality`` accepts, with all their columns."""
    _, weights = train(docs)

    @F.pandas_udf("double")
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(_scores(text.tolist(), weights))

    return docs.where(score("text") >= MIN_SCORE)


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict for every document."""
    return quality(read_table(spark, tables_dir, "documents"))
