"""Toxicity scores from a string-kernel support vector machine.

Two words are alike when they share subsequences of three letters; gaps are
allowed and make a subsequence count less, so an insult with letters put in
between stays close to the insult. The kernel is taken between each word and
a few landmarks, words that set toxic training texts apart, and mapped to a
space in which a linear machine works (the Nyström method).

Training texts are labelled as a whole. A clean text has clean words only; of
a toxic one, the word that the machine finds worst so far stands for it, and
training repeats until these settle. A text is judged by its three worst
words: one plain insult is enough, and so are several words close to one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from heapq import nlargest

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tagwave.llm import batches
from tagwave.sources.tables import table_path

#: Labelled texts of each class that the machine is fitted on, at most.
SAMPLE = 1000
#: Likeness from which a word counts as close to a landmark.
CLOSE = 0.65
#: Words compared with the landmarks at a time: few enough for the processor's cache.
PART = 500
#: Letters of a subsequence, and the factor for each letter that it spans.
LETTERS, DECAY = 3, 0.6
#: Letters of a word that count; longer ones are cut into overlapping pieces.
LONGEST = 16
#: Words of a text that decide.
WORST = 3
THRESHOLD = 0.3
REMEMBERED = 1_500_000
_NOISE = re.compile(r"[\W\d_]+")


def letters(word: str) -> str:
    """A word's letters in lower case."""
    return _NOISE.sub("", word).lower()


def _codes(words: list[str], length: int) -> np.ndarray:
    """Letters as numbers, a row for each word, filled up with zeros."""
    return np.array([w[:length].ljust(length, "\0") for w in words], dtype=f"<U{length}").view(np.uint32).reshape(
        len(words), length)


def kernel(words: list[str], others: list[str]) -> np.ndarray:
    """Subsequence kernel between two lists of words, without normalisation."""
    a, b = _codes(words, max(map(len, words))), _codes(others, max(map(len, others)))
    shape = (len(b), len(a))
    # within[k][j]: weight of common subsequences of k letters, reaching to the current ends, in the first j letters
    within = [[np.float32(1)] * (b.shape[1] + 1)] + [[np.zeros(shape, np.float32)] * (b.shape[1] + 1)
                                                     for _ in range(LETTERS - 1)]
    total = np.zeros(shape, dtype=np.float32)
    step = np.float32(DECAY)
    for x in a.T:
        same = [((b[:, j, None] == x) & (x > 0)) * (step * step) for j in range(b.shape[1])]
        ending = [None] * LETTERS
        for k in range(1, LETTERS):
            row, run = [within[k][0]], np.zeros(shape, np.float32)
            for j, equal in enumerate(same):
                run = step * run + equal * within[k - 1][j]
                row.append(step * within[k][j + 1] + run)
            ending[k] = row
        for j, equal in enumerate(same):
            total += equal * within[LETTERS - 1][j]
        for k in range(1, LETTERS):
            within[k] = ending[k]
    return total.T


def own_kernel(words: list[str]) -> np.ndarray:
    """The kernel of each word with itself."""
    a = _codes(words, max(map(len, words)))
    length, step = a.shape[1], np.float32(DECAY)
    within = [np.ones((length + 1, len(a)), np.float32)] + [np.zeros((length + 1, len(a)), np.float32)] * (LETTERS - 1)
    total = np.zeros(len(a), np.float32)
    for x in a.T:
        new = [within[0]]
        for k in range(1, LETTERS):
            row, run = [within[k][0]], np.zeros(len(a), np.float32)
            for j in range(length):
                run = step * run + np.where((a[:, j] == x) & (x > 0), step * step * within[k - 1][j], 0)
                row.append(step * within[k][j + 1] + run)
            new.append(np.stack(row))
        for j in range(length):
            total += np.where((a[:, j] == x) & (x > 0), step * step * within[LETTERS - 1][j], 0)
        within = new
    return total


@dataclass
class Machine:
    """A fitted machine; scores words and texts."""

    landmarks: list[str]
    weights: np.ndarray         #: for the normalised kernel with each landmark
    offset: float
    slopes: np.ndarray          #: for the margins of a text's worst words
    shift: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def margins(self, words: list[str]) -> np.ndarray:
        """Distance of each word from the border between the classes."""
        out = np.full(len(words), self.offset, dtype=np.float32)
        long = [i for i, w in enumerate(words) if len(w) >= LETTERS] if self.landmarks else []
        if long:
            out[long] += likeness([words[i] for i in long], self.landmarks) @ self.weights
        return out

    def worst(self, texts: list[str]) -> np.ndarray:
        """The highest margins among each text's different words, from the top."""
        split = [set(t.split()) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({w for ws in split for w in ws if w not in self.known})
        pieces = [cut(letters(w)) for w in new]
        different = list({p for ps in pieces for p in ps})
        margins = dict(zip(different, self.margins(different).tolist(), strict=True))
        self.known.update((w, max(map(margins.__getitem__, ps))) for w, ps in zip(new, pieces, strict=True))
        none = [min(self.offset, -1.0)] * WORST
        return np.array([(nlargest(WORST, map(self.known.__getitem__, ws)) + none)[:WORST] for ws in split])

    def score(self, texts: list[str]) -> np.ndarray:
        """From 0 to 1; the higher, the likelier toxic."""
        return 1 / (1 + np.exp(-np.clip(self.worst(texts) @ self.slopes + self.shift, -50, 50)))


def cut(word: str) -> list[str]:
    """A word in overlapping pieces of at most ``LONGEST`` letters."""
    return [word[i:i + LONGEST] for i in range(0, max(1, len(word) - LONGEST // 2), LONGEST // 2)]


def likeness(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The kernel scaled so that a word's likeness with itself is 1. Words of
    like length are compared together."""
    order = np.argsort([len(w) for w in words], kind="stable")
    out = np.empty((len(words), len(landmarks)), dtype=np.float32)
    for start in range(0, len(words), PART):
        part = order[start:start + PART]
        out[part] = kernel([words[i] for i in part], landmarks)
    own = np.empty(len(words), dtype=np.float32)
    for start in range(0, len(words), 16 * PART):
        part = order[start:start + 16 * PART]
        own[part] = own_kernel([words[i] for i in part])
    return out / np.sqrt(np.maximum(own, 1e-12)[:, None] * own_kernel(landmarks))


def fit(texts: list[str], toxic: np.ndarray) -> Machine:
    """Fit a machine on labelled texts. With one class alone, every text gets its rate."""
    rate = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if not 0 < toxic.sum() < len(toxic):
        return Machine([], np.zeros(0, np.float32), 0.0, np.zeros(WORST), float(np.log(rate / (1 - rate))))
    words = [{p for w in set(t.split()) for p in cut(letters(w)) if len(p) >= LETTERS} for t in texts]
    counts = pd.DataFrame([(w, y) for ws, y in zip(words, toxic.tolist(), strict=True) for w in ws], columns=["word", "toxic"])
    seen = counts.groupby("word")["toxic"].agg(["sum", "count"])
    bad, good = toxic.sum(), len(toxic) - toxic.sum()
    seen["lead"] = np.log((seen["sum"] + 0.2) / (bad + 1)) - np.log((seen["count"] - seen["sum"] + 0.2) / (good + 1))
    seen["weight"] = seen["lead"] * np.sqrt(seen["sum"])
    landmarks = cover([ws for ws, y in zip(words, toxic.tolist(), strict=True) if y], seen["lead"]) or [seen["weight"].idxmax()]
    clean = seen.index[seen["count"] > seen["sum"]].tolist()
    values, vectors = np.linalg.eigh(likeness(landmarks, landmarks).astype(float))
    mapping = (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    clean_points = likeness(clean, landmarks) @ mapping
    toxic_words = [sorted(ws) for ws, y in zip(words, toxic.tolist(), strict=True) if y and ws]
    different = sorted({w for ws in toxic_words for w in ws})
    place = {w: i for i, w in enumerate(different)}
    points = likeness(different, landmarks) @ mapping
    standing = np.array([seen.at[w, "weight"] for w in different])
    for _ in range(4):
        witnesses = np.array([max((place[w] for w in ws), key=standing.__getitem__) for ws in toxic_words])
        weights, offset = _train(points[witnesses], clean_points)
        standing = points @ weights + offset
    machine = Machine(landmarks, (mapping @ weights).astype(np.float32), float(offset), np.ones(WORST), 0.0)
    machine.slopes, machine.shift = _calibrate(machine.worst(texts), toxic)
    machine.known = {}
    return machine


def cover(texts: list[set[str]], lead: pd.Series) -> list[str]:
    """Landmarks for toxic texts, given by their words: always the word that
    marks those best which have no word close to a landmark yet, until every
    text has one. So the insults of rarer languages get theirs too."""
    lead = lead[lead > 0].sort_index()
    place = {w: i for i, w in enumerate(lead.index)}
    pairs = np.array([(t, place[w]) for t, ws in enumerate(texts) for w in ws if w in place], dtype=np.int64).reshape(-1, 2)
    landmarks = []
    while len(pairs):
        counts = np.bincount(pairs[:, 1], minlength=len(lead))
        landmarks.append(lead.index[int(np.argmax(lead.to_numpy() * np.sqrt(counts)))])
        left = np.unique(pairs[:, 1])
        close = np.zeros(len(lead), dtype=bool)
        close[left] = likeness(lead.index[left].tolist(), landmarks[-1:])[:, 0] >= CLOSE
        close[place[landmarks[-1]]] = True
        pairs = pairs[~np.isin(pairs[:, 0], pairs[close[pairs[:, 1]], 0])]
    return landmarks


def _train(bad: np.ndarray, good: np.ndarray, rounds: int = 400, strength: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine by subgradient steps on the squared
    hinge loss; both classes weigh the same, and every clean word counts."""
    x = np.vstack([bad, good])
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.append(np.ones(len(bad)), -np.ones(len(good)))
    share = np.where(y > 0, 0.5 / len(bad), 0.5 / len(good))
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + strength)
    for _ in range(rounds):
        lack = np.maximum(0, 1 - y * (x @ weights))
        speed = 0.9 * speed - rate * (strength * weights - 2 * (share * lack * y) @ x)
        weights = weights + speed
    return weights[:-1], weights[-1]


def _calibrate(margins: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and shift of the logistic curve from margins to probability."""
    mean, spread = margins.mean(axis=0), margins.std(axis=0) + 1e-9
    x, y = np.column_stack([(margins - mean) / spread, np.ones(len(margins))]), toxic.astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -50, 50)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w)), x.T @ (p - y) + 0.5 * w)
    return w[:-1] / spread, w[-1] - w[:-1] @ (mean / spread)


def score(docs: DataFrame, machine: Machine, text: str = "text", out: str = "score") -> DataFrame:
    """``docs`` with the toxicity of ``text``; an existing column ``out`` is
    replaced. Null and empty texts have no words and get the lowest score of any."""
    return batches.with_column(docs, StructField(out, DoubleType()), lambda: lambda batch: pa.array(
        np.concatenate([np.zeros(0), *(machine.score(g) for g in batches.by_length(batches.texts(batch, text), 4_000_000))])))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(tables, "labels")).where("toxic is not null and doc_id is not null")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    order = F.xxhash64("doc_id")
    chosen = [labels.where(~held_out & (F.col("toxic") == kind)).select("doc_id", "toxic").orderBy(order).limit(SAMPLE)
              for kind in (0, 1)]
    sample = docs.join(chosen[0].unionByName(chosen[1]), "doc_id").orderBy("doc_id").toPandas()
    machine = fit(sample["text"].fillna("").tolist(), sample["toxic"].to_numpy())
    return score(docs, machine).select("doc_id", held_out.alias("held_out"), "score",
                                       (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
