"""Toxicity scores from compression distance.

Two zstandard dictionaries are trained, one on ordinary text and one on the passages that mark toxic
text. Text is cut into windows of one word each, and long words and text without spaces into windows of
fixed length that overlap by half. A window that compresses shorter with the toxic
dictionary than with the ordinary one speaks for toxic text; how strongly is read from a table of
both compressed lengths, calibrated on labelled text.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.words import with_document
from isotherm.session import ship_package

#: Labelled documents of either kind that a model is fitted on, at most, and the characters taken from a longer text.
TOXIC_SAMPLE, ORDINARY_SAMPLE, SAMPLE_CHARS = 2000, 4000, 6_000

#: Bytes of a window, at most, without the spaces around a word. All lengths fit the table of evidence.
WINDOW_BYTES = 24

#: Ordinary windows on which the dictionary and the table are fitted.
ORDINARY_WINDOWS = 300_000

#: Bytes of a fragment that can mark toxic text.
MARK_BYTES = 5

#: A compressor looks for matches only where enough bytes follow, so each window ends in this.
PADDING = bytes(12)

#: Distinct windows whose evidence a task remembers.
REMEMBERED_WINDOWS = 400_000

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class ToxicityModel(NamedTuple):
    """Dictionaries of both kinds, evidence by (window length, both compressed lengths), and the calibration."""

    ordinary: bytes
    toxic: bytes
    evidence: np.ndarray
    slope: float
    offset: float


def windows(text: str) -> list[bytes]:
    """The words of a text in lower case, each with the spaces around it; long ones in overlapping parts."""
    out = []
    for word in text.encode().translate(LOWER).split():
        if len(word) <= WINDOW_BYTES:
            out.append(b" " + word + b" ")
        else:
            out += [word[i : i + WINDOW_BYTES] for i in range(0, len(word) - WINDOW_BYTES // 2, WINDOW_BYTES // 2)]
    return out


def _fragments(window: bytes) -> set[bytes]:
    return {window[i : i + MARK_BYTES] for i in range(len(window) - MARK_BYTES + 1)}


class Evidence(dict):
    """Evidence for toxic text by window, computed when first asked for."""

    def __init__(self, ordinary: bytes, toxic: bytes, table: np.ndarray | None = None):
        super().__init__()
        self._compress = [self._compressor(d) for d in (ordinary, toxic)]
        self._table = table

    @staticmethod
    def _compressor(dictionary: bytes):
        plain = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
        settings = zstandard.ZstdCompressionParameters.from_level(
            13, min_match=4, format=zstandard.FORMAT_ZSTD1_MAGICLESS, **plain
        )
        content = zstandard.ZstdCompressionDict(dictionary)
        return zstandard.ZstdCompressor(dict_data=content, compression_params=settings).compress

    def __missing__(self, window: bytes):
        if len(self) >= REMEMBERED_WINDOWS:
            self.clear()
        lengths = [min(len(compress(window + PADDING)), 63) for compress in self._compress]
        cell = (min(len(window), 31) * 64 + lengths[0]) * 64 + lengths[1]
        value = self[window] = cell if self._table is None else float(self._table[cell])
        return value


def _dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:].ljust(8, b" ")


def _marks(ordinary: list[list[bytes]], toxic: list[list[bytes]]) -> set[bytes]:
    """Fragments found in far more toxic documents than their frequency explains."""
    found = []
    for texts in (ordinary, toxic):
        found.append(Counter(f for text in texts for f in set().union(*map(_fragments, set(text)))))
    n, m = len(ordinary), len(toxic)
    marks = set()
    for fragment, hits in found[1].items():
        others = found[0][fragment]
        part = (hits + others) / (n + m)
        spread = (part * (1 - part) * (1 / n + 1 / m)) ** 0.5 + 1e-9
        if hits >= 3 and (hits / m - others / n) / spread > 6:
            marks.add(fragment)
    return marks


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through (x, y), by damped Newton steps with a slight penalty."""
    x = np.stack([np.clip(x, -30, 30), np.ones(len(x))], axis=1)
    start = np.array([1.0, 0.0])

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, x @ w).sum() - y @ (x @ w) + 0.05 * ((w - start) ** 2).sum())

    w = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        slope = x.T @ (p - y) + 0.1 * (w - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1])


def fit(texts: list[str], labels: list[int], toxic_part: float | None = None) -> ToxicityModel | None:
    """A model of labelled texts (1: toxic); None if one of the kinds is missing.

    ``toxic_part`` is the part of toxic texts where the model is used, if the sample has another one.
    """
    cut = [windows(t) for t in texts]
    toxic = [w for w, y in zip(cut, labels, strict=True) if y and w]
    ordinary = [w for w, y in zip(cut, labels, strict=True) if not y and w]
    if not toxic or not ordinary:
        return None
    marks = _marks(ordinary, toxic)
    typical = [w for text in toxic for w in text if not marks or not marks.isdisjoint(_fragments(w))]
    plain = [w for text in ordinary for w in text]
    random.Random(0).shuffle(plain)
    plain = plain[:ORDINARY_WINDOWS]
    dictionaries = _dictionary(1 << 16, plain), _dictionary(1 << 14, typical)
    cells = Evidence(*dictionaries)
    counts = [np.bincount([cells[w] for w in of], minlength=32 * 64 * 64).astype(float) for of in (plain, typical)]
    part = min(0.5, max(0.002, len(typical) / sum(map(len, toxic))))
    likelier = (counts[1] + 0.05) / counts[1].sum() / ((counts[0] + 0.5) / counts[0].sum())
    evidence = np.log(1 - part + part * np.where(counts[0] + counts[1] > 0, likelier, 0.0)).astype(np.float32)
    known = Evidence(*dictionaries, evidence)
    sums = np.array([sum(map(known.__getitem__, w)) for w in cut])
    slope, offset = _logistic(sums, np.array(labels, dtype=float))
    if toxic_part:
        offset += np.log(toxic_part / (1 - toxic_part)) - np.log(len(toxic) / len(ordinary))
    return ToxicityModel(*dictionaries, evidence, slope, float(offset))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> tuple[list[str], list[int], float | None]:
    """Texts and toxic labels of a bounded sample, in an order drawn from their ids, and the toxic part of all.

    A text of more than ``SAMPLE_CHARS`` characters is represented by that many in a row, from a place drawn from its id.
    """
    known = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    most = {1: TOXIC_SAMPLE, 0: ORDINARY_SAMPLE}
    # Most labels are left out by their hash alone, so that ranking the rest is a small task.
    draw, share = F.xxhash64("doc_id"), {y: min(1.0, 1.2 * most[y] / max(1, counts.get(y, 0))) for y in most}
    drawn = F.pmod(draw, F.lit(1 << 30)) < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]) * (1 << 30)
    order = F.row_number().over(Window.partitionBy("toxic").orderBy(draw, "doc_id"))
    chosen = known.filter(drawn).withColumn("place", order)
    chosen = chosen.filter(F.col("place") <= F.when(F.col("toxic") == 1, most[1]).otherwise(most[0]))
    room = F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))
    part = F.substring("text", (F.pmod(F.xxhash64(F.lit(1), "doc_id"), room) + 1).cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    texts = docs.filter("text IS NOT NULL").select("doc_id", part)
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").collect()
    rows.sort()
    toxic_part = counts.get(1, 0) / sum(counts.values()) if counts else None
    return [r.text for r in rows], [r.toxic for r in rows], toxic_part


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """How likely a text is toxic, 0 to 1; 0 without a model."""
    if model is None:
        return F.lit(0.0)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Evidence(model.ordinary, model.toxic, model.evidence)
        for texts in batches:
            sums = np.array([sum(map(known.__getitem__, windows(t or ""))) for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-(np.clip(sums, -30, 30) * model.slope + model.offset))))

    return F.pandas_udf(score, "double")(text)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text for toxicity with a model of the labelled ones.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); the model is fitted on at most
    ``TOXIC_SAMPLE`` and ``ORDINARY_SAMPLE`` of them. Pass only those labels that may be learned
    from. Returns ``document``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without evidence. Where labels of either kind are
    missing, every score is 0. Of several labels of a document the highest counts.
    """
    ship_package(docs.sparkSession)
    model = fit(*labelled_sample(docs, labels))
    scored = with_document(docs, toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("document", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
