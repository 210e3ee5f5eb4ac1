"""Language identification by a convolutional network over bytes.

Filters of several widths slide over fixed-length windows of UTF-8 bytes. Each filter's largest
response in a window feeds a softmax over the languages. The first layer is stored as one table per
byte place of a filter, so a response is a sum of table rows. Training and prediction are numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.llm.words import text_buffer, with_document
from isotherm.session import ship_package

#: Labelled documents of each language that a network is trained on, at most, and their longest text.
LANGUAGE_SAMPLE, LONGEST_SAMPLE = 400, 200_000

WINDOW_BYTES = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
STEPS, BATCH = 500, 192

#: Windows whose responses are computed at once.
BLOCK_WINDOWS = 256

UNDETERMINED = "und"


class Network(NamedTuple):
    """Filter tables by width (place, byte, filter), their biases, and the dense layer."""

    languages: list[str]
    tables: list[np.ndarray]
    biases: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def _responses(network: Network, windows: np.ndarray, places: list | None = None) -> np.ndarray:
    """Largest response of each filter per window; where asked for, its places are added to ``places``."""
    n = windows.shape[1] - WIDTHS[-1] + 1
    out = np.take(np.concatenate([t[0] for t in network.tables], axis=1), windows[:, :n], axis=0)
    for k in range(1, WIDTHS[-1]):  # one lookup for all filters that reach this far; wider ones come last
        reaching = [t[k] for t in network.tables if len(t) > k]
        own = out[:, :, -FILTERS * len(reaching) :]
        own += np.take(np.concatenate(reaching, axis=1), windows[:, k : n + k], axis=0)
    if places is not None:
        places.extend(np.split(out.argmax(axis=1), len(network.tables), axis=1))
    return out.max(axis=1) + network.biases


def log_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Log probability of each language per window."""
    out = []
    for i in range(0, len(windows), BLOCK_WINDOWS):
        pooled = _responses(network, windows[i : i + BLOCK_WINDOWS])
        scores = np.maximum(pooled, 0) @ network.weights + network.offsets
        scores -= scores.max(axis=1, keepdims=True)
        out.append(scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)))
    return np.concatenate(out) if out else np.zeros((0, len(network.languages)))


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(windows of all texts, the last one of a text filled up with zeros; index of each text's first window)."""
    lengths = np.diff(offsets)
    counts = -(-lengths // WINDOW_BYTES)
    first = np.append(0, np.cumsum(counts))
    windows = np.zeros(first[-1] * WINDOW_BYTES, dtype=np.uint8)
    shift = np.repeat(first[:-1] * WINDOW_BYTES - offsets[:-1], lengths)
    windows[np.arange(len(data)) + shift] = data
    return windows.reshape(-1, WINDOW_BYTES), first


def train(texts: list[str], languages: list[str], seed: int = 0) -> Network | None:
    """A network trained on labelled texts with Adam; None without texts."""
    rng = np.random.default_rng(seed)
    windows, first = cut_windows(*text_buffer(pa.array(texts, pa.string())))
    names = sorted(set(languages))
    labels = np.repeat([names.index(x) for x in languages], np.diff(first)).astype(int)
    if not len(windows):
        return None
    groups = [np.flatnonzero(labels == i) for i in range(len(names))]
    groups = [g for g in groups if len(g)]
    tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    total = FILTERS * len(WIDTHS)
    network = Network(
        names,
        tables,
        np.zeros(total, np.float32),
        rng.normal(0, 0.1, (total, len(names))).astype(np.float32),
        np.zeros(len(names), np.float32),
    )
    parameters = [*tables, network.biases, network.weights, network.offsets]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, STEPS + 1):
        picked = np.concatenate([rng.choice(g, max(1, BATCH // len(groups))) for g in groups])
        batch = windows[picked]
        places: list[np.ndarray] = []
        pooled = _responses(network, batch, places)
        active = np.maximum(pooled, 0)
        scores = active @ network.weights + network.offsets
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(batch)), labels[picked]] -= 1
        chance /= len(batch)
        back = (chance @ network.weights.T) * (pooled > 0)
        gradients = []
        for i, table in enumerate(tables):  # only the place of the largest response learns
            own = slice(i * FILTERS, (i + 1) * FILTERS)
            gradient = np.zeros_like(table)
            for k in range(len(table)):
                seen = np.take_along_axis(batch, places[i] + k, axis=1)
                np.add.at(gradient[k], (seen, np.arange(FILTERS)[None, :]), back[:, own])
            gradients.append(gradient)
        gradients += [back.sum(axis=0), active.T @ chance, chance.sum(axis=0)]
        rate = 0.02 * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        for p, g, m, s in zip(parameters, gradients, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return network


def labelled_sample(docs: DataFrame) -> tuple[list[str], list[str]]:
    """Texts and languages of a bounded sample of each language, in an order drawn from the ids."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = docs.filter(F.col("lang").isNotNull() & F.length("text").between(1, LONGEST_SAMPLE))
    chosen = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
    chosen = chosen.filter(F.col("place") <= LANGUAGE_SAMPLE).select("doc_id", "lang").distinct()
    rows = usable.select("doc_id", "lang", "text").join(chosen, ["doc_id", "lang"]).collect()
    rows.sort()
    return [r.text for r in rows], [r.lang for r in rows]


GUESS = T.StructType().add("lang", T.StringType()).add("score", T.DoubleType())


def guess_language(text: Column, network: Network | None) -> Column:
    """(lang, score) of a text: the language likeliest over all its windows, and its probability."""
    if network is None:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))

    def guess(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array(network.languages, dtype=object)
        for texts in batches:
            found = np.zeros((len(texts), len(names)))
            for i, text in enumerate(texts):  # whole texts, each in blocks of windows
                data = np.frombuffer((text or " ").encode(), dtype=np.uint8)
                windows, _ = cut_windows(data, np.array([0, len(data)]))
                found[i] = log_probabilities(network, windows).mean(axis=0)
            chance = np.exp(found - found.max(axis=1, keepdims=True)) if len(found) else found
            best = chance.argmax(axis=1) if len(found) else []
            yield pd.DataFrame({"lang": names[best] if len(found) else [], "score": 1 / chance.sum(axis=1)})

    return F.pandas_udf(guess, GUESS)(text)


def identify_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Predict the language of every text with a network trained on ``labelled`` (doc_id, text, lang).

    The network is trained on at most ``LANGUAGE_SAMPLE`` documents of each language. Returns
    ``document``, ``lang_pred`` and ``score`` (0 to 1).

    Null and empty texts and those without a letter are ``und`` with score 0, as are all texts where
    no labelled text exists.
    """
    ship_package(docs.sparkSession)
    texts, languages = labelled_sample(labelled)
    network = train(texts, languages)
    known = F.coalesce(F.col("document.text").rlike(r"\p{L}"), F.lit(False))
    return with_document(docs, guess_language(F.col("text"), network).alias("guess")).select(
        "document",
        F.when(known, F.col("guess.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(known, F.col("guess.score")).otherwise(0.0).alias("score"),
    )
