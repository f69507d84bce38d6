"""Language identification with a small convolutional network over bytes.

The network looks up a vector for each byte, slides filters of several widths over
them, keeps each filter's largest answer in a window, and feeds these to a softmax. It
is trained with numpy on a bounded sample of labelled windows. Every window of a text is
scored, and the text gets the language with the highest mean log-probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopsight.llm.text_arrays import text_slices, utf8_bytes
from shopsight.sources.tables import load_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
BYTE_SIZE = 8
AT_ONCE = 128  # windows that a task judges together
SAMPLE_DOCUMENTS = 1500  # labelled documents of each language that training reads at most
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights of the network; ``filters`` has one matrix for each width."""

    languages: list[str]
    vectors: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray

    @staticmethod
    def fresh(languages: list[str], seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        shape = lambda *size: rng.normal(0, 1 / np.sqrt(size[0]), size).astype(np.float32)
        return ByteNetwork(languages, rng.normal(0, 0.5, (256, BYTE_SIZE)).astype(np.float32),
                           [shape(width * BYTE_SIZE, FILTERS) for width in WIDTHS],
                           shape(len(WIDTHS) * FILTERS + 1, len(languages)))

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """The largest answer of every filter in each window, where it is, and the vectors under each width."""
        seen = self.vectors[windows]
        best, places, under = [], [], []
        for width, weights in zip(WIDTHS, self.filters):
            joined = np.concatenate([seen[:, k:seen.shape[1] - width + 1 + k] for k in range(width)], axis=2)
            answers = joined @ weights
            place = answers.argmax(axis=1) if len(windows) <= 64 else None
            best.append(answers.max(axis=1))
            places.append(place)
            under.append(joined)
        best.append(np.ones((len(windows), 1), np.float32))
        return np.concatenate(best, axis=1), places, under

    def log_probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.output
        scores = scores - scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    def learn(self, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """One gradient step on at most 64 windows."""
        features, places, under = self.pooled(windows)
        slope = np.exp(self.log_probabilities(features))
        slope[np.arange(len(labels)), labels] -= 1
        slope /= len(labels)
        back = slope @ self.output.T
        self.output -= rate * features.T @ slope
        moved = np.zeros_like(self.vectors)
        rows = np.arange(len(windows))[:, None]
        for number, (width, weights) in enumerate(zip(WIDTHS, self.filters)):
            part = back[:, number * FILTERS:(number + 1) * FILTERS]
            chosen = under[number][rows, places[number]]
            to_vectors = (part[:, :, None] * weights.T[None]).reshape(len(windows), FILTERS, width, BYTE_SIZE)
            for k in range(width):
                np.add.at(moved, windows[rows, places[number] + k], to_vectors[:, :, k])
            weights -= rate * np.einsum("nf,nfd->df", part, chosen)
        self.vectors -= rate * moved


def text_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Windows that together hold every byte of every text, and the text each belongs to.

    Bytes stand for lower-case text. A text's last window is filled up with blanks.
    """
    data, offsets = utf8_bytes(texts)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    windows = np.full((int(counts.sum()), WINDOW), ord(" "), np.uint8)
    first = (np.cumsum(counts) - counts) * WINDOW
    windows.reshape(-1)[np.arange(len(data)) - np.repeat(offsets[:-1], sizes) + np.repeat(first, sizes)] = data
    return windows, owner


def unknown_windows(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Windows in no language: letters are drawn at random, or swapped for other letters or other scripts' bytes."""
    made = windows.copy()
    for row in made:
        kind = rng.integers(3)
        if kind == 0:
            letters = (row >= ord("a")) & (row <= ord("z")) | (row >= 128)
            row[letters] = rng.integers(ord("a"), ord("z") + 1, letters.sum())
        else:
            swap = np.arange(256)
            swap[ord("a"):ord("z") + 1] = rng.permutation(np.arange(ord("a"), ord("z") + 1) if kind == 1 else np.arange(128, 192))[:26]
            row[:] = swap[row]
    return made


def train(examples: DataFrame, text: str = "text", language: str = "lang", documents: int = SAMPLE_DOCUMENTS,
          rounds: int = 8, seed: int = 1, unknown: bool = False) -> ByteNetwork:
    """Train on ``documents`` labelled texts of each language at most, chosen by a hash of the text.

    One window of each text is used, taken from its middle third, so the driver holds
    ``documents * languages * WINDOW`` signs. Rows with a null text or language are skipped.
    With ``unknown`` the network also learns ``und``, from made-up windows in no language.
    """
    labelled = examples.select(F.lower(F.col(text)).alias("text"), F.col(language).alias("lang")).filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    parts = labelled.select("lang", F.xxhash64("text").alias("draw"), F.substring(
        "text", F.greatest(F.lit(1), (F.length("text") / 3).cast("int")), F.lit(WINDOW)).alias("text"))
    # A language's share is drawn so that a few more than are needed remain. Copies count once here too:
    # a language made of few texts keeps them all. There is a count for each output of the network, so the table is small.
    counts = parts.groupBy("lang").agg(F.approx_count_distinct("draw", 0.02).alias("n"))
    chosen = parts.join(F.broadcast(counts), "lang").filter(
        F.pmod("draw", F.lit(1 << 30)) < F.lit(1 << 30) * (1.2 * documents) / F.col("n")).distinct().toPandas()
    languages = sorted(chosen["lang"].unique())
    network = ByteNetwork.fresh([*languages, UNDETERMINED] if unknown and languages else languages, seed)
    if len(network.languages) < 2:
        return network
    chosen = chosen.sort_values(["lang", "draw", "text"]).groupby("lang").head(documents)
    windows, owner = text_windows(pa.array(chosen["text"].tolist()))
    first = np.flatnonzero(np.diff(owner, prepend=-1))
    windows, labels = windows[first], np.searchsorted(languages, chosen["lang"].to_numpy())
    rng = np.random.default_rng(seed)
    if unknown:
        made = unknown_windows(windows[rng.permutation(len(windows))[:documents]], rng)
        windows = np.concatenate([windows, made])
        labels = np.concatenate([labels, np.full(len(made), len(languages))])
        # Half of the windows are cut short, so that short texts are judged as carefully as long ones.
        for row in windows[::2]:
            row[rng.integers(20, WINDOW):] = ord(" ")
    # Each language weighs the same: windows of the rarer ones come up again within a round.
    most = np.bincount(labels).max()
    even = np.concatenate([np.resize(np.flatnonzero(labels == label), most) for label in np.unique(labels)])
    for number in range(rounds):
        order = rng.permutation(even)
        for begin in range(0, len(order), 32):
            batch = order[begin:begin + 32]
            network.learn(windows[batch], labels[batch], 0.2 * (1 - number / rounds))
    return network


def identified(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the network's probability for it over the whole text.

    A text that is null or has no letter is ``und`` with score 0. Other columns stay as
    they are; columns with these two names are replaced.
    """
    languages = np.array([*network.languages, UNDETERMINED], object)

    def scored(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        windows, owner = text_windows(texts)
        total = np.zeros((len(texts), len(network.languages)))
        for begin in range(0, len(windows), AT_ONCE):
            scores = network.log_probabilities(network.pooled(windows[begin:begin + AT_ONCE])[0])
            np.add.at(total, owner[begin:begin + AT_ONCE], scores)
        count = np.bincount(owner, minlength=len(texts))
        share = np.exp(total / np.maximum(count, 1)[:, None])
        share /= share.sum(axis=1, keepdims=True)
        return (languages[np.where(count > 0, share.argmax(axis=1), len(network.languages))],
                np.where(count > 0, share.max(axis=1), 0.0))

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        whole = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
        found = [scored(part.column("text")) for part in text_slices(whole, "text")]
        return pd.DataFrame({"lang": np.concatenate([x[0] for x in found]) if found else [],
                             "score": np.concatenate([x[1] for x in found]) if found else []})

    content = F.when(F.col(text).rlike(r"\p{L}"), F.lower(F.col(text)))
    if not network.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    found = docs.drop("lang_pred", "score").withColumn("__found", identify(content))
    return found.withColumns({"lang_pred": F.col("__found.lang"), "score": F.col("__found.score")}).drop("__found")


def held_out() -> Column:
    """Whether a document is kept from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def unknown_limit(examples: DataFrame, network: ByteNetwork, language: str = "lang") -> float:
    """The score from which on a text found ``und`` is in no known language.

    It is at least 0.95, and so high that of all labelled examples not one in a thousand
    lies above. The examples should not be those of the training. Without any, nothing lies above.
    """
    labelled = examples.filter(F.col(language).isNotNull())
    unknown = F.when(F.col("lang_pred") == UNDETERMINED, F.col("score")).otherwise(0.0)
    limit = identified(labelled, network).agg(F.percentile(unknown, F.lit(0.999))).first()[0]
    return 1.0 if limit is None else max(0.95, limit)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = load_table(spark, sf_dir, "documents")
    network = train(docs.filter(~held_out()))
    return identified(docs.select("doc_id", "text"), network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
