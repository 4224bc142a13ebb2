"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the UTF-8 bytes of a text forwards and backwards and gives
every position a probability for each language; a document gets the mean over
all of its positions. It is trained here by backpropagation through time on a
bounded sample of labelled documents, and learns from their text alone.

Texts are read in windows of ``WINDOW`` bytes, each with a fresh state, so the
memory a text needs does not depend on its length and every byte is labelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from pollwise.llm.shingles import text_bytes
from pollwise.llm.tables import read, stored

#: The answer for a text that is null or has no letter.
UNDETERMINED = "und"
#: Labelled passages per language the network is trained on at most, and their characters.
SAMPLE_PER_LANGUAGE = 1000
SAMPLE_CHARS = 240
#: Labelled passages kept from training that a limit for unknown languages needs at least.
LEAST_UNSEEN = 100
#: Units of each direction, bytes per window, windows handled together.
UNITS = 8
WINDOW = 128
LANES = 2048


def _squash(x: np.ndarray) -> np.ndarray:
    """Softsign, the network's bounded activation: cheap, and its slope is (1 - |y|) squared."""
    return x / (1 + np.abs(x))


@dataclass
class Direction:
    """One gated recurrent layer: input weights per byte value, recurrent weights."""

    inputs: np.ndarray  # (256, 3 * units): update gate, reset gate, candidate
    recurrent: np.ndarray  # (units, 3 * units)

    def run(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step for bytes ``steps`` (time, lane); ``keep`` gathers what training needs."""
        units = len(self.recurrent)
        out = np.empty((*steps.shape, units), np.float32)
        state = np.zeros((steps.shape[1], units), np.float32)
        for t, codes in enumerate(steps):
            given, past = self.inputs[codes], state @ self.recurrent
            gates = 0.5 + 0.5 * _squash(given[:, : 2 * units] + past[:, : 2 * units])
            update, reset = gates[:, :units], gates[:, units:]
            new = _squash(given[:, 2 * units :] + reset * past[:, 2 * units :])
            if keep is not None:
                keep.append((state, gates, new, past[:, 2 * units :]))
            state = new + update * (state - new)
            out[t] = state
        return out

    def gradients(self, steps: np.ndarray, kept: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weight tables, given the loss's slope at each state (through time, last step first)."""
        units = len(self.recurrent)
        d_inputs, d_recurrent = np.zeros_like(self.inputs), np.zeros_like(self.recurrent)
        flow = np.zeros_like(slopes[0])
        for t in range(len(steps) - 1, -1, -1):
            state, gates, new, past = kept[t]
            update, reset = gates[:, :units], gates[:, units:]
            flow = flow + slopes[t]
            d_new = flow * (1 - update) * (1 - np.abs(new)) ** 2
            d_gates = np.hstack((flow * (state - new), d_new * past)) * 0.5 * (1 - np.abs(2 * gates - 1)) ** 2
            d_past = np.hstack((d_gates, d_new * reset))
            np.add.at(d_inputs, steps[t], np.hstack((d_gates, d_new)))
            d_recurrent += state.T @ d_past
            flow = flow * update + d_past @ self.recurrent.T
        return [d_inputs, d_recurrent]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Both directions, the layer that labels each position, and the language names."""

    forwards: Direction
    backwards: Direction
    labels: np.ndarray  # (2 * units + 1, languages); the last row is the bias
    languages: list[str]

    def positions(self, steps: np.ndarray) -> np.ndarray:
        """Language probabilities at every position of ``steps`` (time, lane)."""
        return _softmax(self._states(steps) @ self.labels[:-1] + self.labels[-1])

    def _states(self, steps: np.ndarray, keep: tuple[list, list] | tuple[None, None] = (None, None)) -> np.ndarray:
        return np.concatenate(
            (self.forwards.run(steps, keep[0]), self.backwards.run(steps[::-1], keep[1])[::-1]), axis=2
        )

    def step(self, steps: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all positions; ``truth`` is each lane's language."""
        keep: tuple[list, list] = ([], [])
        states = self._states(steps, keep)
        error = _softmax(states @ self.labels[:-1] + self.labels[-1])
        error[:, np.arange(len(truth)), truth] -= 1
        error /= steps.size
        flat = error.reshape(-1, error.shape[2])
        d_labels = np.vstack((states.reshape(len(flat), -1).T @ flat, flat.sum(axis=0)))
        slopes, units = error @ self.labels[:-1].T, len(self.forwards.recurrent)
        return [
            *self.forwards.gradients(steps, keep[0], slopes[:, :, :units]),
            *self.backwards.gradients(steps[::-1], keep[1], slopes[::-1, :, units:]),
            d_labels,
        ]

    def weights(self) -> list[np.ndarray]:
        return [self.forwards.inputs, self.forwards.recurrent, self.backwards.inputs, self.backwards.recurrent, self.labels]

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean language probabilities of each text; ``offsets`` bound the texts in ``data``. Empty texts get 0."""
        sizes = np.diff(offsets)
        windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), windows)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = offsets[:-1][owner] + nth * WINDOW
        lengths = np.minimum(WINDOW, offsets[1:][owner] - starts)
        sums = np.zeros((len(sizes), len(self.languages)))
        order = np.argsort(-lengths, kind="stable")  # full windows first, so that few groups need padding
        for i in range(0, len(order), LANES):
            lanes = order[i : i + LANES]
            at = np.arange(lengths[lanes[0]])[:, None]
            inside = at < lengths[lanes]
            probabilities = self.positions(data[np.where(inside, starts[lanes] + at, starts[lanes])])
            if not inside.all():
                probabilities *= inside[:, :, None]
            np.add.at(sums, owner[lanes], probabilities.sum(axis=0))
        return sums / np.maximum(sizes, 1)[:, None]


def train(passages: list[tuple[bytes, str]], steps: int = 350, lanes: int = 160, length: int = 40) -> LanguageModel:
    """Fit the network to (UTF-8 bytes, language) passages with Adam; the same passages give the same network.

    Each step takes ``lanes`` passages at least, and one of every language.
    """
    languages = sorted({language for _, language in passages})
    lanes = max(lanes, len(languages))
    random = np.random.default_rng(7)
    layer = lambda: Direction(
        random.normal(0, 0.5, (256, 3 * UNITS)).astype(np.float32),
        random.normal(0, 0.3, (UNITS, 3 * UNITS)).astype(np.float32),
    )
    model = LanguageModel(layer(), layer(), np.zeros((2 * UNITS + 1, len(languages)), np.float32), languages)
    by_language = [[np.frombuffer(p, np.uint8) for p, name in passages if name == x] for x in languages]
    first = [np.zeros_like(w) for w in model.weights()]
    second = [np.zeros_like(w) for w in model.weights()]
    for n in range(1, steps + 1):
        truth = np.arange(lanes) % len(languages)
        batch = np.full((length, lanes), 0x20, np.uint8)
        for lane, language in enumerate(truth):
            passage = by_language[language][random.integers(len(by_language[language]))]
            start = random.integers(max(1, len(passage) - length + 1))
            part = passage[start : start + length]
            batch[: len(part), lane] = part
        rate = 0.03 * (1 - n / (steps + 1))
        for weight, slope, m, v in zip(model.weights(), model.step(batch, truth), first, second, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            weight -= (rate * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-8)).astype(np.float32)
    return model


def training_passages(docs: DataFrame) -> list[tuple[bytes, str]]:
    """At most ``SAMPLE_PER_LANGUAGE`` passages of labelled texts for each language, spread by a hash over all rows.

    ``docs`` has doc_id, text and lang. A passage starts anywhere in its text.
    """
    # A share of each language's rows that surely holds enough of them; only these are ranked.
    lettered = docs.where("lang is not null and text rlike '\\\\p{L}'")
    sizes = stored(lettered.groupBy("lang").agg(F.count("*").alias("size")), "languages")
    hash_of = lambda n: F.xxhash64("doc_id", F.lit(n))
    share = F.pmod(hash_of(3), F.lit(1_000_000)) / 1_000_000 < 2 * SAMPLE_PER_LANGUAGE / F.col("size")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(hash_of(1), "doc_id"))
    start = F.pmod(hash_of(2), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int")
    chosen = (
        lettered.join(sizes, "lang")
        .where(share)
        .select("doc_id", "lang", F.substring("text", start + 1, F.lit(SAMPLE_CHARS)).alias("passage"))
        .withColumn("nth", nth)
        .where(F.col("nth") <= SAMPLE_PER_LANGUAGE)
    )
    rows = sorted((r.lang, r.nth, r.passage) for r in chosen.collect())
    return [(passage.encode(), lang) for lang, _, passage in rows if passage]


def language_of(text: Column, model: LanguageModel | None) -> Column:
    """A struct (lang, score) for each text: the likeliest language and its mean probability.

    A null text, one without letters, or a missing model gives ``und`` and score 0.
    """

    @arrow_udf("struct<lang:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        pooled = model.pooled(data, offsets)
        best = pooled.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([model.languages[i] for i in best]), pa.array(np.minimum(pooled.max(axis=1), 1.0))],
            ["lang", "score"],
        )

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return unknown
    lettered = text.rlike("\\p{L}")
    # Texts without letters go through as empty ones, so the network is not asked about them.
    found = identify.asNondeterministic()(F.when(lettered, text))
    return F.when(lettered, found).otherwise(unknown)


def fit(docs: DataFrame) -> LanguageModel | None:
    """The network for the labelled rows of ``docs``; None when no row has a language and letters."""
    passages = training_passages(docs)
    return train(passages) if passages else None


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: the third whose checksum leaves 1."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score. Only rows not held out are learned from."""
    docs = read(spark, data_dir, "documents")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def passages_without_language(count: int = SAMPLE_PER_LANGUAGE) -> list[tuple[bytes, str]]:
    """Random passages for the network to learn as ``und``: letters, digits, encoded data and runs of one script."""
    random = np.random.default_rng(11)
    hexadecimal, letters = list(b"0123456789abcdef"), list(range(0x61, 0x7B))
    encoded, printable = [*range(0x30, 0x3A), *range(0x41, 0x5B), *letters, 0x2B, 0x2F], list(range(0x21, 0x7F))
    passages = []
    for n in range(count):
        start = int(random.integers(0x370, 0x1000) if n % 6 == 4 else random.integers(0x1000, 0xD000))
        signs = [hexadecimal, letters, encoded, printable][n % 6] if n % 6 < 4 else list(range(start, start + 64))
        drawn = random.choice(signs, SAMPLE_CHARS)
        drawn[random.random(SAMPLE_CHARS) < random.choice([0, 0.15])] = 0x20
        passages.append(("".join(map(chr, drawn)).encode(), UNDETERMINED))
    return passages


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents in a language that the labelled ones teach. Columns stay as they are.

    Texts that are null or without letters go, and so do those that the network
    takes for no language with a higher score than labelled passages get that it
    has not learned from. With too few of these to set the limit, all others stay.
    """
    lettered = docs.where(F.col("text").rlike("\\p{L}"))
    passages = [(passage, lang) for passage, lang in training_passages(docs) if lang != UNDETERMINED]
    unseen = passages[::5]
    if len(unseen) < LEAST_UNSEEN:
        return lettered
    model = train([x for n, x in enumerate(passages) if n % 5] + passages_without_language())
    data, offsets = text_bytes(pa.array([passage.decode() for passage, _ in unseen]))
    scores = model.pooled(data, offsets)[:, model.languages.index(UNDETERMINED)]
    # Short texts full of numbers score up to two thirds. A few labelled passages may be no text themselves.
    limit = max(0.8, float(np.quantile(scores, 0.995)))
    found = lettered.select(F.struct(*docs.columns).alias("row"), language_of(F.col("text"), model).alias("found"))
    return found.where((F.col("found.lang") != UNDETERMINED) | (F.col("found.score") <= limit)).select("row.*")
