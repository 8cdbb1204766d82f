"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads the bytes of a word, with a space at either end, forwards and backwards.
At every position it gives a probability for each language from both hidden states, and a
text's language comes from the pooled probabilities of all its positions. It is trained
here, in numpy, by backpropagation through time.

Hidden states start anew at each word. A word's positions therefore score the same
wherever the word stands, and a worker computes them once for all its repetitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import WORD, add_fields, column, split_words

HIDDEN = 16
SPAN = 30  # bytes of a word read at once; longer words are read in such parts
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class ByteNetwork:
    """Weights: input (256, 3H), recurrent (H, 3H) and bias (3H) per direction, and the output."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator, hidden: int = HIDDEN) -> ByteNetwork:
        make = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        weights = {"out": make(2 * hidden, len(languages)), "out_b": np.zeros(len(languages), np.float32)}
        for way in ("f", "b"):
            weights |= {f"in_{way}": make(256, 3 * hidden) * 4, f"rec_{way}": make(hidden, 3 * hidden),
                        f"bias_{way}": np.zeros(3 * hidden, np.float32)}
        return cls(languages, weights)

    def _run(self, codes: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, rows, H) in reading order, and what the backward pass needs."""
        table = self.weights[f"in_{way}"] + self.weights[f"bias_{way}"]
        rec = self.weights[f"rec_{way}"]
        size = rec.shape[0]
        h = np.zeros((len(codes), size), np.float32)
        states, steps = [], []
        for t in range(codes.shape[1]):
            given, own = table[codes[:, t]], h @ rec
            gates = _sigmoid(given[:, : 2 * size] + own[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size :] + reset * own[:, 2 * size :])
            steps.append((h, update, reset, own[:, 2 * size :], new))
            h = h + update * (new - h)
            states.append(h)
        return np.stack(states), steps

    def position_logs(self, codes: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Log-probabilities (time, rows, languages) of every position of equally long words."""
        ahead, steps_f = self._run(codes, "f")
        back, steps_b = self._run(codes[:, ::-1], "b")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        logits = both @ self.weights["out"] + self.weights["out_b"]
        logits -= logits.max(axis=2, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=2, keepdims=True)), (both, steps_f, steps_b)

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        logs, (both, steps_f, steps_b) = self.position_logs(codes)
        wrong = np.exp(logs)
        wrong[:, np.arange(len(labels)), labels] -= 1
        wrong /= wrong.shape[0] * wrong.shape[1]
        flat = wrong.reshape(-1, wrong.shape[2])
        grads = {"out": both.reshape(len(flat), -1).T @ flat, "out_b": flat.sum(0)}
        to_states = wrong @ self.weights["out"].T
        size = to_states.shape[2] // 2
        for way, steps, seen, later in (("f", steps_f, codes, to_states[:, :, :size]),
                                        ("b", steps_b, codes[:, ::-1], to_states[::-1, :, size:])):
            rec = self.weights[f"rec_{way}"]
            d_in, d_rec = np.zeros_like(self.weights[f"in_{way}"]), np.zeros_like(rec)
            carried = np.zeros_like(later[0])
            for t in range(len(steps) - 1, -1, -1):
                h, update, reset, own, new = steps[t]
                d_h = later[t] + carried
                d_new = d_h * update * (1 - new * new)
                d_update = d_h * (new - h) * update * (1 - update)
                d_reset = d_new * own * reset * (1 - reset)
                to_gates = np.concatenate([d_update, d_reset, d_new], axis=1)
                to_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                np.add.at(d_in, seen[:, t], to_gates)
                d_rec += h.T @ to_own
                carried = d_h * (1 - update) + to_own @ rec.T
            grads |= {f"in_{way}": d_in, f"rec_{way}": d_rec, f"bias_{way}": d_in.sum(0)}
        return grads


def _spans(word: bytes) -> list[bytes]:
    """A word as the network reads it: with spaces around, in parts of at most SPAN bytes."""
    return [b" " + word[i : i + SPAN] + b" " for i in range(0, len(word), SPAN)]


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, byte codes) of the words' spans, grouped by length."""
    groups: dict[int, tuple[list[int], list[bytes]]] = defaultdict(lambda: ([], []))
    for row, word in enumerate(words):
        for span in _spans(word):
            rows, spans = groups[len(span)]
            rows.append(row)
            spans.append(span)
    for length, (rows, spans) in groups.items():
        yield np.array(rows), np.frombuffer(b"".join(spans), np.uint8).reshape(-1, length)


def train(words: list[bytes], labels: list[str], steps: int = 600, batch: int = 256,
          rate: float = 0.01, seed: int = 7) -> ByteNetwork | None:
    """Fit a network to labelled words with Adam; None if there is nothing to learn from."""
    languages = sorted(set(labels))
    if not languages:
        return None
    rng = np.random.default_rng(seed)
    net = ByteNetwork.fresh(languages, rng)
    number = np.array([languages.index(x) for x in labels])
    groups = [(codes, number[rows]) for rows, codes in _by_length(words)]
    share = np.array([len(rows) for _, rows in groups], float)
    mean = {k: np.zeros_like(w) for k, w in net.weights.items()}
    square = {k: np.zeros_like(w) for k, w in net.weights.items()}
    for step in range(1, steps + 1):
        codes, own = groups[rng.choice(len(groups), p=share / share.sum())]
        # Each language is drawn equally often, however rare it is in the corpus.
        weight = 1 / np.bincount(own, minlength=len(languages))[own]
        pick = rng.choice(len(own), batch, p=weight / weight.sum())
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for key, grad in net.gradients(codes[pick], own[pick]).items():
            mean[key] += 0.1 * (grad - mean[key])
            square[key] += 0.01 * (grad * grad - square[key])
            fixed = np.sqrt(square[key] / (1 - 0.99**step)) + 1e-7
            net.weights[key] -= now * mean[key] / (1 - 0.9**step) / fixed
    return net


class WordScores(dict):
    """Numbers distinct words and keeps the summed position log-probabilities of each."""

    def __init__(self, net: ByteNetwork, limit: int = 400_000):
        super().__init__()
        self.net, self.limit = net, limit
        self.waiting: list[bytes] = []
        self.table = np.zeros((0, len(net.languages)), np.float32)

    def __missing__(self, word: bytes) -> int:
        self.waiting.append(word)
        self[word] = number = len(self)
        return number

    def of_texts(self, texts: list[list[bytes]]) -> np.ndarray:
        """Pooled scores (texts, languages)."""
        if len(self) > self.limit:
            self.clear()
            self.table = self.table[:0]
        numbers = [np.fromiter(map(self.__getitem__, words), np.int64, len(words)) for words in texts]
        fresh = np.zeros((len(self.waiting), len(self.net.languages)), np.float32)
        for rows, codes in _by_length(self.waiting):
            for i in range(0, len(rows), 2048):
                logs, _ = self.net.position_logs(codes[i : i + 2048])
                np.add.at(fresh, rows[i : i + 2048], logs.sum(0))
        self.table = np.concatenate([self.table, fresh])
        self.waiting = []
        return np.array([self.table[n].sum(0, dtype=np.float64) for n in numbers])


def sample_words(df: DataFrame, text: str, label: str, key: str, texts_per_label: int,
                 words_per_text: int) -> tuple[list[bytes], list[str]]:
    """Labelled words of a bounded sample: at most that many texts a label and words a text.

    The texts with the smallest hash of their key are taken, and words from all over
    each. What reaches the driver is bounded by the two parameters and the number of labels.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("key"), "key")
    chosen = (
        df.where(column(text).isNotNull() & column(label).isNotNull())
        .select(column(key).alias("key"), column(label).alias("label"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= texts_per_label)
        .select("key", "label")
    )
    words = F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    drawn = F.transform(
        F.sequence(F.lit(1), F.lit(words_per_text)),
        lambda i: F.substring(F.get("words", F.pmod(F.xxhash64("key", i), F.size("words")).cast("int")), 1, SPAN),
    )
    rows = (
        df.select(column(key).alias("key"), column(text).alias("text"))
        .join(F.broadcast(chosen), "key")
        .select("key", "label", words.alias("words"))
        .where(F.size("words") > 0)
        .select("label", drawn.alias("drawn"))
        .collect()
    )
    pairs = sorted((w.encode(), row["label"]) for row in rows for w in row["drawn"])
    return [w for w, _ in pairs], [x for _, x in pairs]


def learn_language(df: DataFrame, text: str = "text", label: str = "lang", key: str = "doc_id",
                   texts_per_label: int = 1000, words_per_text: int = 40) -> ByteNetwork | None:
    """Train a network on a bounded sample of the labelled rows of ``df``."""
    return train(*sample_words(df, text, label, key, texts_per_label, words_per_text))


def predict_language(df: DataFrame, net: ByteNetwork | None, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score`` (0 to 1), read from the whole text alone.

    A text that is null or has no letter, or any text without a network, is ``und`` with
    score 0. Columns called like a result are replaced, all others and repeated rows stay.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(net) if net else None
        for texts in batches:
            known = [bool(net and t and any(map(str.isalpha, t))) for t in texts]
            out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            rows = np.flatnonzero(known)
            for part in np.array_split(rows, len(rows) // 500 + 1):
                if len(part):
                    sums = scores.of_texts([split_words(texts.iloc[i]) for i in part])
                    chance = np.exp(sums - sums.max(axis=1, keepdims=True))
                    chance /= chance.sum(axis=1, keepdims=True)
                    out.loc[part, "lang_pred"] = np.array(net.languages, object)[chance.argmax(1)]
                    out.loc[part, "score"] = chance.max(1)
            yield out

    return add_fields(df, predict(column(text)), ["lang_pred", "score"])
