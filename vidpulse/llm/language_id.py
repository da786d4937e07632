"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in windows of ``WINDOW`` bytes, forwards
and backwards, and gives every position a probability for each language.  The
document's probabilities are the mean over all its positions, so whole texts
count, whatever their length, and work grows in proportion to it.

It is trained by backpropagation through time, in numpy, on at most
``TRAINING_ROWS`` labelled documents, spread evenly over the labels.  A text that
is null or has no letter gets the language ``und`` and score 0.  Rows are
independent of each other, so repeated rows and empty tables need no special
case; without any labelled row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.llm.tables import held_out, read_table, sampled_rows, with_results

WINDOW = 64
HIDDEN = 8
TRAINING_ROWS = 2000
TRAINING_WINDOWS = 32
"""Windows of a training document that are learned from, drawn from its whole text; predictions read all."""
STEPS = 200
WINDOWS_AT_ONCE = 2048
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def byte_windows(text: bytes) -> np.ndarray:
    """The bytes as rows of ``WINDOW``, the last one filled up with zeros."""
    padded = text + bytes(-len(text) % WINDOW)
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW)


class ByteGru:
    """Gated recurrent units in both directions with a softmax over languages at every position.

    Parameters, per direction d: ``W<d>`` gate inputs by byte (update, reset and
    candidate side by side), ``U<d>`` update and reset from the state, ``C<d>``
    candidate from the reset state; and ``V``, ``b`` from both states to languages.
    """

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        self.languages = languages
        self.weights = {"V": normal(len(languages), 2 * HIDDEN), "b": np.zeros((len(languages), 1), np.float32)}
        for way in "fb":
            self.weights |= {
                f"W{way}": normal(3 * HIDDEN, 256),
                f"U{way}": normal(2 * HIDDEN, HIDDEN),
                f"C{way}": normal(HIDDEN, HIDDEN),
            }

    def states(self, codes: np.ndarray, way: str, out: np.ndarray, trace: list | None = None) -> None:
        """Fill ``out`` (position, unit, window) with the state after each position of ``codes`` (position, window).

        Backwards, positions run from the last to the first.  ``trace`` collects what training needs.
        """
        inputs, gates, candidate = (self.weights[name + way] for name in "WUC")
        steps, count = codes.shape
        given = np.empty((3 * HIDDEN, count), np.float32)
        both, reset_state, new = np.empty_like(given[: 2 * HIDDEN]), *np.empty((2, HIDDEN, count), np.float32)
        update, reset = both[:HIDDEN], both[HIDDEN:]
        state = np.zeros((HIDDEN, count), np.float32)
        for step in range(steps) if way == "f" else reversed(range(steps)):
            np.take(inputs, codes[step], axis=1, out=given, mode="clip")
            np.matmul(gates, state, out=both)
            both += given[: 2 * HIDDEN]
            both *= 0.5  # the logistic function as a hyperbolic tangent
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            np.multiply(reset, state, out=reset_state)
            np.matmul(candidate, reset_state, out=new)
            new += given[2 * HIDDEN :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((step, state.copy(), update.copy(), reset.copy(), new.copy()))
            new -= state
            new *= update
            np.add(state, new, out=out[step])
            state = out[step]

    def hidden(self, codes: np.ndarray, traces: dict[str, list] | None = None) -> np.ndarray:
        """States of both directions as (position, unit, window)."""
        out = np.empty((len(codes), 2 * HIDDEN, codes.shape[1]), np.float32)
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            self.states(codes, way, out[:, part], traces[way] if traces else None)
        return out

    def probabilities(self, hidden: np.ndarray) -> np.ndarray:
        """Language probabilities at every position, as (position, language, window)."""
        scores = np.matmul(self.weights["V"], hidden)
        scores += self.weights["b"]
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions that hold a byte."""
        codes, traces = np.ascontiguousarray(windows.T), {"f": [], "b": []}
        hidden = self.hidden(codes, traces)
        wrong = self.probabilities(hidden)
        wrong[:, labels, np.arange(len(labels))] -= 1
        filled = (codes != 0)[:, None, :]
        wrong *= filled / np.float32(max(1, filled.sum()))
        back = np.matmul(self.weights["V"].T, wrong)
        found = {"V": np.matmul(wrong, hidden.transpose(0, 2, 1)).sum(axis=0), "b": wrong.sum(axis=(0, 2))[:, None]}
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            found |= self._through_time(codes, way, back[:, part], traces[way])
        return found

    def _through_time(self, codes: np.ndarray, way: str, back: np.ndarray, trace: list) -> dict[str, np.ndarray]:
        gates, candidate = self.weights["U" + way], self.weights["C" + way]
        to_gates_sum, to_candidate_sum = np.zeros_like(gates), np.zeros_like(candidate)
        to_inputs = np.empty((len(codes), codes.shape[1], 3 * HIDDEN), np.float32)
        later = np.zeros_like(back[0])
        for step, state, update, reset, new in reversed(trace):
            later = later + back[step]
            to_new = later * update * (1 - new * new)
            to_reset_state = candidate.T @ to_new
            to_update = later * (new - state) * update * (1 - update)
            to_reset = to_reset_state * state * reset * (1 - reset)
            to_gates = np.concatenate([to_update, to_reset])
            to_inputs[step] = np.concatenate([to_gates, to_new]).T
            to_candidate_sum += to_new @ (reset * state).T
            to_gates_sum += to_gates @ state.T
            later = later * (1 - update) + to_reset_state * reset + gates.T @ to_gates
        order = np.argsort(codes, axis=None, kind="stable")
        present, starts = np.unique(codes.ravel()[order], return_index=True)
        to_bytes = np.zeros_like(self.weights["W" + way])
        to_bytes[:, present] = np.add.reduceat(to_inputs.reshape(-1, 3 * HIDDEN)[order], starts).T
        return {"W" + way: to_bytes, "U" + way: to_gates_sum, "C" + way: to_candidate_sum}

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = STEPS, batch: int = 128, seed: int = 0) -> None:
        """Minimise the cross-entropy with Adam on random batches of windows."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(len(windows), size=batch)
            rate = 0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, slope in self.gradients(windows[chosen], labels[chosen]).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.001 * (slope * slope - square[name])
                self.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The likeliest language of each text, and its probability."""
        known = list(map(has_letter, texts))
        encoded = [text.encode() for text, is_known in zip(texts, known, strict=True) if is_known]
        pooled = iter(self._pooled(encoded))
        languages, scores = [], []
        for is_known in known:
            chances = next(pooled) if is_known else None
            languages.append(self.languages[int(chances.argmax())] if is_known else UNKNOWN)
            scores.append(float(chances.max()) if is_known else 0.0)
        return languages, scores

    def _pooled(self, texts: list[bytes]) -> np.ndarray:
        """Mean language probabilities over all positions of each text."""
        sums = np.zeros((len(texts), len(self.languages)))
        if not texts:
            return sums
        windows = np.concatenate([byte_windows(text) for text in texts])
        owners = np.repeat(np.arange(len(texts)), [-(-len(text) // WINDOW) for text in texts])
        for start in range(0, len(windows), WINDOWS_AT_ONCE):
            some = windows[start : start + WINDOWS_AT_ONCE]
            codes = np.ascontiguousarray(some.T)
            chances = self.probabilities(self.hidden(codes))
            chances *= (codes != 0)[:, None, :]
            chances = chances.sum(axis=0).T
            np.add.at(sums, owners[start : start + WINDOWS_AT_ONCE], chances)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-30)


def train_network(sample: Iterable[tuple[str, str]], steps: int = STEPS) -> ByteGru | None:
    """A network trained on pairs of text and language, or None without any."""
    sample = [(text.encode(), label) for text, label in sample if has_letter(text)]
    if not sample:
        return None
    languages = sorted({label for _, label in sample})
    rng = np.random.default_rng(0)
    blocks = [rng.permutation(byte_windows(text))[:TRAINING_WINDOWS] for text, _ in sample]
    labels = np.repeat([languages.index(label) for _, label in sample], [len(block) for block in blocks])
    network = ByteGru(languages)
    network.train(np.concatenate(blocks), labels, steps)
    return network


def identify_languages(docs: DataFrame, network: ByteGru | None) -> DataFrame:
    """``docs`` (with a column text) with lang_pred and score."""

    def start():
        if network is None:
            return lambda texts: ([UNKNOWN] * len(texts), [0.0] * len(texts))
        return network.predict

    return with_results(docs, "text", start, "lang_pred string, score double")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, by a network that a quarter of them are held out from."""
    docs = read_table(spark, base_dir, "documents", "doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    labelled = docs.where("NOT held_out AND lang IS NOT NULL AND text IS NOT NULL")
    sample = sampled_rows(labelled, TRAINING_ROWS, "lang").select("text", "lang").collect()
    network = train_network((row.text, row.lang) for row in sample)
    results = identify_languages(docs.select("doc_id", "held_out", "text"), network)
    return results.select("doc_id", "held_out", "lang_pred", "score")
