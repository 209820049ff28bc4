"""Language identification with a recurrent network over bytes.

A small bidirectional gated recurrent network labels every byte of a text
with a distribution over languages; their mean over the whole text is the
document's. It is trained with numpy by backpropagation through time. Texts
are read in windows of fixed length, so that long and short ones fill the
same batches and a long text costs no more per byte than a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import slices, utf8

WINDOW = 48
HIDDEN = 8
#: Most documents of each language that are fetched for training.
SAMPLE_ROWS = 800
#: Windows that are labelled in one step.
STEP_WINDOWS = 4096
UNKNOWN = "und"
#: Share of held-out documents whose score may lie below the limit's starting point.
LOW_QUANTILE = 0.01
#: How far the limit lies below that quantile, as a share of the way to the score of a text that is like all languages.
MARGIN = 0.1
#: Stands for the places of a window behind the end of its text.
PAD = 256
_LETTER = regex.compile(r"\p{L}")


def _step(inputs: list[np.ndarray], state: np.ndarray, weights: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """One step of a gated recurrent unit with piecewise linear gates.

    ``inputs`` and ``weights`` are those of update gate, reset gate and
    candidate. Gives the new state and what training needs of the step.
    """
    update = np.clip(inputs[0] + state @ weights[0], 0, 1)
    reset = np.clip(inputs[1] + state @ weights[1], 0, 1)
    shown = reset * state
    candidate = np.clip(inputs[2] + shown @ weights[2], -1, 1)
    return state + update * (candidate - state), update, reset, shown, candidate


@dataclass
class LanguageModel:
    """Tables of each byte's input to the gates and recurrent weights, for both directions, and the output layer."""

    languages: list[str]
    tables: list[list[np.ndarray]]
    weights: list[list[np.ndarray]]
    out: np.ndarray
    bias: np.ndarray

    def states(self, windows: np.ndarray) -> np.ndarray:
        """State of both directions at each place: (place, window, 2 * HIDDEN)."""
        out = np.zeros((windows.shape[1], len(windows), 2 * HIDDEN), np.float32)
        columns = np.ascontiguousarray(windows.T)
        for side, places in ((0, range(len(columns))), (1, reversed(range(len(columns))))):
            state = np.zeros((len(windows), HIDDEN), np.float32)
            for t in places:
                inputs = [table.take(columns[t], 0) for table in self.tables[side]]
                state = _step(inputs, state, self.weights[side])[0]
                out[t, :, side * HIDDEN : (side + 1) * HIDDEN] = state
        return out

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language at each place of each window, summed over the window's places."""
        logits = self.states(windows) @ self.out + self.bias
        np.exp(logits - logits.max(2, keepdims=True), out=logits)
        logits /= logits.sum(2, keepdims=True)
        logits *= (windows.T != PAD)[:, :, None]
        return logits.sum(0)


def cut_windows(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows over all bytes of each text, the last of a text padded, and the text of each, some thousand at a time."""
    before = np.r_[0, np.cumsum(-(-np.diff(bounds) // WINDOW))]
    for first in range(0, int(before[-1]), STEP_WINDOWS):
        numbers = np.arange(first, min(first + STEP_WINDOWS, before[-1]))
        owner = np.searchsorted(before, numbers, "right") - 1
        places = (bounds[owner] + (numbers - before[owner]) * WINDOW)[:, None] + np.arange(WINDOW)
        windows = data[np.minimum(places, len(data) - 1)].astype(np.int32)
        windows[places >= bounds[owner + 1][:, None]] = PAD
        yield windows, owner


def train(texts: list[bytes], labels: list[str], steps: int = 400, batch: int = 192) -> LanguageModel:
    """Fit the network to every place of all windows of the texts.

    All windows are used once, and again until there were ``steps`` batches.
    """
    languages = sorted(set(labels))
    bounds = np.cumsum([0, *map(len, texts)])
    parts = [(windows.astype(np.uint16), owner) for windows, owner in cut_windows(np.frombuffer(b"".join(texts), np.uint8), bounds)]
    windows, owner = (np.concatenate(x) for x in zip(*parts))
    rng = np.random.default_rng(1)
    target = np.array([languages.index(x) for x in labels])[owner]
    short = rng.random(len(windows)) < 0.3  # short texts have to be told apart as well
    cut = rng.integers(6, WINDOW, len(windows))
    windows[short[:, None] & (np.arange(WINDOW) >= cut[:, None])] = PAD

    small = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
    model = LanguageModel(languages, [[small(PAD + 1, HIDDEN) + c for c in (0.3, 0.6, 0)] for _ in (0, 1)], [[small(HIDDEN, HIDDEN) for _ in range(3)] for _ in (0, 1)], small(2 * HIDDEN, len(languages)), np.zeros(len(languages), np.float32))
    parameters = [*model.tables[0], *model.tables[1], *model.weights[0], *model.weights[1], model.out, model.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    epochs = -(-steps * batch // len(windows))
    step, steps = 0, epochs * -(-len(windows) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            step += 1
            rows = order[at : at + batch]
            rate = 0.02 * (1 - 0.9 * step / steps)
            for p, g, (m, v) in zip(parameters, _gradients(model, windows[rows], target[rows]), moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-7)
    return model


def _gradients(model: LanguageModel, windows: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all places, by backpropagation through time."""
    columns, places = np.ascontiguousarray(windows.T), windows.shape[1]
    kept: list[list] = [[None] * places, [None] * places]
    states = np.zeros((places, len(windows), 2 * HIDDEN), np.float32)
    for side in (0, 1):
        state = np.zeros((len(windows), HIDDEN), np.float32)
        for t in range(places) if side == 0 else reversed(range(places)):
            new, *rest = _step([table.take(columns[t], 0) for table in model.tables[side]], state, model.weights[side])
            kept[side][t] = (state, *rest)
            states[t, :, side * HIDDEN : (side + 1) * HIDDEN] = state = new
    logits = states @ model.out + model.bias
    slope = np.exp(logits - logits.max(2, keepdims=True))
    slope /= slope.sum(2, keepdims=True)
    slope[:, np.arange(len(target)), target] -= 1
    used = (columns != PAD)[:, :, None]
    slope *= used / max(1, used.sum())
    flat = slope.reshape(-1, slope.shape[2])
    out, bias = states.reshape(-1, 2 * HIDDEN).T @ flat, flat.sum(0)
    into = slope @ model.out.T
    tables: list[np.ndarray] = []
    weights: list[np.ndarray] = []
    for side in (0, 1):
        table = [np.zeros_like(x) for x in model.tables[side]]
        weight = [np.zeros_like(x) for x in model.weights[side]]
        back = np.zeros((len(windows), HIDDEN), np.float32)
        for t in reversed(range(places)) if side == 0 else range(places):
            state, update, reset, shown, candidate = kept[side][t]
            back = back + into[t, :, side * HIDDEN : (side + 1) * HIDDEN]
            to_candidate = back * update * (np.abs(candidate) < 1)
            to_shown = to_candidate @ model.weights[side][2].T
            to_update = back * (candidate - state) * ((update > 0) & (update < 1))
            to_reset = to_shown * state * ((reset > 0) & (reset < 1))
            for k, (g, seen) in enumerate(((to_update, state), (to_reset, state), (to_candidate, shown))):
                weight[k] += seen.T @ g
                np.add.at(table[k], columns[t], g)
            back = back * (1 - update) + to_shown * reset + to_update @ model.weights[side][0].T + to_reset @ model.weights[side][1].T
        tables += table
        weights += weight
    return [*tables, *weights, out, bias]


def train_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on the whole texts of about ``sample_rows`` documents of each language in ``labelled`` (doc_id, text, lang).

    The documents are chosen by the hash of their id; only training reads a
    sample. None without labelled text.
    """
    known = labelled.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "text", "lang")
    counts = {row.lang: row["count"] for row in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_rows / n))])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1 << 20)) / (1 << 20)
    rows = known.where(draw < F.element_at(share, F.col("lang"))).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (str(r.doc_id), r.text))
    return train([r.text.encode() for r in rows], [r.lang for r in rows])


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: doc_id, ``lang_pred`` and ``score``, its mean probability over the whole text.

    A null or empty text and one without a letter are ``und`` with score 0,
    and so is everything without a model. One pass, without a shuffle;
    repeated rows give repeated results.
    """
    schema = T.StructType([docs.schema["doc_id"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1 << 19):
                data, bounds = utf8(part.column("text"))
                names, scores = [UNKNOWN] * part.num_rows, np.zeros(part.num_rows)
                if model:
                    sums = np.zeros((part.num_rows, len(model.languages)))
                    for windows, owner in cut_windows(data, bounds):
                        np.add.at(sums, owner, model.label(windows))
                    best = sums.argmax(1)
                    for i, text in enumerate(part.column("text")):
                        if text.is_valid and _LETTER.search(text.as_py()):
                            names[i], scores[i] = model.languages[best[i]], min(1.0, sums[i, best[i]] / (bounds[i + 1] - bounds[i]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(identify, schema)


def score_limits(held_out: DataFrame, model: LanguageModel | None) -> dict[str, float]:
    """The score that texts in each language reach, from labelled documents that the model hasn't learned.

    The score is never below one divided by the number of languages, so the
    limit is set between that and what the documents have. A model of a
    single language gives every text the same score, and has no limit.
    """
    if model is None or len(model.languages) < 2:
        return {}
    found = identify_language(held_out.where("lang IS NOT NULL"), model).where(F.col("lang_pred") != UNKNOWN)
    rows = found.groupBy("lang_pred").agg(F.percentile_approx("score", LOW_QUANTILE, 10_000).alias("low")).collect()
    return {row.lang_pred: row.low - MARGIN * (row.low - 1 / len(model.languages)) for row in rows}
