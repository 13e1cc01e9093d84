"""Language identification by a small bidirectional gated recurrent network over the bytes of a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The answer for texts without any letter.
UNDETERMINED = "und"
#: Bytes that the network reads at a time; it starts afresh in both directions for each such window.
WINDOW = 128
#: Units of each direction.
HIDDEN = 12
#: Training reads about this many documents of each language, one window each, chosen by a hash of the id.
DOCUMENTS_PER_LANGUAGE = 800
#: Windows read together; more take more memory and no less time.
BATCH = 1024

Direction = dict[str, np.ndarray]


def _read(direction: Direction, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """States after each byte of ``steps`` (places by windows), and what learning needs if ``keep``.

    A gate says how much of each unit is replaced by a new value, which depends on the byte and, through
    the same gate, on the state before.  Both are piecewise linear.
    """
    hidden = HIDDEN
    state = np.zeros((hidden, steps.shape[1]), np.float32)
    states, kept = np.empty((len(steps), *state.shape), np.float32), []
    own = np.empty((2 * hidden, steps.shape[1]), np.float32)
    for t, codes in enumerate(steps):
        np.take(direction["bytes"], codes, axis=1, out=own, mode="clip")
        past = direction["state"] @ state
        gate = np.clip(own[:hidden] + past[:hidden], 0, 1)
        new = own[hidden:] + gate * past[hidden:]
        value = np.clip(new, -1, 1)
        if keep:
            kept.append((state, gate, new, value, past[hidden:]))
        state = np.add(state, gate * (value - state), out=states[t])
    return states, kept


def _learn(direction: Direction, steps: np.ndarray, kept: list[tuple[np.ndarray, ...]], wanted: np.ndarray) -> Direction:
    """Gradients by backpropagation through time, from those of the states (``wanted``)."""
    hidden, back = HIDDEN, np.zeros_like(wanted[0])
    inputs, weights = np.empty((len(steps), 2 * hidden, steps.shape[1]), np.float32), np.zeros_like(direction["state"])
    for t in range(len(steps) - 1, -1, -1):
        state, gate, new, value, past = kept[t]
        back = back + wanted[t]
        d_new = back * gate * (np.abs(new) < 1)
        d_gate = (back * (value - state) + d_new * past) * ((gate > 0) & (gate < 1))
        inputs[t, :hidden], inputs[t, hidden:] = d_gate, d_new
        d_past = np.concatenate([d_gate, d_new * gate])
        weights += d_past @ state.T
        back = back * (1 - gate) + direction["state"].T @ d_past
    flat = inputs.transpose(1, 0, 2).reshape(2 * hidden, -1)
    seen = np.zeros((flat.shape[1], 256), np.float32)
    seen[np.arange(len(seen)), steps.reshape(-1)] = 1
    return {"bytes": flat @ seen, "state": weights}


def _labels(model: dict, steps: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
    """Probabilities of each language at each byte (places, languages, windows)."""
    ahead, kept = _read(model["ahead"], steps, keep)
    behind, kept_behind = _read(model["behind"], steps[::-1], keep)
    both = np.concatenate([ahead, behind[::-1]], 1)
    logits = model["out"]["weights"] @ both + model["out"]["bias"]
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    return logits / logits.sum(1, keepdims=True), (both, kept, kept_behind)


def as_windows(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows (places by windows) from each begin, padded with spaces from its end on, and which places count."""
    places = begins[None, :] + np.arange(WINDOW)[:, None]
    inside = places < ends[None, :]
    return np.where(inside, data[np.minimum(places, len(data) - 1)], 32).astype(np.intp), inside


def train(texts: list[str], languages: list[str], epochs: int = 12, seed: int = 0) -> dict:
    """Fit the network to one window of each text: every byte shall name the text's language."""
    names = sorted(set(languages))
    random = np.random.default_rng(seed)
    draw = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)

    def direction() -> Direction:
        table = draw(2 * HIDDEN, 256, scale=0.3)
        table[:HIDDEN] += 0.4
        return {"bytes": table, "state": draw(2 * HIDDEN, HIDDEN, scale=0.2)}

    model = {"ahead": direction(), "behind": direction(), "out": {"weights": draw(len(names), 2 * HIDDEN, scale=0.2), "bias": np.zeros((len(names), 1), np.float32)}}
    coded = [text.encode()[:WINDOW] for text in texts]
    ends = np.cumsum([len(c) for c in coded])
    steps, inside = as_windows(np.frombuffer(b"".join(coded) + b" ", np.uint8), np.concatenate([[0], ends[:-1]]), ends)
    truth = np.searchsorted(names, languages)
    weights = {(part, name): value for part, own in model.items() for name, value in own.items()}
    moments = {key: (np.zeros_like(w), np.zeros_like(w)) for key, w in weights.items()}
    batch, step = 128, 0
    total = epochs * -(-len(coded) // batch)
    for _ in range(epochs):
        order = random.permutation(len(coded))
        for k in range(0, len(order), batch):
            some, step = order[k : k + batch], step + 1
            read, counted = steps[:, some], inside[:, some]
            found, (both, kept, kept_behind) = _labels(model, read, keep=True)
            found[:, truth[some], np.arange(len(some))] -= 1
            found *= (counted / max(1, counted.sum()))[:, None, :].astype(np.float32)
            wanted = model["out"]["weights"].T @ found
            out = {"weights": np.einsum("tcb,thb->ch", found, both, optimize=True), "bias": found.sum((0, 2))[:, None]}
            behind = _learn(model["behind"], read[::-1], kept_behind, wanted[::-1, HIDDEN:])
            gradients = {"ahead": _learn(model["ahead"], read, kept, wanted[:, :HIDDEN]), "behind": behind, "out": out}
            length = np.sqrt(sum(float((g * g).sum()) for own in gradients.values() for g in own.values()))
            rate = 0.02 * (1 - (step - 1) / total)
            for (part, name), w in weights.items():
                gradient = gradients[part][name] / max(1.0, length)
                mean, square = moments[part, name]
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model | {"names": names}


def predict(model: dict, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean probabilities of each language over all bytes of each text (texts by languages)."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins, sums = offsets[owner] + place * WINDOW, np.zeros((len(sizes), len(model["names"])))
    for k in range(0, len(owner), BATCH):
        some = slice(k, k + BATCH)
        steps, inside = as_windows(data, begins[some], offsets[owner[some] + 1])
        found, _ = _labels(model, steps)
        np.add.at(sums, owner[some], np.einsum("tcb,tb->bc", found, inside.astype(np.float32)))
    return sums / np.maximum(sizes, 1)[:, None]


def training_sample(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Part of about ``DOCUMENTS_PER_LANGUAGE`` texts of each language, from ``doc_id, text, lang``.

    The size of the sample doesn't grow with the table.  Each text gives one passage from a place that its id decides.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    # One number for each language, as the model has an output for each: few enough to filter by, without a join.
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return [], []
    chance = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 40)) / float(1 << 40)
    begin = F.pmod(F.xxhash64("doc_id", F.lit(6)), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    size = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("lang"))
    chosen = labelled.filter(chance * size < DOCUMENTS_PER_LANGUAGE)
    rows = chosen.select("doc_id", "lang", F.substring("text", begin, F.lit(WINDOW)).alias("part")).filter("part <> ''").collect()
    rows.sort(key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], r["part"]))
    return [r["part"] for r in rows], [r["lang"] for r in rows]


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, told by their id, from which nothing is learnt."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict:
    """A model of the languages in ``lang_col``, from documents that are not held out; without languages if none has one."""
    labelled = docs.filter(~held_out(F.col(id_col)))
    labelled = labelled.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    parts, languages = training_sample(labelled)
    return train(parts, languages) if parts else {"names": []}


def label_languages(docs: DataFrame, model: dict, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the language of each whole text and its score; existing columns of these names are replaced.

    The network labels every byte; the score is the mean probability of the language that has the most.  A
    text that is null or has no letter is ``und``, with score 1; so is every text, with score 0, if the model
    knows no language.  Only the text decides, so repeated rows get the same answer.
    """

    def label(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        names = np.array([*model["names"], UNDETERMINED], dtype=object)
        for column, letters in batches:
            texts = column.cast(pa.large_binary()).fill_null(b"")
            found, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if len(names) > 1 and len(texts):
                offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
                data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
                shares = predict(model, data, offsets - offsets[0])
                has_letter = letters.to_numpy(zero_copy_only=False).astype(bool)
                found = np.where(has_letter, shares.argmax(1), len(names) - 1)
                score = np.where(has_letter, np.minimum(shares.max(1), 1), 1.0)
            yield pa.StructArray.from_arrays([pa.array(names[found], pa.string()), pa.array(score)], ["lang", "score"])

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = F.arrow_udf(label, "struct<lang:string,score:double>")(F.col(text_col).cast("string"), has_letter)
    return docs.withColumn("_found", found).withColumns({lang_col: F.col("_found.lang"), score_col: F.col("_found.score")}).drop("_found")


def identify_languages(docs: DataFrame, model: dict | None = None, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per document: ``doc_id, held_out, lang_pred, score``, as ``label_languages`` gives them.

    Without a ``model``, one is trained on labelled documents that are not held out.  An empty table gives
    no rows.
    """
    model = learn_languages(docs, id_col, text_col, lang_col) if model is None else model
    texts = docs.select(F.col(id_col).alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), F.col(text_col).alias("text"))
    return label_languages(texts, model).select("doc_id", "held_out", "lang_pred", "score")
