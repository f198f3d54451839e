"""Toxic spans by a linear-chain conditional random field.

The field has two states per word (toxic or not), hashed features of the word
and its beginnings, and state transitions.  It learns from labelled words and
scores every word of every document by its forward-backward marginal; a
document scores as its most toxic word, and runs of toxic words are its spans.

Labels come per document, so words are labelled first: in toxic documents, the
words whose form or beginning occurs in toxic documents far more often than
chance allows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.labelled import distinct_texts, held_out, training_rows
from cardpulse.llm.text import LETTERS, Words, map_text, words_by_chunk
from cardpulse.session import ship_package
from cardpulse.sources.tables import read_table

#: A word's features: its whole form and its first bytes.
BEGINNINGS = (None, 4, 5, 6)
BUCKETS = 2**20
#: Texts are worked through in blocks of so many words, all blocks at once.
BLOCK = 32
#: Score of a word that was never seen with toxic documents.
NEUTRAL = -8.0
SPANS = "array<struct<start: int, end: int>>"


def word_features(words: Words) -> np.ndarray:
    """Feature buckets of each word, one row per kind of feature."""
    return np.stack([
        ((words.hash(most) + np.uint64(kind * 0x51ED27)) % np.uint64(BUCKETS)).astype(np.int32)
        for kind, most in enumerate(BEGINNINGS)
    ])


def blocks(words: Words) -> tuple[np.ndarray, np.ndarray, int]:
    """Block and place in the block of each word, and the number of blocks."""
    place = np.arange(len(words.row)) - words.bounds[:-1][words.row]
    number = np.cumsum(place % BLOCK == 0) - 1
    return number, place % BLOCK, int(number[-1]) + 1 if len(number) else 0


def emissions(toxic: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Weight of both states per word; 1 where there is no word."""
    emit = np.stack([np.ones_like(toxic), np.exp(np.clip(toxic, -30, 30))], axis=-1)
    emit[~there] = 1.0
    return emit


def marginals(
    toxic: np.ndarray, there: np.ndarray, moves: np.ndarray, enter: np.ndarray | None = None, leave: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over blocks, laid out as (place, block).

    ``toxic`` is each word's score of state 1 (state 0 has 0) and ``moves`` the
    2 x 2 transition scores.  ``enter`` and ``leave`` are the messages from the
    words before and after each block, by default none.  Returns the marginal
    of state 1 per word and the expected number of each transition.
    """
    steps, many = toxic.shape
    emit, move = emissions(toxic, there), np.exp(moves)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[0] = emit[0] if enter is None else enter * emit[0]
    forward[0] /= forward[0].sum(1, keepdims=True)
    if leave is not None:
        backward[-1] = leave
    for t in range(1, steps):
        step = np.where(there[t][:, None], forward[t - 1] @ move, forward[t - 1]) * emit[t]
        forward[t] = step / step.sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        ahead = emit[t + 1] * backward[t + 1]
        step = np.where(there[t + 1][:, None], ahead @ move.T, backward[t + 1])
        backward[t] = step / step.sum(1, keepdims=True)
    both = forward * backward
    chance = both[..., 1] / both.sum(2)
    pairs = forward[:-1, :, :, None] * move * (emit[1:] * backward[1:])[:, :, None, :]
    pairs /= pairs.sum((2, 3), keepdims=True)
    return chance, pairs[there[1:]].sum(0)


def surroundings(moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages from before the first and after the last word of a text, as if endless
    neutral words lay around it, so that such words in front of a text change nothing."""
    neutral = np.exp(moves) * np.exp([0.0, NEUTRAL])
    before, after = np.ones(2), np.ones(2)
    for _ in range(100):
        before, after = before @ neutral, neutral @ after
        before, after = before / before.sum(), after / after.sum()
    return before, after


def messages(toxic: np.ndarray, there: np.ndarray, moves: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Messages into each block from the whole text around it.

    ``text`` is the text of each block, in order.  A block acts on a message as
    the product of its words' 2 x 2 matrices; products over ever longer runs of
    blocks, doubled in each step, give all messages of a text of any length.
    """
    many, emit, move = len(text), emissions(toxic, there), np.exp(moves)
    own = np.tile(np.eye(2), (many, 1, 1))
    # From after one word to after the next: move, then weigh by the word.
    for t in range(len(toxic)):
        step = (own @ move) * emit[t][:, None, :]
        own = np.where(there[t][:, None, None], step, own)
        own /= own.sum((1, 2), keepdims=True)
    up_to, onward = own.copy(), own.copy()
    longest, reach = int(np.bincount(text).max()), 1
    while reach < longest:
        same = np.flatnonzero(text[reach:] == text[:-reach])
        longer, further = up_to[same] @ up_to[same + reach], onward[same] @ onward[same + reach]
        up_to[same + reach] = longer / longer.sum((1, 2), keepdims=True)
        onward[same] = further / further.sum((1, 2), keepdims=True)
        reach *= 2
    before, after = surroundings(moves)
    enter, leave = np.tile(before, (many, 1)), np.tile(after, (many, 1))
    inner = np.flatnonzero(text[1:] == text[:-1])
    enter[inner + 1] = before @ up_to[inner]
    leave[inner] = onward[inner + 1] @ after
    return enter @ move, leave


@dataclass
class ToxicityModel:
    """Weights of word features and transitions."""

    weights: np.ndarray
    moves: np.ndarray

    def word_marginals(self, words: Words) -> np.ndarray:
        """Probability of the toxic state for each word."""
        number, place, many = blocks(words)
        if not many:
            return np.zeros(0)
        toxic = np.zeros((BLOCK, many))
        there = np.zeros((BLOCK, many), bool)
        toxic[place, number] = self.weights[word_features(words)].sum(0)
        there[place, number] = True
        around = messages(toxic, there, self.moves, words.row[place == 0])
        return marginals(toxic, there, self.moves, *around)[0][place, number]


def telling_words(row: np.ndarray, features: np.ndarray, toxic_doc: np.ndarray, doubt: float) -> np.ndarray:
    """Words with a feature whose documents are toxic more often than the share
    of toxic documents explains: the binomial tail, bounded by its Chernoff
    exponent, stays below ``doubt`` over all features."""
    present = np.unique(row)
    share = min(max(toxic_doc[present].mean(), 1e-6), 1 - 1e-6)
    toxic_word = np.zeros(len(row), bool)
    for kind in features:
        pairs = np.unique(row.astype(np.int64) * BUCKETS + kind)
        docs, bucket = pairs // BUCKETS, pairs % BUCKETS
        seen = np.bincount(bucket, minlength=BUCKETS)
        bad = np.bincount(bucket, toxic_doc[docs], minlength=BUCKETS)
        rate = np.clip(bad / np.maximum(seen, 1), 1e-9, 1 - 1e-9)
        excess = seen * (rate * np.log(rate / share) + (1 - rate) * np.log((1 - rate) / (1 - share)))
        telling = (rate > max(0.9, share)) & (excess > math.log((seen > 0).sum() / doubt))
        toxic_word |= telling[kind]
    return toxic_word & toxic_doc[row].astype(bool)


def label_words(row: np.ndarray, features: np.ndarray, toxic_doc: np.ndarray, doubt: float) -> np.ndarray:
    """Label the words of toxic documents that betray them.

    Documents explained by their words leave, which makes rarer words telling
    among the rest, until none are found.
    """
    toxic_word = np.zeros(len(row), bool)
    left = np.arange(len(row))
    while len(left) and toxic_doc[row[left]].any():
        found = left[telling_words(row[left], features[:, left], toxic_doc, doubt)]
        if not len(found):
            break
        toxic_word[found] = True
        explained = np.zeros(len(toxic_doc), bool)
        explained[row[found]] = True
        left = left[~explained[row[left]]]
    return toxic_word


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 2000, blocks_per_class: int = 6000,
    rounds: int = 20, doubt: float = 0.01,
) -> ToxicityModel:
    """Learn the field from at most ``per_class`` documents of each label and
    ``blocks_per_class`` blocks of words with and without toxic words.

    One task learns from this bounded sample; the driver gets the weights only.
    Without labelled documents of both kinds every word gets probability near 0.
    """
    def learn(sample: pd.DataFrame) -> pd.DataFrame:
        model = learn_field(distinct_texts(sample), blocks_per_class, rounds, doubt)
        return pd.DataFrame({"weights": [model.weights.astype(np.float32).tobytes()], "moves": [model.moves.tobytes()]})

    ship_package(docs.sparkSession)
    sample = training_rows(docs, labels, "toxic", per_class)
    learnt = sample.groupBy().applyInPandas(learn, "weights binary, moves binary").first()
    if learnt is None:
        return ToxicityModel(np.full(BUCKETS, NEUTRAL / len(BEGINNINGS), np.float32), np.zeros((2, 2)))
    return ToxicityModel(np.frombuffer(learnt.weights, np.float32), np.frombuffer(learnt.moves).reshape(2, 2))


def learn_field(sample: pd.DataFrame, blocks_per_class: int, rounds: int, doubt: float) -> ToxicityModel:
    """Fit the field to texts with a 0/1 label."""
    weights, moves = np.zeros(BUCKETS), np.zeros((2, 2))
    weights_of_rest = NEUTRAL / len(BEGINNINGS)
    toxic_doc = sample["label"].to_numpy(float)
    if not 0 < toxic_doc.sum() < len(sample):
        return ToxicityModel(weights + weights_of_rest, moves)

    found, many = [], 0
    for first, words in words_by_chunk(pa.array(sample["text"], pa.string()), LETTERS):
        number, place, more = blocks(words)
        found.append((first + words.row, word_features(words), many + number, place))
        many += more
    row, features, number, place = (np.concatenate(x, axis=-1) for x in zip(*found))
    del found
    truth = label_words(row, features, toxic_doc, doubt)
    with_toxic = np.bincount(number, truth, minlength=many) > 0
    rng = np.random.default_rng(0)
    chosen = np.concatenate([
        rng.permutation(np.flatnonzero(with_toxic == kind))[:blocks_per_class] for kind in (False, True)
    ])
    position = np.full(many, -1)
    position[chosen] = np.arange(len(chosen))
    use = position[number] >= 0
    at = place[use], position[number][use]
    features, truth = features[:, use], truth[use].astype(float)
    there = np.zeros((BLOCK, len(chosen)), bool)
    there[at] = True
    state = np.zeros((BLOCK, len(chosen)), int)
    state[at] = truth
    follows = there[1:]
    seen_moves = np.array([
        [(follows & (state[:-1] == a) & (state[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)
    ], float)

    # Ascent on the log-likelihood with a step per weight (Adagrad).
    weights += weights_of_rest
    power, move_power = np.full(BUCKETS, 1e-3), np.full((2, 2), 1e-3)
    toxic = np.zeros((BLOCK, len(chosen)))
    for _ in range(rounds):
        toxic[at] = weights[features].sum(0)
        before, after = surroundings(moves)
        enter, leave = np.tile(before @ np.exp(moves), (len(chosen), 1)), np.tile(after, (len(chosen), 1))
        chance, expected_moves = marginals(toxic, there, moves, enter, leave)
        error = truth - chance[at]
        slope = sum(np.bincount(kind, error, minlength=BUCKETS) for kind in features)
        power += slope**2
        weights += 0.7 * slope / np.sqrt(power)
        slope = seen_moves - expected_moves
        move_power += slope**2
        moves = moves + 0.1 * slope / np.sqrt(move_power)
    return ToxicityModel(weights.astype(np.float32), moves)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` to documents.

    The score is the greatest marginal of any word.  Spans are runs of words at
    or above ``threshold``, as code point offsets into ``text``.  Null, empty
    and wordless texts score 0 and have no spans; each row is scored by itself,
    so repeated rows and null ids need no care.
    """
    ship_package(docs.sparkSession)

    def compute(texts: pa.Array) -> list:
        words = Words(texts, LETTERS)
        chance = model.word_marginals(words)
        score = np.zeros(len(texts))
        np.maximum.at(score, words.row, chance)
        spans: list[list[dict]] = [[] for _ in range(len(texts))]
        hits = np.flatnonzero(chance >= threshold)
        if len(hits):
            point = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
            breaks = np.flatnonzero((np.diff(hits) > 1) | (np.diff(words.row[hits]) > 0)) + 1
            for run in np.split(hits, breaks):
                row = words.row[run[0]]
                origin = point[words.offsets[row]]
                spans[row].append({
                    "start": int(point[words.start[run[0]]] - origin),
                    "end": int(point[words.end[run[-1]]] - origin),
                })
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(score), pa.array(spans, kind)]

    return map_text(docs, f"toxicity double, toxic_spans {SPANS}", compute)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with its spans and whether its label was
    held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans",
    )
