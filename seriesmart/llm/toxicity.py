"""Toxicity by compression distance.

Two Zstandard dictionaries are trained, one on what marks toxic text and one on ordinary text. Every
word of a document is a window that both compress; a window that the toxic dictionary makes much
shorter than the ordinary one is a hit. Scripts written without spaces, such as Chinese or Thai, are
cut into overlapping windows of a few characters instead. How many hits make a document toxic is
calibrated on the training texts. No word list is given: the dictionaries hold whatever the labelled
texts teach.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.labelled import fold, training_texts
from seriesmart.sources import read_table

FRAME = b"\n<window>"
"""Opens every window and closes both dictionaries, so that a window always has a first match."""

SAVINGS = (0.6, 0.7)
"""Bytes saved per byte of the word, at which a window counts as a weak or a strong hit."""

PARSERS = (zstandard.STRATEGY_GREEDY, zstandard.STRATEGY_BTULTRA2)
"""Each window is compressed by a quick parser and, where that saves much, by a thorough one: their
lengths err on different words, and the mean of both savings counts."""

UNSPACED = {
    2: r"\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\u30FC\uFF70",
    3: r"\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tai_Tham}\p{New_Tai_Lue}\p{Tai_Le}\p{Tai_Viet}\p{Javanese}\p{Balinese}",
}
"""Scripts that put no spaces between words, by the characters of a window: about a short word of theirs."""

_LETTERS = bytes(b if chr(b).isalnum() and b < 128 else 32 for b in range(256))
_WORD = regex.compile(r"[\p{L}\p{M}\p{N}\u200C\u200D]+")
_UNSPACED = regex.compile("[" + "".join(UNSPACED.values()) + "]")
_SCRIPTS = regex.compile("|".join(f"([{scripts}]+)" for scripts in UNSPACED.values()) + f"|[^{''.join(UNSPACED.values())}]+")


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries and the calibration: weights for the hit features, the bias last."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _words(text: str) -> list[bytes]:
    """The windows of a text: its lower-cased words, whatever punctuation parts them."""
    if text.isascii():
        return text.encode().lower().translate(_LETTERS).split()
    words = _WORD.findall(text.lower().replace("\u00AD", ""))
    if _UNSPACED.search(text):
        words = [window for word in words for window in _windows(word)]
    return [word.encode() for word in words]


def _windows(word: str) -> Iterator[str]:
    """The word itself, or every window of its parts in scripts without spaces."""
    for part in _SCRIPTS.finditer(word):
        run = part.group()
        size = list(UNSPACED)[part.lastindex - 1] if part.lastindex else len(run)
        for start in range(max(1, len(run) - size + 1)):
            yield run[start : start + size]


def _dictionary(words: list[bytes], size: int) -> bytes:
    """The most frequent words, the commonest last, where matches are cheapest."""
    kept, used = [], 0
    for word in words:
        used += len(word) + 1
        if used > size:
            break
        kept.append(word)
    return b" " + b" ".join(reversed(kept)) + b" " + FRAME


def _compressor(dictionary: bytes, parser: int) -> Callable[[bytes], bytes]:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=16, chain_log=15, hash_log=15, search_log=8, min_match=5, target_length=64,
        strategy=parser, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=parameters).compress


class _Hits:
    """Hit features of texts; remembers the savings of up to `memory` words, as most words recur."""

    def __init__(self, toxic: bytes, ordinary: bytes, memory: int = 200_000):
        self._pairs = [(_compressor(toxic, parser), _compressor(ordinary, parser)) for parser in PARSERS]
        self._memory, self._seen = memory, {}

    def saving(self, word: bytes) -> float:
        """Share of the word's bytes that the toxic dictionary saves over the ordinary one. The word
        stands three times in its window, which keeps short words from being stored uncompressed."""
        known = self._seen.get(word)
        if known is None:
            window = (FRAME + b" " + word + b" ") * 3
            known = 0.0
            for toxic, ordinary in self._pairs:
                saved = (len(ordinary(window)) - len(toxic(window))) / len(word)
                known += saved / len(PARSERS)
                if saved < SAVINGS[0]:
                    break
            if len(self._seen) >= self._memory:
                self._seen.clear()
            self._seen[word] = known
        return known

    def features(self, text: str) -> list[float]:
        words = Counter(_words(text))
        savings = [(self.saving(word), count) for word, count in words.items()]
        row = []
        for least in SAVINGS:
            hits = sum(count for saving, count in savings if saving >= least)
            row += [np.log1p(hits), min(1.0, 20 * hits / max(1, words.total()))]
        return row


def train(toxic: list[str], ordinary: list[str], dictionary_bytes: int = 4096) -> ToxicityModel:
    """Train the dictionaries and the calibration on labelled texts.

    The toxic dictionary is trained on the windows of toxic texts that are typical of them: found in at
    least 0.5% of the toxic texts and ten times likelier there than in ordinary ones. With no toxic or
    no ordinary text there is nothing to tell apart, and every text scores the share of toxic texts.
    """
    share = (len(toxic) + 0.5) / (len(toxic) + len(ordinary) + 1)
    if not toxic or not ordinary:
        return ToxicityModel(FRAME, FRAME, (0.0,) * (2 * len(SAVINGS)) + (float(np.log(share / (1 - share))),))
    in_toxic = Counter(word for text in toxic for word in set(_words(text)))
    in_ordinary = Counter(word for text in ordinary for word in set(_words(text)))

    def odds(word: bytes) -> float:
        return (in_toxic[word] + 0.5) / len(toxic) / ((in_ordinary[word] + 0.5) / len(ordinary))

    least = max(2, 0.005 * len(toxic))
    typical = [word for word in _by_count(in_toxic) if in_toxic[word] >= least and odds(word) >= 10]
    usual = [word for word in _by_count(in_ordinary) if odds(word) < 2]
    model = ToxicityModel(_dictionary(typical, dictionary_bytes), _dictionary(usual, dictionary_bytes), ())
    hits = _Hits(model.toxic, model.ordinary)
    rows = np.array([hits.features(text) + [1.0] for text in toxic + ordinary])
    return ToxicityModel(model.toxic, model.ordinary, _calibrate(rows, len(toxic)))


def _by_count(counts: Counter) -> list[bytes]:
    return sorted(counts, key=lambda word: (-counts[word], word))


def _calibrate(rows: np.ndarray, ones: int, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton steps; the first `ones` rows are toxic. Ordinary text weighs four
    times as much as toxic text, whatever the sample holds, as most text is ordinary."""
    target = np.arange(len(rows)) < ones
    weight = np.where(target, 0.2 / ones, 0.8 / (len(rows) - ones)) * len(rows)
    beta = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        gradient = rows.T @ (weight * (p - target)) + ridge * beta
        hessian = (rows * (weight * p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(beta))
        step = np.linalg.solve(hessian, gradient)
        beta -= step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
    return tuple(float(b) for b in beta)


def with_toxicity(documents: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic; null counts as an empty text."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hits = _Hits(model.toxic, model.ordinary)
        weights = np.array(model.weights)
        for texts in batches:
            logits = [weights @ (hits.features(text or "") + [1.0]) for text in texts]
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(logits, dtype=float), -30, 30))))

    return documents.withColumn(column, score(F.col("text")))


def train_on_labels(
    documents: DataFrame, labels: DataFrame, per_class: int = 2000, max_chars: int = 20_000
) -> ToxicityModel:
    """Train on a bounded sample of the rows of `labels` whose `toxic` is 1 or 0."""
    return train(*training_texts(documents, labels, "toxic", per_class, max_chars))


def toxicity_scores_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from four of five folds of the labels."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    model = train_on_labels(documents, labels.where(fold(F.col("doc_id"), 5) != 0))
    return with_toxicity(documents.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
