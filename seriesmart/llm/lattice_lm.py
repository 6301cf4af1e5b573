"""Text probabilities from a subword lattice.

A word's probability is the sum over all ways to cut it into pieces of an existing vocabulary, found
by a forward recursion in log space. The pieces' scores are relative frequencies in the words of the
training texts. Words seen in training are pieces of their own, discounted so that unseen words get their share:
the probabilities of all possible words, with the end of a text, add up to one.

Texts are of different kinds, such as languages, with words of their own. A text's probability is the sum over
the kinds: how common the kind is in training, times the probability of the text's words in that kind. The
kind of a text is read in training only, never when it is scored.

Word counts stay distributed. Only the scores of the most frequent words are broadcast, up to a fixed
number; all others reach their documents through a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.labelled import fold
from seriesmart.llm.storage import written
from seriesmart.llm.url_filter import LOWER, UPPER
from seriesmart.sources import read_table

FREQUENT_WORDS = 250_000
"""Words, at most, whose scores are broadcast: some 40 MB. The rest are joined."""

KINDS = 8
"""Kinds of text, the commonest, whose word frequencies are kept in columns. Those of all others are kept in rows."""

GENERAL_SHARE = 0.1
"""Part of a kind's probability that goes by the general word frequencies, for words new to that kind."""

START = "▁"
"""Marks the pieces that begin a word."""


def spoken_words(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """One row for each `word` of the texts: runs of characters other than ASCII white space, with A-Z lower-cased."""
    cut = documents.select(*columns, F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    # lower() is much faster than translate(), and the same for ASCII words.
    ascii_only = F.octet_length("word") == F.char_length("word")
    return cut.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER)))


def _load(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


def piece_counts(counted: DataFrame, model: bytes) -> dict[int, int]:
    """In how many distinct words the vocabulary's own segmentation uses each piece.

    The pieces mostly serve words that training never saw, and those resemble the many rare words, not
    the few frequent ones. `counted` holds each `word` once; the result has one entry a piece at most.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, total = _load(model), Counter()
        for frame in batches:
            for pieces in vocabulary.encode(frame["word"].tolist(), num_threads=1):
                total.update(pieces)
        yield pd.DataFrame({"piece": list(total), "seen": list(total.values())}, dtype="int64")

    rows = counted.select("word").mapInPandas(count, "piece long, seen long").groupBy("piece").agg(F.sum("seen"))
    return {row[0]: row[1] for row in rows.collect()}


@dataclass(frozen=True)
class Lattice:
    """Log probabilities of the pieces that begin a word and of those that continue one."""

    first: dict[bytes, float]
    following: dict[bytes, float]
    stop: float
    longest: int

    @staticmethod
    def from_counts(model: bytes, counts: dict[int, int], smoothing: float = 0.01) -> Lattice:
        """Every single byte can follow, so that no word is impossible."""
        vocabulary = _load(model)
        first, following = Counter({b"": smoothing}), Counter({bytes([b]): smoothing for b in range(256)})
        for piece in range(vocabulary.get_piece_size()):
            if vocabulary.is_control(piece) or vocabulary.is_unknown(piece):
                continue
            text = vocabulary.id_to_piece(piece)
            if vocabulary.is_byte(piece):
                following[bytes([int(text[3:5], 16)])] += counts.get(piece, 0)
            elif START not in text[1:]:
                start = text.startswith(START)
                (first if start else following)[text.removeprefix(START).encode()] += counts.get(piece, 0) + smoothing
        stop = (first.total() + 1) / (first.total() + following.total() + 2)
        return Lattice(
            {piece: math.log(n / first.total()) for piece, n in first.items()},
            {piece: math.log(n / following.total() * (1 - stop)) for piece, n in following.items()},
            math.log(stop), max(map(len, [*first, *following])),
        )

    def log_probability(self, word: str) -> float:
        """Natural logarithm of the word's probability, summed over all segmentations."""
        data = word.encode("utf-8", "replace")
        reached = [self.first.get(b"", -math.inf)]
        for end in range(1, len(data) + 1):
            ways = []
            if end <= self.longest and (whole := self.first.get(data[:end])) is not None:
                ways.append(whole)
            for start in range(max(0, end - self.longest), end):
                if (piece := self.following.get(data[start:end])) is not None:
                    ways.append(reached[start] + piece)
            top = max(ways)
            reached.append(top + math.log(sum(math.exp(way - top) for way in ways)) if len(ways) > 1 else top)
        return reached[-1] + self.stop


def _log10_sum(terms: list[Column]) -> Column:
    """log10 of a sum whose terms are given as logarithms; exp() of a long text's logarithm alone would be zero."""
    if len(terms) == 1:
        return terms[0]
    top = F.greatest(*terms)
    return top + F.log10(sum((F.pow(F.lit(10.0), term - top) for term in terms), F.lit(0.0)))


@dataclass(frozen=True)
class RowKinds:
    """The kinds of text beyond the commonest: `gains` has a row for each word and kind that has it.

    All values are logarithms to base 10. `gain` is what a kind adds to the score that a word new to it has. `prior`
    and `end` are the kind's own and what it adds to the general score of a text's end; `ends` lists them by kind.
    """

    gains: DataFrame
    ends: list[tuple[float, float]]


@dataclass(frozen=True)
class Scores:
    """What training found: `words` has a row for each word, `end` the same values for the end of a text.

    The values are known, base and one logarithm to base 10 for general texts and for each of the commonest
    kinds, whose own are in `priors`. `others` holds the other kinds, if there are any.
    """

    words: DataFrame
    end: dict[str, float]
    priors: list[float]
    train_tokens: int
    others: RowKinds | None

    @property
    def columns(self) -> list[str]:
        return ["known", "base", *(f"score_{k}" for k in range(len(self.priors)))]


def word_scores(documents: DataFrame, training: Column, model: bytes, kind: Column) -> Scores:
    """Scores of every word of the documents, learnt from the rows where `training` holds.

    With c occurrences of a token among N, V of them distinct, base is the logarithm to base 10 of
    (c + 0.1) / (N + 0.1 (V + 1)). The end of a text is a token too. The first kind of text stands for all.
    """
    kind = F.coalesce(kind.cast("string"), F.lit(""))
    sizes = documents.where(training).groupBy(kind.alias("kind")).count().orderBy(F.desc("count"), "kind").collect()
    ends = sum(row["count"] for row in sizes)
    kinds = sizes[:KINDS]
    seen_in = [f"seen_{k}" for k in range(1, len(kinds) + 1)]
    numbered = F.coalesce(*(F.when(kind == row["kind"], k) for k, row in enumerate(kinds, 1)), F.lit(0))
    counted = written(
        spoken_words(documents, F.when(training, numbered).alias("kind"))
        .groupBy("word")
        .agg(
            F.count("kind").alias("seen"), F.count("*").alias("uses"),
            *(F.count_if(F.col("kind") == k).alias(name) for k, name in enumerate(seen_in, 1)),
        )
    )
    totals = counted.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ["seen", *seen_in]),
        F.count_if(F.col("seen") > 0).alias("distinct"),
        F.count_if(F.col("seen") == 1).alias("once"), F.count_if(F.col("seen") == 2).alias("twice"),
    ).first()
    tokens, distinct = totals["seen"] + ends, totals["distinct"] + (ends > 0)
    discount = min(0.95, max(0.05, totals["once"] / max(1, totals["once"] + 2 * totals["twice"])))
    unseen = discount * distinct / tokens if tokens else 0.5
    lattice = Lattice.from_counts(model, piece_counts(counted.where("seen > 0"), model))

    @F.pandas_udf("double")
    def spelt(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series([lattice.log_probability(word) for word in column], dtype=float) / math.log(10)

    def base(seen: Column) -> Column:
        return F.log10((seen + 0.1) / (tokens + 0.1 * (distinct + 1)))

    def among(kind_seen: Column, k: int) -> Column:
        """A kind's own frequency of a token, beside its general score."""
        size = totals[seen_in[k]] + kinds[k]["count"]
        general = F.col("score_0") + math.log10(GENERAL_SHARE)
        own = F.log10(kind_seen * ((1 - GENERAL_SHARE) / size))
        return F.when(kind_seen > 0, _log10_sum([general, own])).otherwise(general)

    of_pieces = F.col("_pieces") + math.log10(unseen)
    of_word = F.log10((F.col("seen") - discount) / max(1, tokens))
    scored = written(
        counted.withColumn("_pieces", spelt("word"))
        .withColumn("score_0", F.when(F.col("seen") > 0, _log10_sum([of_pieces, of_word])).otherwise(of_pieces))
        .select(
            "word", "uses", (F.col("seen") > 0).cast("long").alias("known"), base(F.col("seen")).alias("base"), "score_0",
            *(among(F.col(name), k).alias(f"score_{k + 1}") for k, name in enumerate(seen_in)),
        )
    )
    end = {
        "known": int(ends > 0), "base": math.log10((ends + 0.1) / (tokens + 0.1 * (distinct + 1))),
        "score_0": math.log10((ends - discount) / tokens if ends else 0.5),
    }
    for k, row in enumerate(kinds):
        own = (1 - GENERAL_SHARE) * row["count"] / (totals[seen_in[k]] + row["count"])
        end[f"score_{k + 1}"] = math.log10(own + GENERAL_SHARE * 10 ** end["score_0"])
    priors = [math.log10((size + 1) / (ends + len(sizes) + 1)) for size in [0, *(row["count"] for row in sizes)]]
    others = None
    if len(sizes) > len(kinds):
        rest = documents.where(training).where(~kind.isin([row["kind"] for row in kinds]))
        own_priors = {row["kind"]: (row["count"], prior) for row, prior in zip(sizes, priors[1:], strict=True)}
        others = _row_kinds(rest, kind, dict(list(own_priors.items())[KINDS:]), scored, end["score_0"])
    return Scores(scored, end, priors[: len(kinds) + 1], tokens, others)


def _row_kinds(
    documents: DataFrame, kind: Column, kinds: dict[str, tuple[int, float]], scored: DataFrame, end: float
) -> RowKinds:
    """Count the words of the documents by kind. `kinds` has each one's texts and prior, `end` is the general score."""
    counted = written(spoken_words(documents, kind.alias("kind")).groupBy("word", "kind").agg(F.count("*").alias("seen")))
    words = dict(counted.groupBy("kind").agg(F.sum("seen")).collect())
    rows = []
    for name, (texts, prior) in kinds.items():
        size = texts + words.get(name, 0)
        own = (1 - GENERAL_SHARE) * texts / size
        rows.append((name, size, prior, math.log10(own / 10**end + GENERAL_SHARE)))
    sized = documents.sparkSession.createDataFrame(rows, "kind string, size long, prior double, end double")
    times_general = F.col("seen") * ((1 - GENERAL_SHARE) / GENERAL_SHARE) / F.col("size") / F.pow(F.lit(10.0), "score_0")
    gains = counted.join(F.broadcast(sized), "kind").join(scored.select("word", "score_0"), "word").select(
        "word", "kind", "prior", "end", F.log10(1 + times_general).alias("gain")
    )
    return RowKinds(written(gains), [row[2:] for row in rows])


def _gains_of_texts(documents: DataFrame, others: RowKinds) -> DataFrame:
    """doc_id, end and `gained` for each kind that has words of the text.

    10^gained is what these words add to the probability that the kind gives to a text of words new to it,
    as a multiple of the latter.
    """
    uses = spoken_words(documents, "doc_id").groupBy("doc_id", "word").agg(F.count("*").alias("uses"))
    gains = uses.join(others.gains, "word").groupBy("doc_id", "kind").agg(
        F.sum(F.col("uses") * F.col("gain")).alias("gain"), F.max("prior").alias("prior"), F.max("end").alias("end")
    )
    # log10(10^gain - 1), safe for any gain; null where it is too small to count.
    added = F.col("gain") + F.log10(1 - F.pow(F.lit(10.0), -F.col("gain")))
    return gains.select("doc_id", F.struct((F.col("prior") + added).alias("gained"), "end").alias("met"))


def _score_in_others(others: RowKinds) -> Column:
    """The other kinds' part of a text's probability, from its general score, its ends and what its words gain."""
    texts = F.col("n_ends")
    new = F.array(*(F.lit(prior) + end * texts for prior, end in others.ends))
    gained = F.filter(F.transform("met", lambda kind: kind["gained"] + kind["end"] * texts), lambda x: x.isNotNull())
    terms = F.concat(new, gained)
    top = F.array_max(terms)
    total = F.aggregate(terms, F.lit(0.0), lambda total, term: total + F.pow(F.lit(10.0), term - top))
    return F.col("score_0") + (F.col("n_tokens") - texts) * math.log10(GENERAL_SHARE) + top + F.log10(total)


def with_probabilities(documents: DataFrame, training: Column, model: bytes, kind: Column | None = None) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of each whole text.

    `kind` tells texts with different words apart, such as their language; null is a kind too. The scores
    cover the words and the end. A null text has just an end; rows that share a doc_id are added up.
    """
    found = word_scores(documents, training, model, F.lit("") if kind is None else kind)
    frequent = found.words.orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS)
    # One pass adds up a document's frequent words and counts each of its rare ones. The frequent words'
    # sum goes by a name that no word can have, different for each document to keep the join even.
    sum_name = F.concat(F.lit(" "), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    told = (
        spoken_words(documents, "doc_id").join(F.broadcast(frequent), "word", "left")
        .groupBy("doc_id", F.when(F.col("uses").isNull(), F.col("word")).otherwise(sum_name).alias("word"))
        .agg(F.count("*").alias("n_tokens"), *(F.sum(name).alias(name) for name in found.columns))
    )
    rare = found.words.select("word", *(F.col(name).alias(f"_{name}") for name in found.columns))
    spoken_sums = told.join(rare, "word", "left").select(
        "doc_id", "n_tokens",
        *(F.coalesce(F.col(f"_{name}") * F.col("n_tokens"), name).alias(name) for name in found.columns),
    )
    ends = documents.select(
        "doc_id", F.lit(1).cast("long").alias("n_tokens"), *(F.lit(found.end[name]).alias(name) for name in found.columns)
    )
    parts, totals = spoken_sums.unionByName(ends), [F.sum(name).alias(name) for name in ["n_tokens", *found.columns]]
    if found.others is not None:
        parts = spoken_sums.unionByName(ends.withColumn("n_ends", F.lit(1)), allowMissingColumns=True)
        parts = parts.unionByName(_gains_of_texts(documents, found.others), allowMissingColumns=True)
        totals += [F.sum("n_ends").alias("n_ends"), F.collect_list("met").alias("met")]
    sums = parts.groupBy("doc_id").agg(*totals)
    of_kinds = [F.col(f"score_{k}") + prior for k, prior in enumerate(found.priors)]
    if found.others is not None:
        of_kinds.append(_score_in_others(found.others))
    return sums.select(
        "doc_id", "n_tokens", F.col("known").cast("long").alias("n_known"),
        F.lit(found.train_tokens).cast("long").alias("train_tokens"), F.col("base").alias("base_score"),
        _log10_sum(of_kinds).alias("score"),
    )


def read_vocabulary(path: str | None = None) -> bytes:
    """A SentencePiece model file, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def text_probabilities_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning words and languages from nine of ten folds."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 10) == 0
    found = with_probabilities(documents, ~held_out, read_vocabulary(), F.col("lang"))
    return found.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
