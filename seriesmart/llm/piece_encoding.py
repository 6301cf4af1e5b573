"""Encoding texts into the pieces of a byte-pair SentencePiece model, and decoding them.

Merging pairs one by one is not needed to know the result. The pieces of a text's beginning are a
beginning of the text's own pieces for all but the last of them, so every prefix has exactly one piece
that its encoding ends with. These last pieces fill a table from left to right: an automaton names the
pieces that end at a character, and the one that merging would leave apart from the last piece of what
precedes it is right. Read from the end, the table gives the ids. Its cost grows with the text's length alone.

Two neighbours stay apart if no merge across their border would have come first. That is found by taking
both apart again, the later merge first, and looking for a piece that joins the parts at the border.

Words repeat, and no piece continues over the space before a word, so each task keeps the ids of the words
it has met.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.sources import read_table

SPACE = "▁"
"""What a space is in a piece."""

KEPT_WORDS = 400_000
"""Words, and pairs of pieces, that a task remembers before it starts afresh."""

KEPT_LENGTH = 48
"""Longer words are encoded each time, so that the memory they take is bounded."""

_PARTS = re.compile(" +[^ ]*")


class Pieces(NamedTuple):
    """A model's vocabulary: the pieces in order of their ids, their scores, and which ids mean what."""

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    control_ids: tuple[int, ...]
    end_id: int


def read_pieces(path: str) -> Pieces:
    """The vocabulary of a byte-pair model file with byte fallback."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    return Pieces(
        tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)),
        tuple(i for i in ids if model.is_byte(i)), tuple(i for i in ids if model.is_control(i) or model.is_unknown(i)),
        model.eos_id(),
    )


class PieceEncoder:
    """Encodes and decodes texts exactly as the model's own library does."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.end_id = pieces.texts, pieces.end_id
        self._bytes = pieces.byte_ids
        special = {*pieces.byte_ids, *pieces.control_ids}
        plain = {text: i for i, text in enumerate(pieces.texts) if i not in special}
        # Runs of spaces share the lowest score, so they merge last and from the left.
        self._runs = {len(text): i for text, i in plain.items() if not text.strip(SPACE)}
        words = {text: i for text, i in plain.items() if len(text) == 1 or text.strip(SPACE)}
        merged = sorted((i for text, i in words.items() if len(text) > 1), key=lambda i: -pieces.scores[i])
        scores = [pieces.scores[i] for i in merged]
        if any(a <= b for a, b in zip(scores, scores[1:])) or any(SPACE in self.pieces[i][1:] for i in merged):
            raise ValueError("pieces must have scores of their own and hold a space only at their start")
        if any(pieces.scores[i] >= scores[-1] for length, i in self._runs.items() if length > 1):
            raise ValueError("runs of spaces must have the lowest score")
        self._ids = words
        self._turn = dict.fromkeys(words.values(), -1) | {i: turn for turn, i in enumerate(merged)}
        self._halves: dict[int, tuple[int, int]] = {}
        for i in merged:
            self._halves[i] = self._last_merge(i)
        self._automaton = ahocorasick.Automaton()
        for text, i in words.items():
            if self._turn[i] < 0 or self._halves[i] is not None:
                self._automaton.add_word(text, (i, len(text)))
        self._automaton.make_automaton()
        surfaces = [text.replace(SPACE, " ").encode() for text in self.pieces]
        for value, i in enumerate(pieces.byte_ids):
            surfaces[i] = bytes([value])
        for i in pieces.control_ids:
            surfaces[i] = b""
        self._surfaces = surfaces
        self._apart: dict[int, bool] = {}
        self._words: dict[str, tuple[int, ...]] = {}

    def _last_merge(self, piece: int) -> tuple[int, int] | None:
        """The two pieces whose merge makes this one; None if others always come before it."""
        text, turn = self.pieces[piece], self._turn[piece]
        for at in range(1, len(text)):
            left, right = self._ids.get(text[:at]), self._ids.get(text[at:])
            if left is None or right is None or max(self._turn[left], self._turn[right]) >= turn:
                continue
            whole = all(self._turn[half] < 0 or self._halves[half] for half in (left, right))
            if whole and self._stay_apart(left, right, turn):
                return left, right
        return None

    def _stay_apart(self, left: int, right: int, before: int) -> bool:
        """Whether no merge that comes before the given turn joins text of the two neighbours."""
        left_until = right_until = before
        while True:
            joined = self._ids.get(self.pieces[left] + self.pieces[right])
            # Of equal merges the one further left comes first.
            if joined is not None and self._turn[joined] < left_until and self._turn[joined] <= right_until:
                return False
            if self._turn[left] > self._turn[right]:
                left_until, left = self._turn[left], self._halves[left][1]
            elif self._turn[right] >= 0:
                right_until, right = self._turn[right], self._halves[right][0]
            else:
                return True

    def _encode_word(self, word: str) -> list[int]:
        last, apart, never, size = [-1] * (len(word) + 1), self._apart, len(self._turn), len(self.pieces)
        for end, (piece, length) in self._automaton.iter(word):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - length]
            if before >= 0:
                pair = before * size + piece
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self._stay_apart(before, piece, never)
                if not fits:
                    continue
            last[end] = piece
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece >= 0:
                ids.append(piece)
                end -= len(self.pieces[piece])
            else:  # a character without a piece becomes its bytes
                end -= 1
                ids.extend(self._bytes[value] for value in reversed(word[end].encode("utf-8", "replace")))
        ids.reverse()
        return ids

    def _encode_run(self, spaces: int) -> list[int]:
        lengths: list[int] = []
        for _ in range(spaces):
            lengths.append(1)
            while len(lengths) > 1 and lengths[-2] + lengths[-1] in self._runs:
                lengths.append(lengths.pop() + lengths.pop())
        return [self._runs[length] for length in lengths]

    def _encode_part(self, part: str) -> tuple[int, ...]:
        """The ids of a word and the spaces before it, the first of which is left out of `part`."""
        word = part.lstrip(" ")
        spaces = 1 + len(part) - len(word)
        if not word:
            return tuple(self._encode_run(spaces))
        ids = self._encode_word(SPACE + word)
        if spaces > 1:
            alone = ids[0] == self._runs[1]
            ids[: int(alone)] = self._encode_run(spaces - 1 + alone)
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin or end."""
        if not text:
            return []
        if len(self._words) > KEPT_WORDS:
            self._words.clear()
        if len(self._apart) > 4 * KEPT_WORDS:
            self._apart.clear()
        text = " " + text.replace(SPACE, " ")
        if "  " in text or text[-1] == " ":
            parts = [part[1:] for part in _PARTS.findall(text)]
        else:
            parts = text[1:].split(" ")
        known = self._words
        new = set(parts).difference(known)
        for part in new:
            known[part] = self._encode_part(part)
        ids = list(chain.from_iterable(map(known.__getitem__, parts)))
        for part in new:
            if len(part) > KEPT_LENGTH:
                del known[part]
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are no text become replacement characters."""
        text = b"".join(map(self._surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text.removeprefix(" ")


@lru_cache(maxsize=1)
def encoder(pieces: Pieces) -> PieceEncoder:
    """The encoder of a vocabulary, kept for the tasks of one worker process."""
    return PieceEncoder(pieces)


def with_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Add `piece_ids`, the ids of every text with the end id last.

    Null and empty texts have the end id alone; other columns stay, but one of the same name is replaced.
    """
    pieces = read_pieces(model_path)

    @F.pandas_udf("array<int>")
    def encoded(texts: pd.Series) -> pd.Series:
        own = encoder(pieces)
        return pd.Series([[*own.encode(text or ""), own.end_id] for text in texts], dtype=object)

    return documents.withColumn("piece_ids", encoded("text"))


def piece_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens, and the SHA-256 of every text's ids and of what they decode to.

    Null texts are empty; repeated rows give a row each.
    """
    pieces = read_pieces(model_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        own, rows = encoder(pieces), []
        names = list(map(str, range(len(own.pieces))))
        for text in texts:
            ids = [*own.encode(text or ""), own.end_id]
            listed = " ".join(map(names.__getitem__, ids)).encode()
            decoded = own.decode(ids).encode()
            rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(decoded).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("_")).select("doc_id", "_.*")


def piece_digests_from_tables(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of all documents; model files are in `tokenizers` or $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return piece_digests(read_table(spark, root, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
