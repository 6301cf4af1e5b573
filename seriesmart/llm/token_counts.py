"""Token counts that follow edits without re-encoding whole documents.

A document is cut into leaves at places where a token starts whatever stands around them. A segment
tree over the leaves sums characters and tokens. An edit finds its leaves by walking down the tree,
re-encodes only those, joined with a neighbour when the edit changed the text right at their border,
and updates the sums above them. Leaves can be stored as a table column, so that later edits go on
from there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the byte-level vocabularies split text before merging bytes."""

LEAF = 256
"""Characters of a leaf, at least."""


@lru_cache(maxsize=2)
def byte_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content: a base64 token and its rank on each line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


@lru_cache(maxsize=2)
def _inner_pairs(encoding: tiktoken.Encoding) -> frozenset[bytes]:
    """Every two bytes that stand side by side in some token."""
    return frozenset(token[i : i + 2] for token in encoding.token_byte_values() for i in range(len(token) - 1))


def starts_token(before: str, after: str, encoding: tiktoken.Encoding) -> bool:
    """Whether a token starts between two texts, whatever else they hold.

    It does at a space or line break behind a visible character, and between visible characters beyond
    ASCII whose touching bytes no token joins. The latter finds borders in scripts without spaces.
    """
    if not before or not after or before[-1].isspace():
        return False
    left, right = before[-1], after[0]
    if left > "\x7f" and right > "\x7f" and not right.isspace():
        return left.encode()[-1:] + right.encode()[:1] not in _inner_pairs(encoding)
    return right in " \n"


def cut_leaves(text: str, encoding: tiktoken.Encoding) -> list[str]:
    """The text in leaves that end at the first token border after LEAF characters."""
    leaves, start = [], 0
    while start < len(text):
        end = start + LEAF
        while end < len(text) and not starts_token(text[end - 1], text[end], encoding):
            end += 1
        leaves.append(text[start:end])
        start = end
    return leaves


class TokenTree:
    """A text's leaves with their character and token counts summed in a binary tree."""

    def __init__(self, text: str, encoding: tiktoken.Encoding):
        self._encoding = encoding
        self.encoded = 0
        self._build([(leaf, self._count(leaf)) for leaf in cut_leaves(text, encoding)])

    @classmethod
    def of_leaves(cls, leaves: Iterable[tuple[str, int]], encoding: tiktoken.Encoding) -> TokenTree:
        """The tree of leaves that `stored_leaves` gave; nothing is encoded."""
        tree = cls("", encoding)
        tree._build(list(leaves))
        return tree

    def _build(self, leaves: list[tuple[str, int]]) -> None:
        leaves = leaves or [("", 0)]
        self.leaves = [leaf for leaf, _ in leaves]
        self._width = 1 << (len(leaves) - 1).bit_length()
        self._chars, self._tokens = [0] * (2 * self._width), [0] * (2 * self._width)
        for node, (leaf, tokens) in enumerate(leaves, self._width):
            self._chars[node], self._tokens[node] = len(leaf), tokens
        for node in range(self._width - 1, 0, -1):
            self._sum(node)

    def stored_leaves(self) -> list[tuple[str, int]]:
        """Leaves and their token counts; those that edits made long are cut again."""
        stored = []
        for node, leaf in enumerate(self.leaves, self._width):
            if len(leaf) > 4 * LEAF:
                stored += [(part, self._count(part)) for part in cut_leaves(leaf, self._encoding)]
            elif leaf:
                stored.append((leaf, self._tokens[node]))
        return stored

    @property
    def tokens(self) -> int:
        return self._tokens[1]

    @property
    def chars(self) -> int:
        return self._chars[1]

    def _count(self, leaf: str) -> int:
        self.encoded += len(leaf)
        return len(self._encoding.encode_ordinary(leaf))

    def _sum(self, node: int) -> None:
        for sums in (self._chars, self._tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def _find(self, position: int) -> tuple[int, int]:
        """The leaf holding a position, and the position within it."""
        node = 1
        while node < self._width:
            node *= 2
            if position >= self._chars[node] and self._chars[node + 1]:
                position -= self._chars[node]
                node += 1
        return node - self._width, position

    def edit(self, start: int, end: int, replacement: str) -> None:
        """Replace the characters from start up to end; positions past the text count as its end."""
        start, end = sorted((min(max(start, 0), self.chars), min(max(end, 0), self.chars)))
        first, from_ = self._find(start)
        last, to = self._find(end)
        text = self.leaves[first][:from_] + replacement + self.leaves[last][to:]
        left, right = first - 1, last + 1
        while left >= 0 and not starts_token(self.leaves[left], text, self._encoding):
            text = self.leaves[left] + text
            left -= 1
        while right < len(self.leaves) and not starts_token(text, self.leaves[right], self._encoding):
            text += self.leaves[right]
            right += 1
        self._replace(left + 1, right, text)

    def _replace(self, first: int, stop: int, text: str) -> None:
        """Spread the text over the leaves from first up to stop, and update the sums above."""
        parts = cut_leaves(text, self._encoding)
        room = stop - first
        parts = parts[: room - 1] + ["".join(parts[room - 1 :])] + [""] * room
        touched = set()
        for i, part in zip(range(first, stop), parts, strict=False):
            self.leaves[i] = part
            node = self._width + i
            self._chars[node] = len(part)
            self._tokens[node] = self._count(part) if part else 0
            touched.add(node // 2)
        while touched and max(touched) > 0:
            for node in touched:
                self._sum(node)
            touched = {node // 2 for node in touched if node > 1}


COUNTS = "tokens_before long, tokens_after long, chars_after long, chars_encoded_again long"
LEAVES = "leaves array<struct<text: string, tokens: int>>"


def _edited(tree: TokenTree, edits) -> tuple[int, int, int, int]:
    """Apply a row's edits to its tree; the values of COUNTS."""
    before, built = tree.tokens, tree.encoded
    for edit in edits if edits is not None else ():
        if edit is not None:
            tree.edit(edit["start"] or 0, edit["stop"] or 0, edit["replacement"] or "")
    return before, tree.tokens, tree.chars, tree.encoded - built


def _with_results(frame: DataFrame, results: Column) -> DataFrame:
    """Add a struct's fields as columns, in place of those of the same names."""
    computed = frame.withColumn("_counts", results)
    added = computed.schema["_counts"].dataType.fieldNames()
    return computed.select(*[c for c in frame.columns if c not in added], "_counts.*")


def _ranks(path: str) -> bytes:
    """A rank file's content. It is read where the job starts and sent along, so executors need no copy."""
    with open(path, "rb") as file:
        return file.read()


def with_token_counts(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add the token counts of each whole text before and after its edits.

    `edits` is an array of (start, stop, replacement): character positions in the text as the edits
    before it left it. Adds tokens_before, tokens_after, chars_after and chars_encoded_again, the
    characters that the edits made the tokenizer read. Null texts count as empty and null edits as none;
    a null replacement deletes.
    """
    ranks = _ranks(ranks_path)

    @F.pandas_udf(COUNTS)
    def count(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(ranks)
        for texts, edits in batches:
            rows = [_edited(TokenTree(text or "", encoding), own) for text, own in zip(texts, edits, strict=True)]
            yield pd.DataFrame(rows, columns=["tokens_before", "tokens_after", "chars_after", "chars_encoded_again"])

    return _with_results(documents, count("text", "edits"))


def with_token_leaves(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Add `leaves`: each text in pieces with their token counts, for `with_edited_leaves`. A null text has none."""
    ranks = _ranks(ranks_path)

    @F.pandas_udf(LEAVES)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(ranks)
        for texts in batches:
            yield _leaf_column([TokenTree(text or "", encoding) for text in texts])

    return _with_results(documents, cut("text"))


def with_edited_leaves(stored: DataFrame, ranks_path: str) -> DataFrame:
    """Apply `edits` to stored `leaves`, reading only the leaves they touch.

    Returns the new `leaves`, to be stored in place of the old ones, and the columns that
    `with_token_counts` adds. The text is the leaves joined. Null leaves count as an empty text.
    """
    ranks = _ranks(ranks_path)

    @F.pandas_udf(f"{LEAVES}, {COUNTS}")
    def apply(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoding = byte_encoding(ranks)
        for leaves, edits in batches:
            trees = [
                TokenTree.of_leaves([(leaf["text"], leaf["tokens"]) for leaf in own] if own is not None else [], encoding)
                for own in leaves
            ]
            rows = [_edited(tree, own) for tree, own in zip(trees, edits, strict=True)]
            counts = pd.DataFrame(rows, columns=["tokens_before", "tokens_after", "chars_after", "chars_encoded_again"])
            yield pd.concat([_leaf_column(trees), counts], axis=1)

    return _with_results(stored, apply("leaves", "edits"))


def _leaf_column(trees: list[TokenTree]) -> pd.DataFrame:
    leaves = [[{"text": leaf, "tokens": tokens} for leaf, tokens in tree.stored_leaves()] for tree in trees]
    return pd.DataFrame({"leaves": pd.Series(leaves, dtype="object")})


def default_ranks_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
