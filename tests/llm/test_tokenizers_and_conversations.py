"""Piece encoding against its library, token alignment and conversation repair against brute force."""

import hashlib
import heapq
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seriesmart.llm import conversation_repair, piece_encoding, token_alignment
from seriesmart.llm.token_alignment import byte_alphabet, groups_text, join_fragments
from tests.helpers import data_root

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"

# Odd texts made up for the tests.
TEXTS = [
    None, "", " ", "  \n", "a", "word", " two  spaces   here ", "▁ literal", "<s> </s> <unk> <0x41> <|endoftext|>", "naïve é",
    "日本語の文章には空白がない。" * 30, "🙂🙂 mixed 👩‍👩‍👧", "x" * 3000, "tabs\tand\r\nlines\n\n\nend", "\x00\x01﻿", "It's they'll 1234567890",
] + [" ".join(random.Random(n).choices(["data", "Don't", "3.14", "über", "...", "", "漢字", "longerword"], k=400)) for n in range(4)]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=PIECES)


def rows_of(frame):
    return {row.doc_id: tuple(row)[1:] for row in frame.collect()}


def texts_frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("piece_ids", F.lit("clash"))


def test_any_text_gets_the_librarys_pieces(pieces):
    own, rng = piece_encoding.encoder(piece_encoding.read_pieces(PIECES)), random.Random(5)
    known = [text for text in own.pieces if len(text) < 9]
    for number in range(8000):
        if number % 4 == 0:
            text = "".join(rng.choices("aabbnrst eeo\n", k=rng.randint(0, 30)))
        elif number % 4 == 1:
            text = "".join(rng.choices(known, k=rng.randint(1, 8))).replace("▁", " ")
        elif number % 4 == 2:
            text = " " * rng.randint(0, 40) + rng.choice(known) * rng.randint(0, 5) + " " * rng.randint(0, 40)
        else:
            text = "".join(chr(rng.choice([rng.randint(32, 591), rng.randint(0x4E00, 0x9FFF), 0x2581, 0x1F600])) for _ in range(15))
        ids = pieces.encode(text)
        assert own.encode(text) == ids and own.decode(ids) == pieces.decode(ids)


def test_piece_digests(spark, pieces):
    frame = texts_frame(spark, TEXTS)
    expected = {}
    for number, text in enumerate(TEXTS):
        ids = pieces.encode(text or "", add_eos=True)
        expected[number] = (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                            hashlib.sha256(pieces.decode(ids).encode()).hexdigest())
    assert rows_of(piece_encoding.piece_digests(frame, PIECES)) == expected
    ids = {row.doc_id: len(row.piece_ids) for row in piece_encoding.with_pieces(frame, PIECES).collect()}
    assert ids == {number: row[0] for number, row in expected.items()}
    assert piece_encoding.piece_digests(frame.where("false"), PIECES).collect() == []


def aligned_by_hand(texts, pieces):
    """Groups and links from the tokens' ends, one text at a time."""
    first, alphabet = Tokenizer.from_file(BYTE_LEVEL), byte_alphabet()
    first.encode_special_tokens = True
    found, counts = [], Counter()
    for text in texts:
        data = (" " + text).encode() if text else b""
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)) if text else ([], [])
        spelled = [[bytes(alphabet[c] for c in first.id_to_token(i)) for i in a], [
            bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in b]]
        if not text or any(b"".join(tokens) != data for tokens in spelled):
            found.append(None)
            continue
        ends = [{}, {}]
        for tokens, own in zip(spelled, ends):
            at = 0
            for number, token in enumerate(tokens):
                at += len(token)
                own[at] = number + 1
        groups, links, before = [], [], (0, 0)
        for end in sorted(set(ends[0]) & set(ends[1])):
            after = ends[0][end], ends[1][end]
            groups.append(",".join(map(str, a[before[0]:after[0]])) + "|" + ",".join(map(str, b[before[1]:after[1]])))
            links.append((a[after[0] - 1], b[after[1] - 1]))
            before = after
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = {}
    for (_, b), count in counts.items():
        best[b] = max(best.get(b, 0), count)
    return {number: (0,) * 6 + ("",) if own is None else (
        own[0], own[1], len(own[2]), len(own[3]), sum(counts[link] == best[link[1]] for link in own[3]),
        sum(counts[link] for link in own[3]), hashlib.sha256(";".join(own[2]).encode()).hexdigest(),
    ) for number, own in enumerate(found)}


@pytest.mark.parametrize("size", [token_alignment.RANGE, 80])
def test_alignment_equals_one_made_by_hand(spark, pieces, size):
    """Ranges of 80 characters cut words and groups, and take two rounds to join."""
    texts = TEXTS + ["A plain sentence that is said twice."] * 2
    pair = token_alignment.read_tokenizers(BYTE_LEVEL, PIECES)
    assert rows_of(token_alignment.alignment_summary(texts_frame(spark, texts), pair, size)) == aligned_by_hand(texts, pieces)


def test_cut_ranges_join_in_any_grouping():
    own = token_alignment.Aligner(token_alignment.read_tokenizers(BYTE_LEVEL, PIECES))
    text = " Unbelievable transformations happened yesterday"
    whole = own.fragment(text, 0, len(text))
    cuts = [0, 4, 9, 17, 30, len(text)]
    parts = [own.fragment(text, a, b - a) for a, b in zip(cuts, cuts[1:])]
    left = join_fragments([join_fragments(parts[:2]), join_fragments(parts[2:])])
    assert whole.packed() == join_fragments(parts).packed() == left.packed()


def test_alignment_of_an_empty_table(spark):
    pair = token_alignment.read_tokenizers(BYTE_LEVEL, PIECES)
    assert token_alignment.alignment_summary(texts_frame(spark, ["a"]).where("false"), pair).collect() == []


SPACE = " \t\n\x0b\x0c\r"


def repaired_by_search(turns):
    """The cheapest repair of a conversation, found by trying edits in the order of their cost."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda q: (q[0] is not None, q[0] or 0, q[1].encode(), q[2].encode()))
    seen, faults = set(), []
    for _, role, text in turns:
        said = text.strip(SPACE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, made = heapq.heappop(queue)
        if at == len(turns) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        roles = [(after[state][name[0]], name) for name in ("user", "assistant") if name[0] in after[state]]
        for following, name in roles:
            heapq.heappush(queue, (cost + 2, edits + "I", at, following, (*made, f"{name}:")))
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, state, made))
            if faults[at] in ("", "truncated"):
                extra = int(faults[at] == "truncated")
                kept = after[state].get(role[0]) if role else state
                if kept is not None:
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, kept, (*made, f"{role}:{text}")))
                for following, name in roles:
                    heapq.heappush(queue, (cost + 2 + extra, edits + "R", at + 1, following, (*made, f"{name}:{text}")))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits), made


def test_repairs_are_the_cheapest(spark):
    """Conversations made up at random, with null and unknown roles, repeated numbers and one of 3,000 turns."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Cut off", "", " \n", None, "Why? ", "One more thing."]
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None]
    conversations = {number: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))]
                     for number in range(300)}
    conversations[300] = [(n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(3000) if n % 7]
    rows = [(c, t, r, x, "other") for c, turns in conversations.items() for t, r, x in turns]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string")
    summary = {row.conv_id: tuple(row)[1:] for row in conversation_repair.repair_summary(frame).collect()}
    whole = {}
    for row in conversation_repair.repaired(frame).orderBy("conv_id", "turn").collect():
        whole.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for number, turns in conversations.items():
        expected, made = repaired_by_search(turns)
        assert summary[number] == (*expected, hashlib.sha256("\n".join(made).encode()).hexdigest()), turns
        assert whole.get(number, []) == list(made)
    assert conversation_repair.repair_summary(frame.where("false")).collect() == []


def test_groups_as_text():
    fragment = token_alignment.Fragment(*map(np.array, ([1, 2, 3], [7, 8, 9], [False, True, True], [True, False, True])))
    assert groups_text(fragment, np.array(list("0123456789"), dtype=object)) == "1,2|7;3|8,9"
    assert token_alignment.unpacked(*fragment.packed()).links().tolist() == [2 * 65536 + 7, 3 * 65536 + 9]


def test_documents_of_the_odd_tables_keep_their_ids(spark, pieces):
    root = f"{data_root()}/odd"
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = rows_of(piece_encoding.piece_digests_from_tables(spark, root, FOLDER))
    assert {number: row[0] for number, row in got.items()} == {n: len(pieces.encode(text or "")) + 1 for n, text in texts.items()}
