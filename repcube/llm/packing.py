"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents are turned into token ids and cut only where they are longer than a
sequence. Pieces of one length are interchangeable, so the packing is planned
on the histogram of lengths, which has at most ``capacity`` rows whatever the
size of the corpus. Pieces above a third of a sequence are matched first, from
long to short, each with the longest partner that still fits (a sequence holds
two of them at most); shorter pieces then go where they leave the smallest
gap. A distributed numbering by length hands every piece its place.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from repcube.llm.tables import numbered, stored

CAPACITY = 2048
# The id that ends every document.
END = np.zeros(1, "<u4").tobytes()
ID_BYTES = 4
# After so many new words a task forgets those that it hasn't met since the last time; the longest that it remembers, and how many unseen ones are encoded in one call.
CACHED_WORDS, CACHED_CHARS, ENCODED_AT_ONCE = 600_000, 40, 5_000
# Printable characters that each version of Unicode files and normalises alike, without "<", with which special tokens begin.
LATIN = regex.compile("[!-;=-~\u00a1-\u00ac\u00ae-\u024f]+")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


# How byte-level tokenizers spell the bytes that are no printable Latin-1 characters.
SPELLED = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


def piece_pattern(tokenizer_json: str) -> regex.Pattern | None:
    """The pattern by which a byte-level tokenizer splits words into pieces that it encodes on their own, if it has one."""
    steps = (json.loads(tokenizer_json)["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed" and steps[0]["invert"]:
        return None if steps[1]["add_prefix_space"] or steps[1]["use_regex"] else regex.compile(steps[0]["pattern"]["Regex"])
    return None


class WordEncoder:
    """Token ids of texts as little-endian 32-bit bytes, for tokenizers that drop case and white space.

    No token of such a tokenizer reaches over a blank, so a text's ids are
    those of its words in a row and each word is encoded once.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pieces = piece_pattern(tokenizer_json)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Put unseen words together from their pieces, of which there are fewer than words, and encode the rest."""
        known, model, rest = self.known, self.tokenizer.model, []
        for word in words:
            if not (self.pieces and LATIN.fullmatch(word)):
                rest.append(word)
                continue
            pieces = self.pieces.findall(word.lower())
            for piece in pieces:
                if piece not in known:
                    ids = [t.id for t in model.tokenize(piece.encode().decode("latin-1").translate(SPELLED))]
                    known[piece] = struct.pack(f"<{len(ids)}I", *ids)
            known[word] = b"".join([known[p] for p in pieces])
        self.encode_words(rest)

    def encode_words(self, words: list[str]) -> None:
        """Encode words, joined by blanks, and split the ids by the words' positions."""
        for at in range(0, len(words), ENCODED_AT_ONCE):
            some = words[at : at + ENCODED_AT_ONCE]
            coded = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
            begin = np.cumsum([0] + [len(w) + 1 for w in some])
            ids = np.array(coded.ids, "<u4")
            cuts = np.searchsorted([a for a, _ in coded.offsets], begin)
            self.known |= {w: ids[a:b].tobytes() for w, a, b in zip(some, cuts, cuts[1:])}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > CACHED_WORDS:
            self.before, self.known = self.known, {}
        # Lower-casing first makes fewer words. It could make special tokens, and ends words in another sigma than the tokenizer does.
        texts = [t if "<|" in t or "\u03a3" in t else t.lower() for t in texts]
        split = [t.replace("\n", " ").split(" ") for t in texts]
        new = {w for words in split for w in words if w not in self.known}
        old = new & self.before.keys()
        self.known |= {w: self.before[w] for w in old}
        self.learn([w for w in new if w not in old])
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > CACHED_CHARS:
                del self.known[word]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids: ``doc_id, piece, start, length, ids_crc32`` and ``ids``.

    A document is its text's ids and then id 0; a null text is empty. ``ids``
    holds the piece's ids as little-endian 32-bit numbers if asked for, else null.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    step, texts_at_once = capacity * ID_BYTES, 256
    # A broadcast value lives as long as its worker, and so do the words that it remembers.
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(model))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared.value
        for batch in batches:
            for at in range(0, len(batch), texts_at_once):
                part, rows = batch.iloc[at : at + texts_at_once], []
                texts = [t or "" for t in part["text"]]
                for doc_id, ids in zip(part["doc_id"].tolist(), encoder.encode(texts)):
                    ids += END
                    for k in range(0, len(ids), step):
                        own = ids[k : k + step]
                        rows.append((doc_id, k // step, k // ID_BYTES, len(own) // ID_BYTES, zlib.crc32(own), own if with_ids else None))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Returns runs ``(first_piece, length, sequence, per_sequence, offset)`` in
    order of first_piece. Pieces are numbered from the longest to the
    shortest; from first_piece on, ``per_sequence`` pieces at a time follow
    each other in one sequence from ``offset`` on, then the next sequence gets
    as many.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    # Open sequences by their free room, as ranges of alike ones: (first sequence, how many).
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    made = placed = 0

    def fill(free: int, first: int, many: int, length: int, each: int) -> None:
        nonlocal placed
        runs.append((placed, length, first, each, capacity - free))
        room[free - length * each].append((first, many))
        placed += many * each

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            # The smallest gap that takes the piece; for a long piece, that is its longest partner that fits.
            free = next((f for f in range(length, capacity + 1) if room[f]), None)
            if free is None:
                fits = capacity // length
                room[capacity].append((made, -(-left // fits)))
                made += -(-left // fits)
                free = capacity
            first, many = room[free].pop()
            each = min(left, free // length)
            whole = min(many, left // each)
            if whole < many:
                room[free].append((first + whole, many - whole))
            fill(free, first, whole, length, each)
            left -= whole * each
    return runs


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any rows with a ``length`` from 1 to capacity) with ``sequence_id`` and ``offset``."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = np.array(plan(counts, capacity), np.int64).reshape(-1, 5)
    ordered = numbered(pieces, [F.col("length").desc(), F.xxhash64("doc_id", "piece")])

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            number = batch.pop("number").to_numpy()
            first, length, sequence, each, offset = runs[np.searchsorted(runs[:, 0], number, "right") - 1].T
            yield batch.assign(
                sequence_id=sequence + (number - first) // each, offset=offset + (number - first) % each * length
            )

    schema = ordered.drop("number").schema.add("sequence_id", "long").add("offset", "long")
    return ordered.mapInPandas(placed, schema)


def pack(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` (and ``ids`` if asked for).

    Repeated rows are packed once each. Empty and null texts are a piece of one
    id. An empty table gives an empty result; other columns are ignored. The
    tokenizer file defaults to ``word_bpe_49k.json`` in the folder
    ``TOKENIZER_DIR``; it must be of a kind that drops case and white space.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, tokenizer_file, capacity, with_ids)
    return place(stored(pieces if with_ids else pieces.drop("ids"), "token-pieces"), capacity)
