"""SentencePiece BPE encoding with a prefix table.

The tokens of a BPE encoding are compatible pair by pair: two neighbours are
right exactly when merging would have left them apart. So each prefix of a
word has one possible last token. It is found among the pieces that end there
(an automaton reports them) by testing it against the last token of the prefix
before it. The ids are then read off backwards.
"""

from __future__ import annotations

import gc
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadgauge._shipping import ship_by_value
from roadgauge.llm.common import table, tokenizer_file

MARK = "▁"
SCHEMA = "doc_id long, ids array<int>, decoded string"
#: Half the words whose ids a task remembers, and documents it hands back at once.
MOST_WORDS, STEP = 150_000, 512
_NEVER = float("-inf")
_RAISED = "²³¹¼-¾⁰-↉"  # superscripts and fractions count as word characters, but aren't letters
_LETTER = rf"[^\W\d_{_RAISED}]"


def merged(word: str, scores: dict[str, float]) -> tuple[list[str], tuple[str, str] | None]:
    """Merge a short word pair by pair, best score first, leftmost on ties: the pieces, and the last pair merged."""
    parts, last = list(word), None
    while True:
        pairs = [(scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in scores]
        if not pairs:
            return parts, last
        i = -max(pairs)[1]
        last = (parts[i], parts[i + 1])
        parts[i : i + 2] = ["".join(last)]


class Before(dict):
    """For one piece, which pieces (by id) may stand before it: merging leaves the two apart.

    That is so when no merge over the border comes before those inside them.
    """

    def __init__(self, piece: str, encoder: PrefixEncoder):
        self.piece, self.encoder = piece, encoder

    def __missing__(self, before: int) -> bool:
        scores, side = self.encoder.scores, self.encoder.side
        self[before] = got = not any(
            (s := scores.get(x + y)) is not None and s > left and s >= right
            for x, left in side(self.encoder.library.id_to_piece(before), 1) for y, right in side(self.piece, 0))
        return got


class Words(dict):
    """The ids of the words met lately: those since the last turn, and from the turn before what comes again."""

    def __init__(self, encoder: PrefixEncoder):
        self.encoder, self.before = encoder, {}

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self.before.get(word) or array("i", self.encoder.word(word)).tobytes()
        return ids

    def turn(self) -> None:
        self.before = dict(self)
        self.clear()


class PrefixEncoder:
    """Encodes text as the model's own library does, without begin and end ids."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        sp, n = self.library, self.library.get_piece_size()
        pieces = {sp.id_to_piece(i): i for i in range(n)
                  if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))}
        self.scores = {p: sp.get_score(i) for p, i in pieces.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.split: dict[str, tuple[str, str]] = {}
        self.sizes = {i: len(p) for p, i in pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for p, i in pieces.items():
            parts, pair = merged(p, self.scores)
            if len(parts) == 1:  # else merging never gives this piece
                self.automaton.add_word(p, (len(p), Before(p, self), i))
                if pair:
                    self.split[p] = pair
        self.automaton.make_automaton()
        # Text can be cut, and each part encoded once, wherever no piece reaches over the cut:
        # before a word mark, and after a letter that no letter follows.
        marks = any(MARK in p.lstrip(MARK) for p in pieces)
        letters = any(re.search(rf"{_LETTER}(?!{_LETTER}|$)", p) for p in pieces)
        other = rf"(?:[^\w{MARK}]|[\d_{_RAISED}])"
        self.words = re.compile(
            r"(?s).+" if marks else f"{MARK}*[^{MARK}]+|{MARK}+" if letters else
            f"{MARK}+{other}*{_LETTER}*|{other}+{_LETTER}*|{_LETTER}+")
        self.sides: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self.known = Words(self)

    def side(self, piece: str, which: int) -> list[tuple[str, float]]:
        """What stands at one end of a piece while it is built, each with the score of the merge that ends it."""
        if (piece, which) not in self.sides:
            steps, now, until = [], piece, _NEVER
            while now in self.split:
                steps.append((now, until))
                until = self.scores[now]
                now = self.split[now][which]
            self.sides[piece, which] = [*steps, (now, until)]
        return self.sides[piece, which]

    def word(self, word: str) -> list[int]:
        last: list[int | None] = [None] * (len(word) + 1)
        for end, (size, fits, piece) in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                before = last[end - size]
                # None: the word's start, or a character without a piece, which joins nothing.
                if before is None or fits[before]:
                    last[end] = piece
        out, at = [], len(word)
        while at:
            piece = last[at]
            if piece is None:
                out.extend(self.bytes[b] for b in reversed(word[at - 1].encode()))
                at -= 1
            else:
                out.append(piece)
                at -= self.sizes[piece]
        out.reverse()
        return out

    def encode(self, text: str) -> np.ndarray:
        words = self.words.findall(self.library.normalize(text))
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        if len(self.known) > MOST_WORDS:
            self.known.turn()
        return ids


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Each document's piece ids and the text they decode to.

    A null or empty text has no ids and decodes to the empty string. Rows are
    handled one by one, so null and repeated doc_ids are no special case.
    """
    ship_by_value()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # millions of small objects without cycles
        with open(model, "rb") as f:
            encoder = PrefixEncoder(f.read())
        try:
            for batch in batches:
                for at in range(0, len(batch), STEP):
                    part = batch.slice(at, STEP)
                    ids = [encoder.encode(t.as_py() or "") for t in part.column(1)]
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    yield pa.record_batch(
                        [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                         pa.array([encoder.library.decode(i.tolist()) if len(i) else "" for i in ids], pa.string())],
                        names=["doc_id", "ids", "decoded"])
        finally:
            # The worker goes on to other tasks. Nothing frees an encoder that its automaton still points at.
            encoder.automaton.clear()
            del encoder
            gc.enable()
            gc.collect()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, SCHEMA)


def piece_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document of the folder; digests of the ids and of the decoded text."""
    coded = encode_pieces(table(spark, folder, "documents"), model or tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
