"""SentencePiece BPE encoding by a table of last tokens, and decoding.

Under BPE every prefix of a text has exactly one last token. The encoder walks a word once: of
the vocabulary pieces that end at a position (found by an Aho-Corasick automaton) it stores the
one that may follow the last token of the prefix before it. Two tokens may stand side by side when
merging their joined text yields the same two tokens. The ids are then read backwards from the end.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from flightlens.llm.frames import with_last_text

SPACE = "▁"
REMEMBERED_WORDS = 500_000
REMEMBERED_PAIRS = 500_000
LONGEST_REMEMBERED = 64
CHUNK_CHARS = 4 << 20


class PrefixEncoder:
    """Encodes exactly as the library does with the BPE model at ``model_file``.

    The model must keep texts as they are (no normalisation but the leading space), fall back to
    bytes, and have no piece with a space after another character.
    """

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        lib = self.library
        self.ids = {lib.id_to_piece(i): i for i in range(lib.get_piece_size())
                    if not (lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))}
        self.score = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.packed = {piece: self._pack([i]) for piece, i in self.ids.items()}
        self.byte_ids = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if (any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self.ids)
                or any(lib.is_unknown(i) for i in self.byte_ids) or lib.normalize("ａ  b ") != f"{SPACE}ａ{SPACE * 2}b{SPACE}"):
            raise ValueError(f"{model_file} needs normalisation or pieces that this encoder does not cover")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if len(piece) > 1 and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.fits: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    @staticmethod
    def _pack(ids: list[int]) -> bytes:
        return np.array(ids, "<u4").tobytes()

    def merge(self, text: str) -> list[str]:
        """Plain BPE: join the best-scoring neighbours, leftmost first, until none can be joined."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, last: str, piece: str) -> bool:
        known = self.fits.get((last, piece))
        if known is None:
            if len(self.fits) >= REMEMBERED_PAIRS:
                self.fits.clear()
            known = self.fits[last, piece] = self.merge(last + piece) == [last, piece]
        return known

    def pieces(self, word: str) -> list[str]:
        """The word's tokens, as text."""
        ending: list[list[str]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ending[end].append(piece)
        last: list[str] = []
        for end, char in enumerate(word):
            for piece in (*ending[end], char):
                start = end + 1 - len(piece)
                if start == 0 or self.may_follow(last[start - 1], piece):
                    last.append(piece)
                    break
        out, end = [], len(word)
        while end:
            out.append(last[end - 1])
            end -= len(out[-1])
        return out[::-1]

    def pack(self, word: str) -> bytes:
        """The word's ids as little-endian unsigned 32-bit integers."""
        return b"".join([self.packed.get(piece) or self._pack([self.byte_ids[b] for b in piece.encode("utf-8", "replace")])
                         for piece in self.pieces(word)])

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text, between the begin and end ids."""
        known, out = self.words, [self._pack([self.library.bos_id()])]
        if text:
            # No piece reaches over a space that follows another character, nor over a line break.
            words = re.findall(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n", SPACE + text.replace(" ", SPACE))
            for word in words:
                packed = known.get(word)
                if packed is None:
                    packed = self.pack(word)
                    if len(word) <= LONGEST_REMEMBERED:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        known[word] = packed
                out.append(packed)
        out.append(self._pack([self.library.eos_id()]))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        return self.library.decode(np.frombuffer(packed, "<u4").tolist())


@lru_cache(2)
def encoder(model_file: str) -> PrefixEncoder:
    return PrefixEncoder(model_file)


def _round_trip(batches: Iterable[pa.RecordBatch], model_file: str) -> Iterator[pa.RecordBatch]:
    tokens = encoder(model_file)
    for batch in batches:
        start, size, packed, decoded = 0, 0, [], []
        for at, text in enumerate(batch.columns[-1], 1):
            packed.append(tokens.encode(text.as_py() or ""))
            decoded.append(tokens.decode(packed[-1]))
            size += len(decoded[-1])
            if size >= CHUNK_CHARS or at == batch.num_rows:
                kept = [c.slice(start, at - start) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(packed, pa.binary()), pa.array(decoded, pa.string())],
                                                 [*batch.schema.names[:-1], "packed_ids", "decoded"])
                start, size, packed, decoded = at, 0, [], []


def encode_and_decode(docs: DataFrame, model_file: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all but the text), with ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the text's ids, begin and end ids included, as little-endian unsigned
    32-bit integers, the layout of training shards; ``decoded`` is the text read back from them.
    A null text counts as empty. A kept column named like a result is replaced by it.
    """
    source, schema = with_last_text(docs, text_col, keep, ("packed_ids", "decoded"))
    schema = schema.add("packed_ids", "binary").add("decoded", "string")
    return source.mapInArrow(lambda batches: _round_trip(batches, model_file), schema)
