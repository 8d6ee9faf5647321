"""SentencePiece BPE encoding and decoding by a table of each prefix's last piece.

Byte-pair encoding has two properties that replace its merge loop. Every prefix of a text, encoded
by itself, has exactly one last piece; and a sequence of pieces is the encoding of its text if each
neighbouring pair is the encoding of the pair's text. So one pass over the matches that an
Aho-Corasick automaton finds fills a table: the last piece of the prefix that ends at a match is the
one piece compatible with the last piece of the prefix before it. Walking the table from the end
gives the ids. Time is linear in the text, also for very long words.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from eventmart.llm.text import map_slices

SPACE = "▁"  # how the vocabulary writes a space


class PieceCodec:
    """Encoder and decoder for a BPE model with byte fallback, identity normalisation and a dummy prefix."""

    # Bounds on what is remembered between texts; results do not depend on them.
    CACHED_PARTS = 600_000
    KNOWN_PAIRS = 1_000_000

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.begin, self.end = processor.bos_id(), processor.eos_id()
        special = {i for i in ids if processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i)}
        byte_ids = {int(processor.id_to_piece(i)[1:-1], 16): i for i in ids if processor.is_byte(i)}
        if len(byte_ids) != 256 or processor.encode(" ﬁ", out_type=str)[0] != SPACE * 2:
            raise ValueError("the model needs byte fallback, a dummy prefix and no normalisation of texts")
        self._ids = {
            processor.id_to_piece(i): i for i in ids if i not in special and not processor.is_byte(i)
        }
        self._scores = {piece: processor.get_score(i) for piece, i in self._ids.items()}
        self._byte_ids = byte_ids
        self._bytes = [b""] * len(ids)
        for piece, i in self._ids.items():
            self._bytes[i] = piece.replace(SPACE, " ").encode()
        for value, i in byte_ids.items():
            self._bytes[i] = bytes([value])
        self._automaton = ahocorasick.Automaton()
        for piece in self._ids:
            self._automaton.add_word(piece, (len(piece), piece, {}))
        self._automaton.make_automaton()
        self._piece_edges = lru_cache(maxsize=1 << 16)(self._edges)
        self._packed = {piece: np.array([i], "<u4").tobytes() for piece, i in self._ids.items()}
        self._pairs_known = 0
        self._parts = self._splitter()
        self._cache: dict[str, bytes] = {}

    def _splitter(self) -> re.Pattern:
        """Cuts a text where no piece can cross, so that repeated words are encoded once."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self._ids):
            return re.compile(r"(?s).+")
        cut = "".join(c for c in "\n\t\r" if not any(c in piece for piece in self._ids))
        return re.compile(f"{SPACE}*[^{SPACE}{cut}]+|{SPACE}+" + (f"|[{cut}]" if cut else ""))

    def _edges(self, piece: str) -> tuple[list, list]:
        """How merging builds ``piece``: its first and its last symbol over time, with merge scores.

        Each list holds (score of the merge that made the symbol, symbol), the single character
        first. A piece that merging never reaches ends in another symbol than itself.
        """
        symbols = list(piece)
        first, last = [(np.inf, symbols[0])], [(np.inf, symbols[-1])]
        while len(symbols) > 1:
            joined = [a + b for a, b in zip(symbols, symbols[1:])]
            score, at = max((self._scores.get(text, -np.inf), -i) for i, text in enumerate(joined))
            if score == -np.inf:
                break
            symbols[-at:2 - at] = [joined[-at]]
            for edge, symbol in ((first, symbols[0]), (last, symbols[-1])):
                if symbol != edge[-1][1]:
                    edge.append((min(score, edge[-1][0]), symbol))
        return first, last

    def _merges_to_pair(self, before: str, piece: str) -> bool:
        """Whether the merge rules turn the text of ``before`` and ``piece`` into just these two.

        They do unless a merge across the border comes before the merges that use up the two
        symbols at the border: better scores go first, and of equal ones the left.
        """
        right = self._piece_edges(piece)[0]
        if right[-1][1] != piece:
            return False
        if not before:
            return True
        left = self._piece_edges(before)[1]
        i = j = 0
        while True:
            next_left = left[i + 1][0] if i + 1 < len(left) else -np.inf
            next_right = right[j + 1][0] if j + 1 < len(right) else -np.inf
            across = self._scores.get(left[i][1] + right[j][1])
            if across is not None and across > next_left and across >= next_right:
                return False
            if next_left == next_right == -np.inf:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def _encode_part(self, part: str) -> bytes:
        last = ["", *part]  # a character without a piece is the last symbol of its prefix
        done = 0
        for end, (length, piece, known) in self._automaton.iter(part):
            stop = end + 1
            if stop == done:
                continue
            before = last[stop - length]
            compatible = known.get(before)
            if compatible is None:
                compatible = self._remember(known, before, piece)
            if compatible:
                last[stop] = piece
                done = stop
        ids, at = [], len(part)
        while at:
            piece = last[at]
            ids.append(self._packed.get(piece) or self._pack_bytes(piece))
            at -= len(piece)
        ids.reverse()
        return b"".join(ids)

    def _remember(self, known: dict[str, bool], before: str, piece: str) -> bool:
        if self._pairs_known >= self.KNOWN_PAIRS:
            for _, _, pairs in self._automaton.values():
                pairs.clear()
            self._pairs_known = 0
        self._pairs_known += 1
        known[before] = found = self._merges_to_pair(before, piece)
        return found

    def _pack_bytes(self, character: str) -> bytes:
        return np.array([self._byte_ids[value] for value in character.encode()], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """All ids, begin and end included, as little-endian unsigned 32-bit integers."""
        out = [np.array([self.begin], "<u4").tobytes()]
        if text:
            for part in self._parts.findall(SPACE + text.replace(" ", SPACE)):
                found = self._cache.get(part)
                if found is None:
                    if len(self._cache) >= self.CACHED_PARTS:
                        self._cache.clear()
                    found = self._encode_part(part)
                    if len(part) <= 64:
                        self._cache[part] = found
                out.append(found)
        out.append(np.array([self.end], "<u4").tobytes())
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; the dummy prefix goes, and bytes that are not UTF-8 become U+FFFD."""
        text = b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=2)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids`` (packed little-endian unsigned 32-bit piece ids) and ``decoded`` text.

    Every row of ``docs`` gives one row; a null text counts as empty and has only the begin and
    end ids. The vocabulary (under a megabyte) is read once here and travels with the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def work(part: pa.RecordBatch) -> dict:
        codec = _codec(model)
        ids = [codec.encode(text or "") for text in part.column("text").to_pylist()]
        return {"doc_id": part.column("doc_id"), "ids": ids, "decoded": list(map(codec.decode, ids))}

    return map_slices(docs.select("doc_id", "text"), work, "doc_id long, ids binary, decoded string")
