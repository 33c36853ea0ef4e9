"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model of byte-pair pieces is compiled once per worker: a normaliser that writes
spaces as a visible mark, an arc for every piece, and byte arcs for characters
that no piece covers. The composition with texts is made state by state, as texts
reach them: a state is the piece read last and the pieces begun. An arc that the model's merges would
not have left beside that piece weighs infinity, any other one weighs 1, and
the path of least weight gives the ids. Merging order is thereby a property of
neighbouring pieces, and the ids equal those of the model's own merge rules.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seqalert.llm.storage import table, tokenizer_file

MARK = "▁"
# No piece continues from another character into a mark, so texts are cut there.
SEGMENT = re.compile(f"{MARK}+[^{MARK}]*")
CACHED = 1_000_000
# About 700 bytes each.
STATES = 250_000
TEXT_BYTES = 4_000_000


class State(dict):
    """What matters of a text read so far, with the states that further characters lead to.

    ``open`` holds the beginnings of pieces that the text ends in, longest first,
    each with the piece before it. ``step`` is the length and the ids of the piece
    that ends here. Texts that leave the same open share a state, so the arcs out
    of it are weighed once, when a text first follows them.
    """

    __slots__ = ("model", "open", "step")

    def __init__(self, model: PieceTransducer, still_open: tuple[tuple[str, str], ...], step: tuple[int, bytes]):
        self.model, self.open, self.step = model, still_open, step

    def __missing__(self, character: str) -> State:
        self[character] = state = self.model.follow(self, character)
        return state


class PieceTransducer:
    """Encodes texts to ids and decodes ids to texts; lossless for valid text."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.arcs = {model.id_to_piece(i): i for i in ids if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))}
        self.output = [b""] * len(ids)
        for piece, i in self.arcs.items():
            self.output[i] = piece.replace(MARK, " ").encode()
        for byte, i in self.bytes.items():
            self.output[i] = bytes([byte])
        if any(MARK in piece.lstrip(MARK) for piece in self.arcs):
            raise ValueError("pieces that continue into a space are not supported")
        self.score = {piece: model.get_score(i) for piece, i in self.arcs.items()}
        self.steps = {piece: (len(piece), array("i", [i]).tobytes()) for piece, i in self.arcs.items()}
        self.beginnings = {start: start for piece in self.arcs for start in (piece[:n] for n in range(1, len(piece)))}
        self.start, self.states = State(self, (("", ""),), (0, b"")), {}
        self.joints: dict[tuple[str, str], bool] = {}
        self.segments: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by the model's rule: best-scored pair first, then leftmost."""
        parts, score = list(text), self.score.get
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = score(parts[i] + parts[i + 1])
                if found is not None and (best is None or found > best):
                    best, at = found, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _finite(self, before: str, piece: str) -> bool:
        """Whether both pieces stay as they are side by side."""
        pair = (before, piece)
        if pair not in self.joints:
            if len(self.joints) > CACHED:
                self.joints.clear()
            self.joints[pair] = self.merged(before + piece) == ([before, piece] if before else [piece])
        return self.joints[pair]

    def follow(self, state: State, character: str) -> State:
        """The state that ``character`` leads to.

        Only one arc into each position has a finite weight, so the search for
        the best one stops there, and one state per position is enough.
        """
        reached = [(begun + character, before) for begun, before in state.open]
        for piece, before in reached:
            if (piece in self.arcs or len(piece) == 1) and self._finite(before, piece):
                break
        else:
            raise ValueError(f"no path for {character!r} after {state.open!r}")
        begun = self.beginnings
        still_open = (*((begun[text], before) for text, before in reached if text in begun), ("", piece))
        if len(self.states) > STATES:
            for known in (self.start, *self.states.values()):
                known.clear()
            self.states.clear()
        if (found := self.states.get(still_open)) is None:
            step = self.steps.get(piece) or (1, array("i", [self.bytes[b] for b in piece.encode()]).tobytes())
            found = self.states[still_open] = State(self, still_open, step)
        return found

    def shortest_path(self, segment: str) -> bytes:
        """The ids on the path of least weight through one segment, as 32-bit numbers."""
        state = self.start
        steps = [(state := state[character]).step for character in segment]
        path, at = [], len(steps)
        while at:
            length, ids = steps[at - 1]
            path.append(ids)
            at -= length
        return b"".join(path[::-1])

    def _known(self, segments: list[str]) -> list[bytes]:
        """The ids of segments, remembered from call to call."""
        if len(self.segments) > CACHED:
            self.segments.clear()
        for segment in segments:
            if segment not in self.segments:
                self.segments[segment] = self.shortest_path(segment)
        return list(map(self.segments.__getitem__, segments))

    def encode(self, text: str | None) -> array:
        """Piece ids of a text; none for a null or empty one."""
        return array("i", b"".join(self._known(SEGMENT.findall(MARK + text.replace(" ", MARK)) if text else [])))

    def encode_all(self, texts: pa.Array) -> list[array]:
        """Piece ids of many texts, for which each distinct word is looked up once.

        Texts with a mark, or with spaces that part no two words, are encoded one by one.
        """
        split = pc.split_pattern(texts.fill_null("").cast(pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        codes, ends = words.indices.to_numpy(), np.cumsum(pc.list_value_length(split).to_numpy())
        distinct = words.dictionary.to_pylist()
        odd = np.array([not word or MARK in word for word in distinct], bool)
        found = self._known([MARK + word if word and MARK not in word else MARK for word in distinct])
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        lengths = sizes[codes]
        edges = np.concatenate([[0], np.cumsum(lengths)])
        shift = (np.cumsum(sizes) - sizes)[codes] - edges[:-1]
        ids = array("i", np.frombuffer(b"".join(found), np.int32)[np.repeat(shift, lengths) + np.arange(edges[-1])].tobytes())
        odd_before = np.concatenate([[0], np.cumsum(odd[codes])])
        starts = np.concatenate([[0], ends])[:-1]
        return [self.encode(texts[i].as_py()) if one_by_one else ids[a:b] for i, (one_by_one, a, b) in enumerate(zip(
            (odd_before[ends] > odd_before[starts]).tolist(), edges[starts].tolist(), edges[ends].tolist()))]

    def decode(self, ids: array | list[int]) -> str:
        """The text of piece ids, with bytes joined to characters again."""
        return b"".join(map(self.output.__getitem__, ids)).decode(errors="replace")[1:]


@lru_cache(maxsize=1)
def compiled(model_path: str) -> PieceTransducer:
    """The transducer of a model, kept by the Python worker for its next tasks."""
    return PieceTransducer(model_path)


def encoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``lossless`` of every row.

    ``lossless`` says whether decoding the ids gives the text back. It is false
    only for texts that hold the mark itself, which decodes to a space. Null and
    empty texts have no ids.
    """
    fields = [docs.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
              T.StructField("n_tokens", T.LongType()), T.StructField("lossless", T.BooleanType())]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = compiled(model_path)
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(ends // TEXT_BYTES)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                part = batch.slice(start, end - start)
                ids = transducer.encode_all(part["text"])
                lossless = [transducer.decode(i) == (text or "") for i, text in zip(ids, part["text"].to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], lists(ids), pa.array(map(len, ids), pa.int64()), pa.array(lossless, pa.bool_())],
                    names=["doc_id", "ids", "n_tokens", "lossless"])

    def lists(parts: list[array]) -> pa.ListArray:
        joined, offsets = array("i"), array("i", [0])
        for ids in parts:
            joined.extend(ids)
            offsets.append(len(joined))
        return pa.ListArray.from_arrays(pa.array(memoryview(offsets), pa.int32()), pa.array(memoryview(joined), pa.int32()),
                                        type=pa.list_(pa.field("element", pa.int32(), False)))

    return docs.select("doc_id", "text").mapInArrow(encode, T.StructType(fields))


def documents_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents."""
    return encoded(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
