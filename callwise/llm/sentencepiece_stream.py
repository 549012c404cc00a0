"""SentencePiece encoding by a streaming Viterbi search, and exact decoding.

The search reads a text once.  It keeps the best path to each recent position
only, and commits ids as soon as all paths that can still be continued go
through one boundary.  Texts are not held in a lattice, whatever their length.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from callwise.llm.suffix_arrays import spread
from callwise.llm.texts import map_texts
from callwise.llm.word_lattice import PieceTable, best_paths

SPACE = "▁"
_SPACE = SPACE.encode()
LONG_WORD = 40


class PieceVocabulary:
    """Pieces and scores of a model file; the best path has the highest sum of scores.

    Spaces are written as U+2581, one is put before the text, and characters
    without a piece become their UTF-8 bytes.  A U+2581 in the text itself is
    also written as bytes, so that decoding gives back every text exactly.
    """

    def __init__(self, pieces: list[str], scores: list[float], kinds: list[str]):
        known = {p: (s, i) for i, (p, s, k) in enumerate(zip(pieces, scores, kinds)) if k == "normal"}
        self.longest = max(map(len, known), default=1)
        self.unknown = min((s for s, _ in known.values()), default=0.0) - 10
        #: Score and id of every piece; beginnings of pieces have the id -1.
        self.nodes = {p[:n]: (0.0, -1) for p in known for n in range(1, len(p))} | known
        self.byte_id = [i for _, i in sorted((p, i) for i, (p, k) in enumerate(zip(pieces, kinds)) if k == "byte")]
        byte_of = {i: bytes([b]) for b, i in enumerate(self.byte_id)}
        self.bytes_of = [byte_of.get(i) or (p.replace(SPACE, " ").encode() if k == "normal" else b"")
                         for i, (p, k) in enumerate(zip(pieces, kinds))]
        self.separable = not any(SPACE in p.lstrip(SPACE) for p in known)
        self.single = np.array(sorted(ord(p) for p in known if len(p) == 1), np.uint32)
        self.ascii_ids = np.array(self.byte_id[:128], np.int32)
        self.table = PieceTable(self.nodes)
        self.sizes = np.array([len(b) for b in self.bytes_of])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.joined = np.frombuffer(b"".join(self.bytes_of), np.uint8)

    def stream(self, text: str) -> Iterator[int]:
        """Ids of the best path through a text.

        ``score``, ``back`` and ``ids`` describe the best path to each boundary
        from ``done``, the last one committed, up to the longest piece ahead.
        """
        node, longest, end = self.nodes.get, self.longest, len(text)
        score, back, ids, done, check = [0.0], [0], [-1], 0, 4 * longest
        for at in range(end):
            while len(score) <= min(longest, end - at) + at - done:
                score.append(-inf)
                back.append(at)
                ids.append(-1)
            so_far, single = score[at - done], False
            for upto in range(at + 1, min(at + longest, end) + 1):
                found = node(text[at:upto])
                if found is None:
                    break
                if found[1] >= 0:
                    single |= upto == at + 1
                    place = upto - done
                    if so_far + found[0] > score[place]:
                        score[place], back[place], ids[place] = so_far + found[0], at, found[1]
            if not single and so_far + self.unknown > score[at + 1 - done]:
                score[at + 1 - done], back[at + 1 - done], ids[at + 1 - done] = so_far + self.unknown, at, -1
            if at - done >= check:
                # Follow the open paths back until they meet.
                alive = {p for p in range(at + 1, min(at + longest, end) + 1) if score[p - done] > -inf}
                while len(alive) > 1:
                    last = max(alive)
                    alive.discard(last)
                    alive.add(back[last - done])
                meeting = alive.pop()
                yield from self._path(text, back, ids, done, meeting)
                del score[:meeting - done], back[:meeting - done], ids[:meeting - done]
                check = 4 * longest if meeting > done else 2 * check
                done = meeting
        yield from self._path(text, back, ids, done, end)

    def _path(self, text: str, back: list[int], ids: list[int], done: int, upto: int) -> list[int]:
        path: list[int] = []
        while upto > done:
            number, begin = ids[upto - done], back[upto - done]
            path.extend([number] if number >= 0 else [self.byte_id[b] for b in reversed(text[begin:upto].encode())])
            upto = begin
        return path[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text."""
        if not text:
            return np.zeros(0, np.int32)
        ids: list[int] = []
        for i, part in enumerate((" " + text).split(SPACE)):
            if i:
                ids.extend(self.byte_id[b] for b in SPACE.encode())
            ids.extend(self.stream(part.replace(" ", SPACE)))
        return np.array(ids, np.int32)

    def encode_all(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of many texts.

        Where no piece of the vocabulary reaches over the beginning of a word,
        all paths meet there.  Each different word of such texts is searched
        once, all of them side by side.  Very long words, and texts with runs
        of spaces, go through the stream.
        """
        out: list[np.ndarray | None] = [None] * len(texts)
        plain = [i for i, t in enumerate(texts) if self.separable and t and b"  " not in t and t[0] != 32 and _SPACE not in t]
        if plain:
            split = pc.split_pattern(pa.array([texts[i] for i in plain], pa.binary()).cast(pa.string()), " ")
            coded = split.flatten().dictionary_encode()
            words = [SPACE + w for w in coded.dictionary.to_pylist()]
            ids, first = self._word_ids(words)
            index = coded.indices.to_numpy()
            places, _ = spread(first[index], first[index + 1])
            ends = np.concatenate([[0], np.cumsum(first[index + 1] - first[index])])[split.offsets.to_numpy()]
            for i, a, b in zip(plain, ends[:-1], ends[1:]):
                out[i] = ids[places[a:b]]
        return [self.encode(texts[i].decode("utf-8", "replace")) if o is None else o for i, o in enumerate(out)]

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where those of each word begin."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        found, counts = [], np.zeros(len(words), np.int64)
        owner = []
        for least, most in ((0, 8), (8, 16), (16, LONG_WORD)):
            rows = np.flatnonzero((lengths > least) & (lengths <= most))
            if not len(rows):
                continue
            chars = np.array([words[r] for r in rows], dtype=f"<U{most}").view(np.uint32).reshape(len(rows), most)
            # Left to the stream: characters whose fallback has several bytes, and NUL.
            wide = ((chars > 127) & ~np.isin(chars, self.single)).any(axis=1)
            wide |= np.count_nonzero(chars, axis=1) != lengths[rows]
            rows, chars = rows[~wide], chars[~wide]
            ids, count = best_paths(chars, lengths[rows], self.table, self.longest, self.unknown, self.ascii_ids)
            counts[rows] = count
            found.append(ids[np.arange(most) >= most - count[:, None]])
            owner.append(np.repeat(rows, count))
        for row in np.flatnonzero(counts == 0):
            ids = np.fromiter(self.stream(words[row]), np.int32)
            counts[row] = len(ids)
            found.append(ids)
            owner.append(np.full(len(ids), row))
        order = np.argsort(np.concatenate(owner), kind="stable")
        return np.concatenate(found)[order], np.concatenate([[0], np.cumsum(counts)])

    def decode(self, ids: Iterable[int]) -> str:
        """The text of an id sequence; control ids are skipped."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:].decode("utf-8", "replace")

    def decode_all(self, lists: pa.ListArray) -> pa.StringArray:
        """Texts of many id lists: the bytes of all ids side by side, without the
        space before each text.  A null list gives an empty text."""
        ids = lists.flatten().to_numpy()
        places, _ = spread(self.first[ids], self.first[ids] + self.sizes[ids])
        counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        full = np.diff(ends) > 0
        data = np.delete(self.joined[places], ends[:-1][full])
        ends = ends - np.concatenate([[0], np.cumsum(full)])
        return pa.StringArray.from_buffers(len(lists), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data))


def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Vocabulary of a SentencePiece model file with byte pieces; by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = range(model.get_piece_size())
    kinds = ["byte" if model.is_byte(i) else "other" if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
             else "normal" for i in ids]
    if kinds.count("byte") != 256:
        raise ValueError("the model has no piece for every byte")
    return PieceVocabulary([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids], kinds)


def encode_texts(df: DataFrame, keep: list[str], text_col: str, vocabulary: PieceVocabulary) -> DataFrame:
    """``keep`` columns, ``ids`` of every whole text, and ``exact``: whether
    decoding the ids gave back the text.  Null and empty texts get no ids."""
    def encode(texts: list[bytes]) -> dict:
        parts = vocabulary.encode_all(texts)
        ends = np.cumsum([0, *map(len, parts)])
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts)))
        decoded = vocabulary.decode_all(ids).cast(pa.binary())
        return {"ids": ids, "exact": pc.equal(decoded, pa.array(texts, pa.binary()))}

    return map_texts(df, keep, text_col, {"ids": "array<int>", "exact": "boolean"}, encode)


def decode_ids(df: DataFrame, keep: list[str], ids_col: str, vocabulary: PieceVocabulary, out_col: str = "decoded") -> DataFrame:
    """``keep`` columns and the text of every id array; null gives an empty text.
    The ids must come from whole texts, as those of ``encode_texts`` do."""
    names = [*keep, out_col]

    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], vocabulary.decode_all(batch.column(len(keep)))], names=names)

    source = df.select(*keep, ids_col)
    return source.mapInArrow(run, df.select(*keep).schema.add(out_col, "string"))
