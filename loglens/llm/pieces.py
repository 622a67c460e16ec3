"""SentencePiece encoding and decoding for vocabularies that were learnt by merging.

A text begins as single characters. Pairs of neighbours that form a piece wait in an agenda,
best score first and leftmost first among equals; the next pair is merged, and the new piece
forms pairs with its own neighbours. Characters outside the vocabulary become byte pieces.

No piece holds a space after another character, or any character that lies outside the
vocabulary, so merges never cross these borders. Texts are cut there, and each distinct
stretch is merged once. Short stretches have their agendas side by side in the rows of a
matrix, which numpy advances by a merge each at a time; a long one has a heap of its own.
The sentencepiece library encodes the new stretches of every Arrow batch too, and a job stops
if it finds other ids.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from loglens.llm.words import slices, strings

PIECES = "piece_bpe_32k.model"
SPACE = "▁"
KNOWN_IDS = 1_500_000
DECODED_IDS = 1 << 18  # at a time
SHORT = (8, 12, 16, 32, 64)  # up to the last of these lengths, stretches are merged in rows, and remembered
NO_RANK = 1 << 31
NO_SYMBOL = -1

codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


def pieces_path(path: str | None = None) -> str:
    """`path`, or the default model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES)


class PieceCodec:
    """Encodes and decodes with the merges of one SentencePiece model.

    The model has to be of the merging kind, with byte pieces, a space before each text and no
    other changes of texts. Encoding stops with an error where that does not hold.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.library = model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self._bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        if len(self._bytes) < 256 or any(map(model.is_unused, ids)):
            raise ValueError("the model lacks byte pieces or has unused ones")
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self._ids = {model.id_to_piece(i): i for i in plain}
        order = {score: k for k, score in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
        self._order = {piece: order[model.get_score(i)] for piece, i in self._ids.items()}
        self._cut_spaces = not any(b == SPACE != a for piece in self._ids for a, b in zip(piece, piece[1:]))
        self._alone = np.zeros(256, bool)
        self._alone[[c for c in range(128) if chr(c) != " " and not any(chr(c) in piece for piece in self._ids)]] = True
        self._border = int(np.flatnonzero(self._alone)[-1])  # an ASCII character that merges with no other
        surface = {i: bytes([b]) for b, i in self._bytes.items()} | {i: piece.replace(SPACE, " ").encode() for piece, i in self._ids.items()}
        surface |= {i: " ⁇ ".encode() for i in ids if model.is_unknown(i)}
        self._surface = pa.array([surface.get(i, b"") for i in ids], pa.large_binary())
        self._forget()
        self._symbols = np.arange(len(ids), len(ids) + 0x110000, dtype=np.int64)  # by character; unknown ones follow the vocabulary
        for piece, i in self._ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        self._symbols[ord(" ")] = self._symbols[ord(SPACE)]
        pairs = sorted((a << 32 | b, self._order[piece], i) for piece, i in self._ids.items() for a, b in self._halves(piece))
        self._pairs, self._ranks, self._unions = np.array([*pairs, (np.iinfo(np.int64).max, NO_RANK, 0)], np.int64).T.copy()

    def _halves(self, piece: str) -> Iterator[tuple[int, int]]:
        """The two symbols of every way to form `piece` from two."""
        for cut in range(1, len(piece)):
            a, b = (int(self._symbols[ord(x)]) if len(x) == 1 else self._ids.get(x) for x in (piece[:cut], piece[cut:]))
            if a is not None and b is not None:
                yield a, b

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair of symbols, the place of the piece they form in the order of scores, and its id."""
        keys = left << 32 | right
        at = np.searchsorted(self._pairs, keys)
        found = self._pairs[at] == keys
        return np.where(found, self._ranks[at], NO_RANK), self._unions[at]

    def merged_rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As `merged` for many short stretches, a merge of each row at a time: all ids in order, and how many each has."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        symbols = np.full((len(texts), int(lengths.max()) + 1), NO_SYMBOL, np.int64)
        symbols[np.arange(symbols.shape[1]) < lengths[:, None]] = self._symbols[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
        unknown = np.flatnonzero((symbols >= len(self._surface)).any(axis=1)).tolist()
        result = np.full((len(texts), symbols.shape[1] * (4 if unknown else 1)), NO_SYMBOL, np.int32)
        ranks = self._pair(symbols[:, :-1], symbols[:, 1:])[0]
        rows = np.arange(len(texts))
        while True:
            best = ranks.argmin(axis=1)
            live = ranks[np.arange(len(rows)), best] < NO_RANK
            result[rows[~live], : symbols.shape[1]] = symbols[~live]
            rows, symbols, ranks, best = rows[live], symbols[live], ranks[live], best[live]
            if not len(rows):
                break
            each, columns = np.arange(len(rows)), np.arange(symbols.shape[1] - 1)
            union = self._pair(symbols[each, best], symbols[each, best + 1])[1]
            symbols = np.take_along_axis(symbols, columns + (columns > best[:, None]), axis=1)
            symbols[each, best] = union
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= best[:, None]), axis=1)
            ranks[each, best] = self._pair(union, symbols[each, best + 1])[0]
            led = best > 0
            each, best = each[led], best[led]
            ranks[each, best - 1] = self._pair(symbols[each, best - 1], union[led])[0]
        for row in unknown:
            ids = self.merged(texts[row])
            result[row] = NO_SYMBOL
            result[row, : len(ids)] = ids
        kept = result != NO_SYMBOL
        return result[kept], kept.sum(axis=1)

    def merged(self, text: str) -> list[int]:
        """Ids of a stretch of text, by merging the best pair on the agenda until none is left."""
        order, parts = self._order, list(text.replace(" ", SPACE))
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts)))
        agenda = [order[a + b] << 32 | i for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in order]
        heapq.heapify(agenda)
        while agenda:
            entry = heapq.heappop(agenda)
            left = entry & 0xFFFFFFFF
            right = after[left]
            if right == len(parts) or order.get(both := parts[left] + parts[right]) != entry >> 32 or not parts[left]:
                continue  # one of the two has been merged with another neighbour
            parts[left], parts[right] = both, ""
            after[left] = follower = after[right]
            before[follower] = left
            if follower < len(parts) and (k := order.get(both + parts[follower])) is not None:
                heapq.heappush(agenda, k << 32 | left)
            leader = before[left]
            if leader >= 0 and (k := order.get(parts[leader] + both)) is not None:
                heapq.heappush(agenda, k << 32 | leader)
        ids, found = self._ids, []
        for part in filter(None, parts):
            if part in ids:
                found.append(ids[part])
            else:
                found += [self._bytes[b] for b in part.encode()]
        return found

    def _stretches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Stretches that no merge crosses, with spaces as pieces have them, and the offset of each text's first."""
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        none = pa.scalar("", pa.large_string())
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, none))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        starts = np.zeros(len(data) + 1, bool)
        if self._cut_spaces:
            space, alone = data == 32, self._alone[data]
            starts[1:-1] = (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
        starts[offsets] = True
        ends = np.flatnonzero(starts)
        cut = pa.Array.from_buffers(pa.large_string(), max(0, len(ends) - 1), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data.tobytes())])
        return cut, np.searchsorted(ends, offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the offset of each text's first id (one more than texts). Nulls are empty texts."""
        stretches, firsts = self._stretches(texts)
        coded = stretches.dictionary_encode()
        texts = strings(coded.dictionary)
        if len(self._ids_of_known) > KNOWN_IDS:
            self._forget()
        places = np.fromiter(map(self._known.get, texts, repeat(-1)), np.int64, len(texts))
        new = np.flatnonzero(places < 0)
        places[new] = self._learn([texts[k] for k in new.tolist()])
        which = places[coded.indices.to_numpy()]
        first = self._ends[which]
        counts = self._ends[which + 1] - first
        ends = np.concatenate(([0], np.cumsum(counts)))
        return self._ids_of_known[np.arange(ends[-1]) + np.repeat(first - ends[:-1], counts)], ends[firsts]

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids_of_known, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, texts: list[str]) -> np.ndarray:
        """Merge new stretches, check and keep their ids; returns their places. Short ones are found again later."""
        if not texts:
            return np.zeros(0, np.int64)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(lengths, kind="stable")
        ordered = [texts[k] for k in order.tolist()]
        borders = [0, *np.searchsorted(lengths[order], SHORT, side="right").tolist()]
        parts = [self.merged_rows(ordered[a:b]) for a, b in zip(borders, borders[1:]) if a < b]
        for text in ordered[borders[-1] :]:
            ids = self.merged(text)
            parts.append((np.array(ids, np.int32), np.array([len(ids)])))
        ids, sizes = map(np.concatenate, zip(*parts))
        ends = np.cumsum(sizes)
        self._check(ordered, ids, ends - sizes)
        places = np.empty(len(texts), np.int64)
        places[order] = np.arange(len(texts)) + len(self._ends) - 1
        self._known.update(zip(ordered[: borders[-1]], range(len(self._ends) - 1, len(self._ends) - 1 + borders[-1])))
        self._ends = np.concatenate((self._ends, self._ends[-1] + ends))
        self._ids_of_known = np.concatenate((self._ids_of_known, ids))
        return places

    def _check(self, texts: list[str], ids: np.ndarray, starts: np.ndarray) -> None:
        """Stop unless the library gives the same ids for all `texts`, each after a character that merges with none."""
        border = chr(self._border)
        expected = self.library.encode(border + border.join(texts), num_threads=1)[1:]  # after the space that it puts first
        if not np.array_equal(np.insert(ids, starts, self._bytes[self._border]), expected):
            raise ValueError("the sentencepiece library encodes these texts differently: the model changes texts or does not merge")

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The text of each run of ids, without the space that encoding puts before it."""
        parts = self._surface.take(pa.array(ids))
        ends = np.frombuffer(parts.buffers()[1], np.int64)[: len(parts) + 1] if len(parts) else np.zeros(1, np.int64)
        data = memoryview(parts.buffers()[2] or b"")
        texts = (bytes(data[a:b]).decode("utf-8", "each-byte") for a, b in zip(ends[offsets[:-1]], ends[offsets[1:]]))
        runs = (ids[a:b] for a, b in zip(offsets, offsets[1:]))
        return [text.removeprefix(" ") if self._spaced(run) else text for text, run in zip(texts, runs)]

    def _spaced(self, ids: np.ndarray) -> bool:
        """Whether a text begins with a piece, whose first space is dropped, and not with a byte."""
        first = next((int(i) for i in ids if not self.library.is_control(int(i))), None)
        return first is not None and not self.library.is_byte(first) and not self.library.is_unknown(first)


@lru_cache(maxsize=1)
def loaded(path: str) -> PieceCodec:
    """The codec of a model file, kept with its known stretches for a worker's next tasks."""
    return PieceCodec(path)


def encode_texts(documents: DataFrame, path: str | None = None) -> DataFrame:
    """doc_id and ids of every whole text, as the sentencepiece library encodes it.

    Null and empty texts have no ids. Every row is encoded by itself, repeated rows and null
    doc_ids too, and an empty table gives an empty result. Other columns are not read.
    """
    path = pieces_path(path)
    kinds = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = loaded(path)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, offsets = codec.encode(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), lists], schema=kinds)

    return documents.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """All columns of `encoded`, and the text that its column `ids` stands for as `decoded`.

    Null ids give an empty text. Bytes that form no character give U+FFFD each. A column
    `decoded` that was there before is replaced.
    """
    path = pieces_path(path)
    rest = encoded.drop("decoded")

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = loaded(path)
        for batch in batches:
            for part in slices(batch, "ids", DECODED_IDS):
                lists = part.column("ids")
                offsets = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
                texts = codec.decode(lists.flatten().to_numpy(), offsets)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    return rest.mapInArrow(decoded, StructType([*rest.schema.fields, StructField("decoded", StringType())]))
