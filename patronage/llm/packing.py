"""Pack tokenized documents into as few fixed-length training sequences as possible.

Each sequence is filled greedily with the longest piece that still fits. Then its shortest piece
may be exchanged for two unpacked pieces that together fill the widened gap more tightly
(best two fit). Pieces are dealt evenly to groups of bounded size that are packed independently,
which costs at most about one unfilled sequence per group.
"""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

REMEMBERED_WORDS = 300_000
PART_BYTES = 4 << 20  # texts are tokenized in parts of about this size
MARKS = string.punctuation.encode()
LATIN_END = "\u0250"  # letters before it are composed and have simple lower cases

# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
_UNPRINTABLE = [b for b in range(256) if not (0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE)]
_BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(_UNPRINTABLE)}


class WordwiseTokenizer:
    """Token ids of texts as little-endian 32-bit numbers, remembering the ids of each word.

    Valid for byte-level tokenizers that lower-case, drop white space, never join words or split
    letters, and keep marks after letters apart from them, as the result is then that of the words
    one by one. Words of plain Latin letters go to the merge rules directly, which skips the costly
    general preparation. Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # words known before; those that come again are kept

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; each different word is looked up once. Null texts are empty."""
        lines = pc.replace_substring(texts.cast(pa.binary()).fill_null(b""), b"\n", b" ")
        split = pc.split_pattern(lines, b" ")
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int32)[split.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        known, older = self.known, self.older
        fresh = set(words).difference(known)
        again = fresh.intersection(older)
        known.update((word, older[word]) for word in again)
        others = []
        for word in fresh - again:
            stem = word.rstrip(MARKS)
            text = stem.decode("utf-8", "replace")
            if not _is_plain(text):
                others.append(word)
                continue
            ids = known.get(stem) or older.get(stem) or self._plain_ids(text.lower())
            known[stem] = ids
            if tail := word[len(stem) :]:
                if tail not in known:
                    known[tail] = self._ids([tail])[0]
                known[word] = ids + known[tail]
        known.update(zip(others, self._ids(others)))
        return [known[word] for word in words]

    def _plain_ids(self, word: str) -> bytes:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()

    def _ids(self, words: list[bytes]) -> list[bytes]:
        texts = [word.decode("utf-8", "replace") for word in words]
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def _is_plain(word: str) -> bool:
    """Whether a word has only Latin letters, also when lower-cased: some become a letter and a mark."""
    return word.isalpha() and (word.isascii() or (max(word) < LATIN_END and word.lower().isalpha()))


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordwiseTokenizer:
    """The tokenizer of this Python worker, kept between its tasks."""
    return WordwiseTokenizer(definition)


def tokenize_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every document followed by ``end_id``, cut into pieces of at most ``capacity``.

    ``tokenizer_file`` defines a tokenizer that never joins words over white space. Returns
    doc_id, piece (from 0), start (tokens of the document before the piece), length and ids
    (little-endian unsigned 32-bit numbers). A null text is empty and gives one piece of the end
    token; rows are independent, so repeated rows give repeated pieces. Other columns are dropped.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            texts = batch.column(1)
            at, step = 0, max(1, PART_BYTES * len(texts) // max(1, texts.nbytes))
            while at < len(texts):
                part = texts.slice(at, step)
                rows = [[], [], [], []]
                for i, ids in enumerate(tokenizer.encode(part)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), width)):
                        for column, value in zip(rows, (at + i, piece, start // 4, ids[start : start + width])):
                            column.append(value)
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(rows[0], pa.int64())),
                        pa.array(rows[1], pa.int32()),
                        pa.array(rows[2], pa.int64()),
                        pa.array([len(x) // 4 for x in rows[3]], pa.int64()),
                        pa.array(rows[3], pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )
                at += len(part)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of each length (1 to capacity).

    Lengths at hand are kept as bits of one number, so the longest that fits a gap and a pair with
    a wanted sum (the set meets its own mirror image) are each found by a few bit operations.
    """
    rows = [[] for _ in range(capacity + 1)]
    for row in range(len(lengths) - 1, -1, -1):
        rows[lengths[row]].append(row)
    here = sum(1 << n for n, own in enumerate(rows) if own)
    mirror = sum(1 << (capacity - n) for n, own in enumerate(rows) if own)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)

    def take(n: int) -> int:
        nonlocal here, mirror
        row = rows[n].pop()
        if not rows[n]:
            here ^= 1 << n
            mirror ^= 1 << (capacity - n)
        return row

    number = 0
    while here:
        gap, packed = capacity, []
        while fits := here & ((1 << (gap + 1)) - 1):
            n = fits.bit_length() - 1
            packed.append((n, take(n)))
            gap -= n
        shortest = packed[-1][0]
        for wanted in range(gap + shortest, shortest, -1) if gap else ():
            pairs = here & (mirror >> (capacity - wanted))
            longer = pairs.bit_length() - 1
            if pairs and longer * 2 == wanted and len(rows[longer]) < 2:
                pairs = 0
            if pairs:
                n, row = packed.pop()
                packed += [(longer, take(longer)), (wanted - longer, take(wanted - longer))]
                if not rows[n]:
                    here |= 1 << n
                    mirror |= 1 << (capacity - n)
                rows[n].append(row)
                break
        offset = 0
        for n, row in packed:
            bins[row], offsets[row] = number, offset
            offset += n
        number += 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_pieces: int = 16_384) -> DataFrame:
    """Place every piece in a sequence: adds sequence_id and offset to the rows of ``pieces``.

    ``pieces`` needs doc_id, piece and length (1 to capacity) and should be a written table, as it
    is read twice. Pieces in a sequence follow each other without gaps from offset 0.
    """
    groups = pieces.count() // group_pieces + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches).sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, offsets = best_two_fit(table["length"].to_numpy(), capacity)
        first = TaskContext.get().partitionId() << 32
        yield from table.append_column("sequence_id", pa.array(bins + first)).append_column("offset", pa.array(offsets)).to_batches()

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return pieces.repartition(groups).mapInArrow(pack, schema)
