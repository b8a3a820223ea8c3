"""Token ids of documents in succinct files that can be searched without unpacking."""

from __future__ import annotations

import functools
import itertools
import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lampwire.llm.common import joined_slices, stored, table, text_or_empty
from lampwire.session import work_dir

VOCABULARY = "word_bpe_49k.json"
#: Bits of a plane between two stored counts of ones.
BLOCK = 4096
#: Words whose ids a worker remembers.
REMEMBERED = 1_000_000
SIGNS = "!#$%&*,.:;?"


class WaveletMatrix:
    """A sequence of numbers as one bit-plane per bit, highest first.

    Each plane holds that bit of all numbers in the order in which the planes
    before it left them: zeros first, then ones.  Counts of ones before every
    ``BLOCK`` bits make rank and select fast.
    """

    def __init__(self, n: int, planes: list[np.ndarray], zeros: list[int], counts: list[np.ndarray]):
        self.n, self.planes, self.zeros, self.counts = n, planes, zeros, counts

    @classmethod
    def of(cls, numbers: np.ndarray) -> WaveletMatrix:
        n, planes, zeros, counts = len(numbers), [], [], []
        bits = max(1, int(numbers.max(initial=0)).bit_length())
        numbers = numbers.astype(np.uint16 if bits <= 16 else np.uint32)
        for bit in reversed(range(bits)):
            ones = (numbers >> bit) & 1 > 0
            plane = np.packbits(ones, bitorder="little")
            planes.append(np.pad(plane, (0, -len(plane) % (BLOCK // 8))))
            zeros.append(n - int(ones.sum()))
            per_block = np.bitwise_count(planes[-1].reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.uint32)
            counts.append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32))
            numbers = np.concatenate([numbers[np.flatnonzero(~ones)], numbers[np.flatnonzero(ones)]])  # twice as fast as by masks
        return cls(n, planes, zeros, counts)

    def numbers(self) -> np.ndarray:
        """The whole sequence."""
        out = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.n, bitorder="little").view(bool)
            before = np.empty_like(out)
            before[np.flatnonzero(~ones)] = out[:zeros]
            before[np.flatnonzero(ones)] = out[zeros:] | out.dtype.type(1 << bit)
            out = before
        return out.astype(np.uint32)

    def _ones(self, level: int, at: int) -> int:
        """Ones before position ``at`` of a plane."""
        block, rest = divmod(at, BLOCK)
        part = self.planes[level][block * BLOCK // 8:][:(rest + 7) // 8]
        extra = int(np.unpackbits(part, bitorder="little")[:rest].sum()) if rest else 0
        return int(self.counts[level][block]) + extra

    def __getitem__(self, at: int) -> int:
        value = 0
        for level, plane in enumerate(self.planes):
            one = int(plane[at // 8]) >> at % 8 & 1
            ones = self._ones(level, at)
            value, at = value << 1 | one, self.zeros[level] + ones if one else at - ones
        return value

    def _range(self, number: int, low: int, high: int) -> tuple[int, int]:
        """Where the occurrences between two positions lie after the last plane."""
        if number >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            ones = self._ones(level, low), self._ones(level, high)
            if number >> (len(self.planes) - 1 - level) & 1:
                low, high = (self.zeros[level] + x for x in ones)
            else:
                low, high = low - ones[0], high - ones[1]
        return low, high

    def count(self, number: int, low: int = 0, high: int | None = None) -> int:
        """How often ``number`` occurs between two positions."""
        low, high = self._range(number, low, self.n if high is None else high)
        return high - low

    def _select(self, level: int, one: int, k: int) -> int:
        """Position of the ``k``-th one, or zero, of a plane."""
        before = self.counts[level].astype(np.int64)
        if not one:
            before = np.arange(len(before)) * BLOCK - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8:(block + 1) * BLOCK // 8], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == one)[k - int(before[block])])

    def find(self, number: int) -> list[int]:
        """All positions of ``number``, in order."""
        found = []
        for at in range(*self._range(number, 0, self.n)):
            for level in reversed(range(len(self.planes))):
                one = number >> (len(self.planes) - 1 - level) & 1
                at = self._select(level, one, at - self.zeros[level] if one else at)
            found.append(at)
        return found


def pack(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A token file: a line of JSON, document ids and lengths, then planes and their counts."""
    matrix = WaveletMatrix.of(ids)
    head = json.dumps({"tokens": matrix.n, "docs": len(doc_ids), "zeros": matrix.zeros}).encode() + b"\n"
    return b"".join([head, doc_ids.astype("<i8").tobytes(), lengths.astype("<i8").tobytes(),
                     *(x for p, c in zip(matrix.planes, matrix.counts, strict=True)
                       for x in (p.tobytes(), c.astype("<u4").tobytes()))])


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, lengths and tokens of a token file; nothing is decoded yet."""
    at = data.index(b"\n") + 1
    head = json.loads(data[:at])

    def take(kind: str, n: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, n, at)
        at += part.nbytes
        return part

    doc_ids, lengths = take("<i8", head["docs"]), take("<i8", head["docs"])
    blocks, planes, counts = -(-head["tokens"] // BLOCK), [], []
    for _ in head["zeros"]:
        planes.append(take("u1", blocks * BLOCK // 8))
        counts.append(take("<u4", blocks + 1))
    return doc_ids, lengths, WaveletMatrix(head["tokens"], planes, head["zeros"], counts)


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str):
    """The library's tokenizer and the ids of words that a worker remembers."""
    from tokenizers import Tokenizer
    return Tokenizer.from_file(path), {}


def _parts(words: pa.Array) -> pa.Array:
    """Two strings for each word: the word without the signs after it, and these.

    The vocabulary keeps letters and signs apart.  It also lowers case, where a capital I with
    a dot becomes a letter and a mark that stays with signs; such a word is not cut.
    """
    core = pc.ascii_rtrim(words, SIGNS)
    last = pc.utf8_slice_codeunits(core, -1, None)
    cut = pc.and_(pc.utf8_is_alpha(last), pc.not_equal(last, "İ")).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(words).to_numpy())])
    borders = np.empty(2 * len(words) + 1, np.int32)
    borders[::2] = ends
    borders[1::2] = np.where(cut, ends[:-1] + pc.binary_length(core).to_numpy(), ends[1:])
    return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(borders), words.buffers()[2] or pa.py_buffer(b""))


def _lowered(words: pa.Array) -> pa.Array:
    """ASCII words in lower case, so that fewer are new; ``<`` may start a name whose case counts."""
    plain = pc.and_(pc.string_is_ascii(words), pc.invert(pc.match_substring(words, "<")))
    return pc.if_else(plain, pc.ascii_lower(words), words)


def _ids_of(words: list[str], tokenizer) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids.  Words of letters alone are encoded many at a time, with spaces between."""
    alone = [w for w in words if not w.isalpha()]
    letters = [w for w in words if w.isalpha()]
    for i in range(0, len(letters), 1000):
        some = letters[i:i + 1000]
        found = tokenizer.encode_batch([" ".join(some)], add_special_tokens=False)[0]
        ends = np.flatnonzero(np.diff(found.word_ids, append=-1)) + 1
        if len(ends) == len(some):
            ids, ends = np.array(found.ids, "<u4").tobytes(), (4 * ends).tolist()
            yield from zip(some, [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True)
        else:  # the library cuts one of them
            alone += some
    for i in range(0, len(alone), 10_000):
        some = alone[i:i + 10_000]
        for word, found in zip(some, tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True):
            yield word, np.array(found.ids, "<u4").tobytes()


def _encode(texts: list[str], path: str, end: int) -> list[np.ndarray]:
    """Ids of each text with the end id.  No token spans white space, so each word is encoded once."""
    tokenizer, known = _tokenizer(path)
    split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    words = split.flatten().dictionary_encode()
    parts = _parts(words.dictionary).dictionary_encode()
    names = _lowered(parts.dictionary).to_numpy(zero_copy_only=False).tolist()
    new = dict(_ids_of(list({n for n in names if n not in known}), tokenizer))
    found = [new[n] if n in new else known[n] for n in names]
    known.update(itertools.islice(new.items(), max(0, REMEMBERED - len(known))))  # words met early are the frequent ones
    ids, sizes = joined_slices(np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64) // 4, parts.indices.to_numpy())
    ids, sizes = np.append(ids, np.uint32(end)), np.append(sizes.reshape(-1, 2).sum(axis=1), 1)
    ends = split.offsets.to_numpy()[1:]
    ids, sizes = joined_slices(ids, sizes, np.insert(words.indices.to_numpy(), ends, len(sizes) - 1))
    ends = np.cumsum(sizes)[ends + np.arange(len(ends))].tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end: int = 2,
                      tokens_per_file: int = 4_000_000) -> DataFrame:
    """Encode all texts and write them in ascending ``doc_id`` order into token files.

    ``vocabulary`` is a file of the tokenizers library that lowers case, drops white
    space and splits words between letters and other signs;
    ``end`` follows each document.  Null texts count as empty.  A file ends at the
    first document that reaches ``tokens_per_file``, so one document is never
    cut.  Files get names of their own, and only those of finished tasks are
    listed.  Needs ``doc_id, text``.

    Returns ``file, start, tokens``: each file and the number of ids before it.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        store, root = FileSystem.from_uri(folder)
        doc_ids, ids, size = [], [], 0

        def flush() -> pd.DataFrame:
            name = f"{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                out.write(pack(np.array(doc_ids), np.array([len(x) for x in ids]), np.concatenate(ids)))
            return pd.DataFrame({"file": [f"{folder}/{name}"], "first": doc_ids[:1], "tokens": [size]})

        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i:i + 1000]
                for doc_id, own in zip(part["doc_id"], _encode(part["text"].tolist(), vocabulary, end), strict=True):
                    doc_ids.append(doc_id)
                    ids.append(own)
                    size += len(own)
                    if size >= tokens_per_file:
                        yield flush()
                        doc_ids, ids, size = [], [], 0
        if doc_ids:
            yield flush()

    store, root = FileSystem.from_uri(folder)
    store.create_dir(root)
    rows = docs.select("doc_id", text_or_empty().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(rows.mapInPandas(write, "file string, first long, tokens long"), "token-files")
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), "tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["file"], batch["start"], strict=True):
                store, name = FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as raw:
                    doc_ids, lengths, matrix = unpack(raw.read())
                ends = np.cumsum(lengths)
                ids = matrix.numbers().astype("<u4")
                yield pd.DataFrame({"doc_id": doc_ids, "start": start + ends - lengths, "n_tokens": lengths,
                                    "ids_crc32": [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, lengths, strict=True)]})

    n = max(1, files.count())
    return files.repartition(n, "file").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data: str, vocabulary: str | None = None) -> DataFrame:
    """Write the tokens of all documents of a data folder and describe them as read back."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return read_token_files(write_token_files(table(spark, data, "documents"), work_dir(spark, "tokens"), vocabulary))
