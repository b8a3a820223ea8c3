"""SentencePiece encoding and decoding as joins on a table of pieces."""

from __future__ import annotations

import functools
import itertools
import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import regex
from pyarrow.fs import FileSelector, FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lampwire.llm.common import joined_slices, stored, table, text_or_empty
from lampwire.operators.joins import broadcast_if_small
from lampwire.session import work_dir

VOCABULARY = "piece_bpe_32k.model"
#: Most rows, and about as many bytes of text, that share one list of units.
PART_ROWS, PART_BYTES = 4096, 1 << 24

#: Most texts whose units and ids a task holds at a time.
TEXTS = 1000
#: Kinds of characters, beside 0 for signs.  ``▁`` stands for a space.
LETTER, SPACE = 1, 2
#: Longer units are encoded by the library; a bit of a BIGINT marks each position of shorter ones.
LONGEST = 48
#: This bit of the borders says that merging once from best to worst is not enough.
AGAIN = 62


@functools.lru_cache(maxsize=1)
def _model(path: str):
    """The library's model, a decoder, ordinary pieces with their ids, and the ids of the 256 bytes."""
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_file=path)
    pieces = read_pieces(path)[0]
    return (processor, Decoder(processor), pa.array([p for p, _, _ in pieces], pa.string()), np.array([i for _, i, _ in pieces], np.int32),
            np.array([processor.piece_to_id(f"<0x{x:02X}>") for x in range(256)], np.int32))


def read_pieces(path: str) -> tuple[list[tuple[str, int, float]], str]:
    """Ordinary pieces of a model file with ids and scores, and the kind of model."""
    from sentencepiece import sentencepiece_model_pb2 as proto
    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    if model.normalizer_spec.precompiled_charsmap or model.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("only models that leave the text as it is are supported")
    pieces = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type in (proto.ModelProto.SentencePiece.NORMAL,
                                                                                    proto.ModelProto.SentencePiece.USER_DEFINED)]
    return pieces, "unigram" if model.trainer_spec.model_type == proto.TrainerSpec.UNIGRAM else "bpe"


@functools.lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each character."""
    kinds = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000) * np.uint8(LETTER)
    kinds[ord("▁")] = SPACE
    return kinds


def _units(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Units of all texts in order, their lengths in characters, and where those of each text end.

    A unit is a run of letters or of signs with the spaces before it, or spaces at the end.
    No piece holds both letters and signs, so units are encoded one by one.
    """
    marked = ["▁" + t.replace(" ", "▁") if t else "" for t in texts]
    ends = np.cumsum([len(m) for m in marked])
    whole = "".join(marked)
    points = np.frombuffer(whole.encode("utf-32-le"), "<u4")
    kinds = _kinds()[points]
    first = np.ones(len(points) + 1, bool)
    first[1:-1] = (kinds[1:] != kinds[:-1]) & (kinds[:-1] != SPACE)
    first[ends] = True
    borders = np.flatnonzero(first)
    n_bytes = 1 + (points > 0x7F).astype(np.int32) + (points > 0x7FF) + (points > 0xFFFF)
    offsets = np.concatenate([[0], np.cumsum(n_bytes)]).astype(np.int32)[borders]
    units = pa.StringArray.from_buffers(len(borders) - 1, pa.py_buffer(offsets), pa.py_buffer(whole.encode()))
    return units, np.diff(borders), np.searchsorted(borders, ends)


def _distinct_units(texts: list[str]) -> pa.Array:
    """Units of more than one character that are short enough to be cut by ``cut_units``."""
    found = []
    for i in range(0, len(texts), TEXTS):
        units, lengths, _ = _units(texts[i:i + TEXTS])
        found.append(units.filter(pa.array((lengths > 1) & (lengths <= LONGEST))).unique())
    units = pa.chunked_array(found, pa.string()).unique()
    return units.take(pc.sort_indices(units))


def _bit(at: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), at)


def merge_path(edges: Column, length: Column) -> Column:
    """Borders that are left when neighbours merge in order of score, as BPE models do.

    A piece can merge when its two parts stand next to each other; the best goes
    first, the leftmost of equals.  Borders are the bits of a number, and a merge takes
    one away.  Going once through the pieces from best to worst gives the same, unless a
    merge makes way for a better piece than itself.  Only pieces marked ``late`` can
    do so; where one does, the best piece is searched anew for each merge.
    """
    characters = _bit(length + 1) - 1

    def ready(cuts: Column, e: Column) -> Column:
        return (cuts.bitwiseAND(e["ends"]) == e["ends"]) & (F.bit_count(cuts.bitwiseAND(e["inside"])) == 1)

    def merged(cuts: Column, e: Column) -> Column:
        return cuts.bitwiseAND(F.bitwise_not(e["inside"]))

    def once(ordered: Column) -> Column:
        def step(cuts: Column, e: Column) -> Column:
            better = e["late"] & F.exists(ordered, lambda f: (f["cost"] < e["cost"]) & ready(merged(cuts, e), f))
            return F.when(~ready(cuts, e), cuts).when(better, merged(cuts, e).bitwiseOR(_bit(F.lit(AGAIN)))).otherwise(merged(cuts, e))
        return F.aggregate(ordered, characters, step)

    def anew(ordered: Column) -> Column:
        def step(cuts: Column, _: Column) -> Column:
            best = F.get(F.filter(ordered, lambda e: ready(cuts, e)), F.lit(0))
            return F.coalesce(merged(cuts, best), cuts)
        return F.aggregate(F.sequence(F.lit(1), length), characters, step)

    ordered = F.array_sort(F.transform(edges, lambda e: F.struct(
        e["cost"], e["start"], _bit(e["start"]).bitwiseOR(_bit(e["end"])).alias("ends"),
        (_bit(e["end"]) - _bit(e["start"] + 1)).alias("inside"), e["late"])))
    tried = F.transform(F.array(ordered), lambda o: F.struct(o.alias("edges"), once(o).alias("cuts")))
    return F.get(F.transform(tried, lambda t: F.when(t["cuts"] < _bit(F.lit(AGAIN)), t["cuts"]).otherwise(anew(t["edges"]))), F.lit(0))


def late_pieces(costs: dict[str, float]) -> set[str]:
    """Pieces that start or end one which is as good as themselves or better."""
    return {part for piece, cost in costs.items() for i in range(1, len(piece)) for part in (piece[:i], piece[i:])
            if costs.get(part, -math.inf) >= cost}


def viterbi_path(edges: Column, length: Column, unknown: float = 1e6) -> Column:
    """Borders of the pieces with the lowest sum of costs, as unigram models choose them.

    The fold keeps, for every position reached, the best sum and the borders on
    the way to it; a character without a piece costs ``unknown``.
    """
    start = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(1).cast("long").alias("cuts")))

    def reached(best: Column, end: Column) -> Column:
        def way(start: Column, cost: Column) -> Column:
            return F.struct((F.get(best, start)["cost"] + cost).alias("cost"), F.get(best, start)["cuts"].bitwiseOR(_bit(end)).alias("cuts"))
        ways = F.transform(F.filter(edges, lambda e: e["end"] == end), lambda e: way(e["start"], e["cost"]))
        return F.concat(best, F.array(F.array_min(F.concat(ways, F.array(way(end - 1, F.lit(unknown)))))))
    return F.element_at(F.aggregate(F.sequence(F.lit(1), length), start, reached), -1)["cuts"]


def cut_units(units: DataFrame, pieces: list[tuple[str, int, float]], kind: str) -> DataFrame:
    """``unit, cuts`` for distinct, non-empty strings in column ``unit``, of at most ``LONGEST`` characters.

    All substrings up to the longest piece are joined with the table of pieces.
    The matches of a unit are the edges of its lattice, and a fold over them finds
    the path.  Bit ``i`` of ``cuts`` is set where a piece starts or ends at
    position ``i``.  Units without any piece of two characters are left out for
    BPE models, units without any piece for unigram models: they fall into characters.
    """
    shortest = 2 if kind == "bpe" else 1
    costs = {p: -s for p, _, s in pieces if len(p) >= shortest}
    late = late_pieces(costs)
    known = units.sparkSession.createDataFrame([(p, c, p in late) for p, c in costs.items()], "piece string, cost double, late boolean")
    longest = max((len(p) for p, _, _ in pieces), default=1)
    length = F.char_length("unit")
    starts = units.where(length >= shortest).withColumn("start", F.explode(F.sequence(F.lit(0), length - shortest)))
    parts = starts.withColumn("end", F.explode(F.sequence(F.col("start") + shortest, F.least(length, F.col("start") + longest))))
    found = parts.withColumn("piece", F.substring("unit", F.col("start") + 1, F.col("end") - F.col("start"))).join(F.broadcast(known), "piece")
    lattice = found.groupBy("unit").agg(F.collect_list(F.struct("cost", "start", "end", "late")).alias("edges"))
    path = {"bpe": merge_path, "unigram": viterbi_path}[kind]
    return lattice.select("unit", path(F.col("edges"), length).alias("cuts"))


def encode_alone(processor, unit: str) -> list[int]:
    """Ids of a unit by the library, as inside a text.

    The library puts a space before each text.  A unit without one follows a character
    of the other kind, letter or sign, which no piece joins to it.
    """
    if unit[0] == "▁":
        return processor.encode(unit[1:].replace("▁", " "))
    before = "(" if regex.match(r"\p{L}", unit) else "x"
    return processor.encode(before + unit)[len(processor.encode(before)):]


def _ids_of_short(units: pa.Array, cuts: np.ndarray, model: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of units, one after another, and how many each has, from the borders of their pieces."""
    _, _, pieces, numbers, of_bytes = _model(model)
    letters = np.frombuffer(b"".join(units.cast(pa.binary()).to_numpy(zero_copy_only=False)), np.uint8)
    characters = np.append(np.flatnonzero(letters & 0xC0 != 0x80), len(letters))
    lengths = pc.utf8_length(units).to_numpy().astype(np.int64)
    unit, at = np.nonzero(np.unpackbits(cuts.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    inside = at < lengths[unit]  # the last border of a unit is the first of the next
    unit, at = unit[inside], at[inside]
    offsets = np.append(characters[(np.cumsum(lengths) - lengths)[unit] + at], len(letters)).astype(np.int32)
    found = pc.index_in(pa.StringArray.from_buffers(len(unit), pa.py_buffer(offsets), pa.py_buffer(letters)), value_set=pieces)
    missing = found.is_null().to_numpy(zero_copy_only=False)
    n_bytes = np.diff(offsets)
    sizes = np.where(missing, n_bytes, 1)
    ids = np.repeat(numbers[found.fill_null(0).to_numpy()], sizes)
    ids[np.repeat(missing, sizes)] = of_bytes[letters[np.repeat(missing, n_bytes)]]
    return ids, np.bincount(unit, sizes, len(units)).astype(np.int64)


def _encode(texts: list[str], model: str, known: dict[str, int]) -> list[np.ndarray]:
    """Ids of each text; ``known`` has the borders of its units, as ``cut_units`` found them."""
    units, _, ends = _units(texts)
    units = units.dictionary_encode()
    lengths = pc.utf8_length(units.dictionary).to_numpy()
    short, long = np.flatnonzero(lengths <= LONGEST), np.flatnonzero(lengths > LONGEST)
    names = units.dictionary.take(pa.array(short))
    cuts = np.fromiter(map(known.get, names.to_numpy(zero_copy_only=False), itertools.repeat(0)), np.int64, len(names))
    cuts = np.where(cuts > 0, cuts, (2 << lengths[short].astype(np.int64)) - 1)  # without borders, each character is a piece
    ids, sizes = _ids_of_short(names, cuts, model)
    alone = [np.array(encode_alone(_model(model)[0], u), np.int32) for u in units.dictionary.take(pa.array(long)).to_pylist()]
    place = np.empty(len(lengths), np.int64)
    place[np.concatenate([short, long])] = np.arange(len(lengths))
    ids, sizes = joined_slices(np.concatenate([ids, *alone]), np.concatenate([sizes, [len(a) for a in alone]]).astype(np.int64),
                               place[units.indices.to_numpy()])
    ends = np.concatenate([[0], np.cumsum(sizes)])[ends].tolist()
    return [ids[a:b] for a, b in zip([0, *ends], ends, strict=False)]


class Decoder:
    """Joins the bytes of many pieces at once."""

    def __init__(self, processor):
        names = [bytes([int(processor.id_to_piece(i)[3:-1], 16)]) if processor.is_byte(i) else b"" if processor.is_control(i)
                 or processor.is_unknown(i) else processor.id_to_piece(i).replace("▁", " ").encode() for i in range(len(processor))]
        self.sizes = np.array([len(n) for n in names])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(names), np.uint8)

    def text(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        moved = self.starts[ids] - (np.cumsum(sizes) - sizes)
        return self.bytes[np.repeat(moved, sizes) + np.arange(sizes.sum())].tobytes().decode("utf-8", "replace")[1:]


def _in_parts(docs: DataFrame) -> DataFrame:
    """``doc_id, text, part``: a number for each stretch of neighbouring rows in the files that ``docs`` is read from.

    It is the same each time the rows are read, however Spark deals the files to tasks.
    A stretch of long texts is dealt into parts of about ``PART_BYTES``.
    """
    try:
        rows = docs.select("doc_id", text_or_empty().alias("text"), "_metadata.file_path", "_metadata.row_index")
    except AnalysisException:  # not read from Parquet files, or grouped since
        return _in_parts(stored(docs.select("doc_id", "text"), "texts"))
    rows = rows.withColumn("stretch", F.xxhash64("file_path", F.floor(F.col("row_index") / PART_ROWS)))
    parts = F.ceil(F.sum(F.octet_length("text")) / PART_BYTES).cast("int")
    heavy = stored(rows.groupBy("stretch").agg(parts.alias("parts")).where("parts > 1"), "long-stretches")
    part = F.when(F.col("parts").isNull(), F.col("stretch")).otherwise(F.xxhash64("stretch", F.pmod("row_index", "parts")))
    return rows.join(broadcast_if_small(heavy), "stretch", "left").select("doc_id", "text", part.alias("part"))


def _read_cuts(folder: str, part: int) -> dict[str, int]:
    """Borders of the units of a part, as ``encode_documents`` stored them."""
    store, root = FileSystem.from_uri(folder)
    found = {}
    for file in store.get_file_info(FileSelector(f"{root}/part={part}", allow_not_found=True)):
        if file.base_name.endswith(".parquet"):
            with store.open_input_file(file.path) as data:
                units = pq.ParquetFile(data).read()
            found.update(zip(units["unit"].to_numpy().tolist(), units["cuts"].to_numpy().tolist(), strict=True))
    return found


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode all texts with a SentencePiece model and decode them again.

    Texts are read twice and never shuffled.  First, the distinct units of each part
    of the files are listed: words without the signs around them.  Every unit is cut into
    pieces once for the whole corpus, and the borders are stored by part in the shared
    work folder, where the tasks that encode the texts find them.  A null text
    counts as empty and has no ids.  Characters without a piece become bytes.
    Needs ``doc_id, text``; repeated ids are encoded one by one.  Texts that do not
    come straight from Parquet files are written to some first.

    Returns ``doc_id, ids, n_pieces, round_trip``: whether the ids decode to the text.
    """
    pieces, kind = read_pieces(model)
    folder = work_dir(docs.sparkSession, "cuts")

    def list_units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, texts in batch.groupby("part", sort=False)["text"]:
                yield pd.DataFrame({"part": part, "unit": _distinct_units(texts.tolist()).to_numpy(zero_copy_only=False)})

    def put_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = _model(model)[1]
        for batch in batches:
            for part, docs in batch.groupby("part", sort=False):
                known = _read_cuts(folder, part)
                for i in range(0, len(docs), TEXTS):
                    some = docs.iloc[i:i + TEXTS]
                    texts = some["text"].tolist()
                    rows = [(doc_id, ids, len(ids), decoder.text(ids) == text.replace("▁", " "))
                            for doc_id, text, ids in zip(some["doc_id"], texts, _encode(texts, model, known), strict=True)]
                    yield pd.DataFrame(rows, columns=["doc_id", "ids", "n_pieces", "round_trip"])

    rows = _in_parts(docs)
    used = stored(rows.select("part", "text").mapInPandas(list_units, "part long, unit string"), "units").repartition("unit")
    # Keeping a part of each unit lets Spark use the same shuffle for the distinct units and for the join.
    cut = cut_units(used.groupBy("unit").agg(F.min("part").alias("part")).where("part is not null").select("unit"), pieces, kind)
    used.join(cut, "unit").repartition("part").sortWithinPartitions("part", "unit").write.partitionBy("part").parquet(folder)
    return rows.mapInPandas(put_together, "doc_id long, ids array<int>, n_pieces int, round_trip boolean")


def document_pieces(spark: SparkSession, data: str, model: str | None = None) -> DataFrame:
    """All documents of a data folder as SentencePiece ids."""
    return encode_documents(table(spark, data, "documents"), model or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
