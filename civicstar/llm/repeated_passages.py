"""Remove passages that occur more than once in a corpus, byte for byte.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts
elsewhere, in the same document or another one.  Sorting the suffixes at all
positions would shuffle many times the corpus, so the difference-cover method
sorts out a sample of them first:

1. Positions are sampled by a difference cover: whatever two positions are
   compared, a shift of less than one period takes both to sampled ones.  Some 8%
   of all positions are enough.
2. Sampled suffixes get names that are equal when they begin alike: triples of
   bytes are named, then triples of those names, and so on.  Names are
   hashes, so that texts are named apart from each other, and repeats only need
   equal names next to each other in sorted order, not the order among different ones.
3. Equal strings share a sampled name.  So only the strings that hold a sample
   whose name repeats are named and sorted in turn.

Texts are stored once, in chunks, and do not move again.  Each chunk sends its
distinct names, packed, to the tasks that sort them, and gets back one bit per
name: whether another chunk has it too.  A name that is everywhere thus costs one
number per chunk.  Of exact copies only the first sends names.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstar.llm.shingling import mix
from civicstar.session import checkpoint_dir, share_package, written

LENGTH = 400
#: Bytes of text in a chunk, at least and at most; a longer text is a chunk of its own.
CHUNK_BYTES = 1_000_000, 16_000_000
#: Bytes of a text that are named at once.
PIECE_BYTES = 1_000_000
#: Names that one task sorts, about.
NAMES_PER_TASK = 16_000_000

_A, _B, _C = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0xD1342543DE82EF95)


def difference_cover(longest: int) -> tuple[int, np.ndarray]:
    """A period of at most ``longest`` (7 or more), and the residues whose differences are all numbers below it.

    For a prime q, the powers of a field's generator that lie in one plane are
    q + 1 residues with every difference modulo q * q + q + 1 exactly once.
    """
    q = max(q for q in (2, 3, 5, 7, 11, 13, 17, 19) if q * q + q + 1 <= longest)
    period = q * q + q + 1
    for a, b, c in product(range(q), range(q), range(1, q)):
        power, residues = (1, 0, 0), []
        for i in range(period):
            if power[2] == 0:
                residues.append(i)
            power = (c * power[2] % q, (power[0] + b * power[2]) % q, (power[1] + a * power[2]) % q)
        if len(residues) == q + 1 and len({(i - j) % period for i in residues for j in residues}) == period:
            return period, np.array(residues)
    raise AssertionError("every prime has such a set")


def _triple(x: np.ndarray, y: np.ndarray, z: np.ndarray) -> np.ndarray:
    found = x * _A + y * _B + z * _C
    return (found ^ (found >> np.uint64(32))) * _A


def names_of_triples(data: np.ndarray, length: int, seed: int = 0) -> tuple[np.ndarray, int]:
    """Names of the strings at every position, and their size: the largest power of three up to ``length``."""
    names, size = mix(data.astype(np.uint64) + np.uint64(1 + 256 * seed)), 1
    while 3 * size <= length:
        names = _triple(names[: -2 * size], names[size:-size], names[2 * size :])
        size *= 3
    return names, size


def string_names(data: np.ndarray, starts: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Names of the strings of ``length`` bytes at the sorted ``starts``, each from three overlapping shorter ones."""
    found = np.empty(len(starts), np.uint64)
    for begin in range(0, len(data), PIECE_BYTES):
        a, b = np.searchsorted(starts, [begin, begin + PIECE_BYTES])
        if a < b:
            names, size = names_of_triples(data[begin : begin + PIECE_BYTES + length - 1], length, seed)
            at = starts[a:b] - begin
            found[a:b] = _triple(names[at], names[at + (length - size) // 2], names[at + length - size])
    return found ^ (found >> np.uint64(29))


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Overlapping or touching ranges joined, as rows of start and end; ``starts`` and ``ends`` are sorted."""
    new = np.flatnonzero(starts[1:] > ends[:-1]) + 1
    return np.stack([starts[np.append(0, new)], ends[np.append(new, len(starts)) - 1]], axis=1) if len(starts) else np.zeros((0, 2), np.int64)


class _Names:
    """The distinct names of a chunk, dealt to the tasks that sort them."""

    def __init__(self, names: list[np.ndarray], tasks: list[np.ndarray]):
        every = np.concatenate([np.zeros(0, np.uint64), *names])
        distinct, first, self.place, times = np.unique(every, return_index=True, return_inverse=True, return_counts=True)
        task = np.concatenate([np.zeros(0, np.int64), *tasks])[first]
        self.order = np.argsort(task, kind="stable")
        self.tasks, self.begin = np.unique(task[self.order], return_index=True)
        self.distinct, self.here = distinct, times > 1

    def packed(self, chunk: int, kind: type) -> pa.Table:
        """One row per task: the low bits of its names, as many as ``kind`` has."""
        values = self.distinct[self.order].astype(kind)
        ends = np.append(self.begin, len(values)).astype(np.int32) * np.int32(values.itemsize)
        names = pa.Array.from_buffers(pa.binary(), len(self.tasks), [None, pa.py_buffer(ends), pa.py_buffer(values)])
        return pa.table({"task": self.tasks, "chunk": np.full(len(self.tasks), chunk), "names": names})

    def repeated(self, answers: dict[int, bytes]) -> np.ndarray:
        """For every name given, whether it occurs again in this chunk or, by the tasks' answers, in another."""
        found, ends = self.here.copy(), np.append(self.begin, len(self.order))
        for i, task in enumerate(self.tasks.tolist()):
            bits = np.unpackbits(np.frombuffer(answers[task], np.uint8), count=ends[i + 1] - ends[i])
            found[self.order[ends[i] : ends[i + 1]]] |= bits.astype(bool)
        return found[self.place]


def _answers(packed: DataFrame, kind: type) -> DataFrame:
    """For each chunk and task, one bit per name: whether another chunk sent the same."""

    def compare(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(names.as_buffer(), kind) for names in group["names"]]
        values = np.concatenate(parts)
        order = np.argsort(values, kind="stable")
        beside = values[order[1:]] == values[order[:-1]]
        found = np.zeros(len(values), bool)
        found[order[1:][beside]] = True
        found[order[:-1][beside]] = True
        bits = [np.packbits(part).tobytes() for part in np.split(found, np.cumsum([len(part) for part in parts])[:-1])]
        return pa.table({"chunk": group["chunk"], "kind": ["answer"] * len(bits), "number": group["task"], "data": pa.array(bits, pa.binary())})

    return written(packed.groupBy("task").applyInArrow(compare, _NOTES))


# What is known about a chunk: answers by task, and facts about single texts by their number.
_NOTES = "chunk bigint, kind string, number bigint, data binary"


def _per_chunk(texts: DataFrame, notes: DataFrame, each: Callable[[pa.Table, dict], pa.Table], schema: str) -> DataFrame:
    """Apply ``each`` to every chunk of texts and its notes by kind and number; only the notes are shuffled."""

    def run(chunk: pa.Table, found: pa.Table) -> pa.Table:
        by_kind = {"copy": {}, "first": {}, "starts": {}, "answer": {}}
        for kind, number, data in zip(*[found[c].to_pylist() for c in ("kind", "number", "data")]):
            by_kind[kind][number] = data
        return each(chunk, by_kind)

    return texts.groupBy("chunk").cogroup(notes.groupBy("chunk")).applyInArrow(run, schema)


def _in_chunks(docs: DataFrame, total: int) -> DataFrame:
    """``docs`` (doc, text) stored in buckets by ``chunk``, with a ``number`` for each text that is unique in its chunk."""
    spark = docs.sparkSession
    buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 100_000)
    size = min(max(total // (8 * buckets), CHUNK_BYTES[0]), CHUNK_BYTES[1])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rows, done = TaskContext.get().partitionId() << 32, 0, 0
        for batch in batches:
            reached = done + np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64))
            chunk, numbers = first + reached // size, np.arange(rows, rows + batch.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(chunk), pa.array(numbers), *batch.columns], ["chunk", "number", "doc", "text"])
            rows, done = rows + batch.num_rows, int(reached[-1]) if len(reached) else done

    name = f"chunks_{uuid.uuid4().hex}"
    numbered = docs.mapInArrow(number, f"chunk bigint, number bigint, doc {docs.schema['doc'].dataType.simpleString()}, text string")
    numbered.write.bucketBy(buckets, "chunk").sortBy("chunk").options(
        path=f"{checkpoint_dir(spark)}/tables/{name}", compression="zstd"
    ).saveAsTable(name)
    stored = spark.table(name)
    # The files stay; only the catalogue forgets the name.
    spark.sql(f"DROP TABLE {name}")
    return stored


def _copies(texts: DataFrame, length: int) -> DataFrame:
    """Notes on texts that equal another one whole: ``first`` for one of each group, ``copy`` for the others."""
    ids = written(
        texts.where(F.octet_length("text") >= length).select("chunk", "number", F.unhex(F.sha2("text", 256)).alias("content"))
    )
    at = F.struct("chunk", "number")
    groups = ids.groupBy("content").agg(F.min(at).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    kind = F.when(at == F.col("first"), "first").otherwise("copy")
    return written(ids.join(groups, "content").select("chunk", kind.alias("kind"), "number", F.lit(None).cast("binary").alias("data")))


def _arrays(chunk: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Number and bytes of every text."""
    for number, text in zip(chunk["number"].to_pylist(), chunk["text"]):
        yield number, np.frombuffer(text.as_buffer(), np.uint8)


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per row of ``docs``: ``doc`` with its other columns, and what is left of its ``text``.

    ``kept`` holds the remaining UTF-8 bytes, ``n_removed`` counts the removed
    ones, ``n_spans`` the maximal runs of them and ``n_bytes`` all.  NULL and empty
    texts, and texts shorter than ``length`` bytes (at least 64), stay whole.
    Repeated rows are copies of each other, so all of them lose their repeated
    strings.  A cut can fall inside a character of several bytes.

    Strings count as equal when 64 bits of one hash and the sorting task, chosen by
    another hash, agree: some ten false matches are to be expected in 100 TB.
    """
    share_package(docs.sparkSession)
    others = F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("doc")
    texts = docs.select(others, F.coalesce("text", F.lit("")).alias("text"))
    total = texts.agg(F.coalesce(F.sum(F.octet_length("text").cast("bigint")), F.lit(0))).first()[0]
    stored = _in_chunks(texts, total)
    kind = stored.schema["doc"].dataType.simpleString()
    plain = stored.select("chunk", "number", "text")
    copies = _copies(stored, length)

    period, residues = difference_cover(length * 3 // 5)
    depth = length - period + 1
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_tasks = max(least, total * len(residues) // period // NAMES_PER_TASK)
    string_tasks = max(least, total // NAMES_PER_TASK)

    def sampled(chunk: pa.Table, notes: dict) -> tuple[list, _Names]:
        """Number, size and sampled positions of the texts that are no copies, and the names of the samples."""
        places, names = [], []
        for number, data in _arrays(chunk):
            if len(data) >= length and number not in notes["copy"]:
                at = (np.arange(0, len(data), period)[:, None] + residues).ravel()
                at = at[at <= len(data) - depth]
                places.append((number, len(data), at))
                names.append(string_names(data, at, depth))
        return places, _Names(names, [(n >> np.uint64(32)).astype(np.int64) % sample_tasks for n in names])

    def send_samples(chunk: pa.Table, notes: dict) -> pa.Table:
        # Half a name is enough here: a false match only adds strings to compare.
        return sampled(chunk, notes)[1].packed(chunk["chunk"][0].as_py(), np.uint32)

    def find_starts(chunk: pa.Table, notes: dict) -> pa.Table:
        """The ranges of starts of all strings that hold a repeated sample."""
        places, names = sampled(chunk, notes)
        repeated, done, found = names.repeated(notes["answer"]), 0, {}
        for number, size, at in places:
            hit = at[repeated[done : done + len(at)]]
            done += len(at)
            if len(hit):
                found[number] = _spans(np.maximum(hit - period + 1, 0), np.minimum(hit, size - length) + 1).tobytes()
        n = len(found)
        columns = [[chunk["chunk"][0].as_py()] * n if n else [], ["starts"] * n, list(found), list(found.values())]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.binary()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["chunk", "kind", "number", "data"])

    def strings(chunk: pa.Table, notes: dict) -> tuple[list, _Names]:
        """Number and starts for the texts that have strings to compare, and the strings' names."""
        places, names, tasks = [], [], []
        for number, data in _arrays(chunk):
            if number in notes["starts"]:
                ranges = np.frombuffer(notes["starts"][number], np.int64).reshape(-1, 2)
                starts = np.concatenate([np.arange(a, b) for a, b in ranges])
                places.append((number, starts))
                names.append(string_names(data, starts, length))
                tasks.append((string_names(data, starts, length, seed=1) >> np.uint64(8)).astype(np.int64) % string_tasks)
        return places, _Names(names, tasks)

    def send_strings(chunk: pa.Table, notes: dict) -> pa.Table:
        return strings(chunk, notes)[1].packed(chunk["chunk"][0].as_py(), np.uint64)

    def cut(chunk: pa.Table, notes: dict) -> pa.Table:
        places, names = strings(chunk, notes)
        repeated, done, spans = names.repeated(notes["answer"]), 0, {}
        for number, starts in places:
            hit = starts[repeated[done : done + len(starts)]]
            done += len(starts)
            spans[number] = _spans(hit, hit + length).tolist()
        removed, runs, kept = [], [], []
        for number, data in _arrays(chunk):
            whole = number in notes["copy"] or number in notes["first"]
            found, at, parts = [[0, len(data)]] if whole else spans.get(number, []), 0, []
            for start, end in found:
                parts.append(data[at:start])
                at = end
            removed.append(sum(end - start for start, end in found))
            runs.append(len(found))
            kept.append(b"".join([*parts, data[at:]]))
        return pa.table(
            [chunk["doc"], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["doc", "n_removed", "n_spans", "kept"],
        )

    packed = "task bigint, chunk bigint, names binary"
    alike = _answers(_per_chunk(plain, copies, send_samples, packed), np.uint32)
    ranges = written(_per_chunk(plain, copies.union(alike), find_starts, _NOTES))
    equal = _answers(_per_chunk(plain, ranges, send_strings, packed), np.uint64)
    return _per_chunk(
        stored, copies.union(ranges).union(equal), cut, f"doc {kind}, n_removed bigint, n_spans bigint, kept binary"
    ).withColumn("n_bytes", F.length("kept") + F.col("n_removed"))


def without_repeats(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; a character that a cut splits is dropped."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [kept.decode("utf-8", "ignore") for kept in batch["kept"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(texts, pa.string())], ["doc", "text"])

    cut = remove_repeats(docs, length).select("doc", "kept")
    decoded = cut.mapInArrow(decode, f"doc {cut.schema['doc'].dataType.simpleString()}, text string")
    return decoded.select(*[F.col("text") if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def document_remains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document, as sizes and a checksum."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
