"""Removal of long byte strings that an earlier document already has.

Prefix-free parsing: positions where a rolling hash is least within the string
length are triggers, so every string of that length holds one, the same one
wherever the string occurs.  The triggers cut texts into phrases, each the
starts of strings that share a trigger.  The dictionary keeps each distinct
phrase with its first document.  A phrase met again in a later document is
repeated as a whole; where a trigger has several phrases, the suffixes of these
phrases are put in order and equal neighbours are repeated strings.  Highly
repetitive text thus costs one entry per phrase, and no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardpulse.llm.text import chunks, mix, text_bytes
from cardpulse.session import run_folder, ship_package
from cardpulse.sources.tables import read_table

NO_ID = -(2**63)
GRAM = 16
PLACE_BITS = np.uint64(28)
#: Bytes of text parsed at a time; a parse takes about a hundred times as much memory.
PARSED = 200_000
#: Phrases that a task gathers before it sends them on, and phrases that meet in one group on average.
GATHERED, MEETING = 800_000, 150_000
_BASE = 0x9E3779B97F4A7C15
#: Phrases on their way: parts of the trigger's and phrase's hashes, document (its id and a part of its
#: text's hash), first start and number of starts.
PHRASE = np.dtype([("trigger", "<u4"), ("phrase", "<u4"), ("more", "<u2"), ("doc", "<i8"), ("tag", "<i4"), ("at", "<u4"), ("starts", "<u4")])


def packed(found: np.ndarray) -> bytes:
    """Phrases column by column, compressed."""
    return zstandard.compress(b"".join(found[name].tobytes() for name in PHRASE.names), 1)


def unpacked(pieces: list[bytes]) -> np.ndarray:
    parts = []
    for piece in pieces:
        data = zstandard.decompress(piece)
        part, at = np.empty(len(data) // PHRASE.itemsize, PHRASE), 0
        for name in PHRASE.names:
            part[name] = np.frombuffer(data, PHRASE[name], len(part), at)
            at += part[name].nbytes
        parts.append(part)
    return np.concatenate([np.empty(0, PHRASE), *parts])


def running(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums that give any substring's hash, and their correction."""
    up, down = np.full(len(data) + 1, _BASE, np.uint64), np.full(len(data) + 1, pow(_BASE, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    up, down = np.cumprod(up), np.cumprod(down)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return sums, down


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Phrases of all texts: trigger hash, phrase hash, row, first start in the
    text and number of starts of strings of ``length`` bytes."""
    many = len(data) - length + 1
    if many <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    sums, down = running(data)
    grams = len(data) - GRAM + 1
    h = mix((sums[GRAM:] - sums[:grams]) * down[:grams])
    # Least hash and, in the low bits, its first place, over ever longer windows.
    least = (h >> PLACE_BITS << PLACE_BITS) | np.arange(grams, dtype=np.uint64)
    window, known = length - GRAM + 1, 1
    while known < window:
        step = min(known, window - known)
        least = np.minimum(least[:len(least) - step], least[step:])
        known += step
    trigger = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:many]
    whole = np.arange(many) + length <= offsets[1:][row]
    new = whole.copy()
    new[1:] &= (trigger[1:] != trigger[:-1]) | ~whole[:-1] | (row[1:] != row[:-1])
    first = np.flatnonzero(new)
    starts = np.add.reduceat(whole.astype(np.int64), first) if len(first) else np.zeros(0, np.int64)
    end = first + starts + length - 1
    phrase = mix((sums[end] - sums[first]) * down[first] + starts.astype(np.uint64))
    return h[trigger[first]], phrase, row[first], first - offsets[row[first]], starts


def later(group: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Whether a smaller document occurs in the same group; both sorted."""
    first = np.flatnonzero(np.diff(group.astype(np.int64), prepend=group[0].astype(np.int64) - 1)) if len(group) else []
    least = np.repeat(doc[first], np.diff(np.append(first, len(group)))) if len(group) else doc
    return doc > least


def suffix_order(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long byte strings, and in it the number of the
    distinct string each is."""
    width = -(-texts.shape[1] // 8) * 8
    padded = np.zeros((len(texts), width), np.uint8)
    padded[:, :texts.shape[1]] = texts
    words = padded.view(">u8").astype(np.uint64)
    order = np.lexsort(words.T[::-1])
    changed = (np.diff(words[order], axis=0) != 0).any(1)
    return order, np.concatenate([[0], np.cumsum(changed)])


def _texts(docs: DataFrame) -> DataFrame:
    """Documents with their texts packed by Zstandard, for the way between executors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            for part in chunks(batch, "text"):
                packed = [packer.compress(t) for t in part.column("text").cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("tag"), pa.array(packed, pa.binary())], names=["doc", "tag", "packed"]
                )

    return docs.mapInArrow(pack, "doc long, tag int, packed binary")


def find_repeats(docs: DataFrame, length: int, folder: str) -> DataFrame:
    """Starts of strings that occur in a smaller document: (doc, tag, at,
    starts) runs.  ``docs`` has doc, tag and a text that is never null."""
    spark = docs.sparkSession
    # A trigger stands in about every eighteenth byte.
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(size // 18 // MEETING, 1).bit_length() + 1, 31)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def send() -> pa.RecordBatch:
            group, phrase, found = (np.concatenate(c) for c in zip(*held))
            held.clear()
            # A phrase that these texts have in a smaller document is settled here: hot ones travel once.
            order = np.lexsort((found["doc"], phrase))
            known = np.zeros(len(found), bool)
            known[order] = later(phrase[order], found["doc"][order])
            group = np.where(known, -1, group)
            order = np.argsort(group, kind="stable")
            found, group = found[order], group[order]
            first = np.flatnonzero(np.diff(group, prepend=-2))
            # What is settled goes to any group, a piece at a time.
            first = np.union1d(first, np.arange(0, np.count_nonzero(known), MEETING // 8))
            pieces = np.split(found, first[1:])
            return pa.RecordBatch.from_arrays([
                pa.array([g if g >= 0 else int(p["phrase"][0]) % 2**bits for g, p in zip(group[first].tolist(), pieces)], pa.int64()),
                pa.array(group[first] < 0), pa.array([packed(p) for p in pieces], pa.binary()),
            ], names=["group", "known", "phrases"])

        for batch in batches:
            for part in chunks(batch, "text", PARSED):
                trigger, phrase, row, at, starts = phrases(*text_bytes(part.column("text")), length)
                found = np.empty(len(trigger), PHRASE)
                found["trigger"] = (trigger >> np.uint64(32 - bits)) & np.uint64(2**32 - 1)
                found["phrase"] = phrase & np.uint64(2**32 - 1)
                found["more"], found["at"], found["starts"] = phrase >> np.uint64(48), at, starts
                for name in ("doc", "tag"):
                    found[name] = part.column(name).to_numpy()[row]
                if len(found):
                    held.append(((trigger >> np.uint64(64 - bits)).astype(np.int64), phrase, found))
                if sum(len(f) for _, _, f in held) >= GATHERED:
                    yield send()
        if held:
            yield send()

    def as_table(found: np.ndarray, group: int | None = None) -> pa.Table:
        key = pa.nulls(len(found), pa.int64()) if group is None else pa.array(found["trigger"] + np.int64(group << 32))
        columns = {"doc": np.int64, "tag": np.int32, "at": np.int32, "starts": np.int32}
        return pa.table({**{name: found[name].astype(kind) for name, kind in columns.items()}, "trigger": key})

    def meet(table: pa.Table) -> pa.Table:
        is_known = table["known"].to_pylist()
        known, found = (unpacked([p for p, k in zip(table["phrases"].to_pylist(), is_known) if k == kind]) for kind in (True, False))
        phrase = found["more"].astype(np.uint64) << np.uint64(32) | found["phrase"]
        order = np.lexsort((found["doc"], phrase, found["trigger"]))
        found, phrase = found[order], phrase[order]
        new = np.ones(len(found), bool)
        new[1:] = (phrase[1:] != phrase[:-1]) | (found["trigger"][1:] != found["trigger"][:-1])
        again = later(np.cumsum(new), found["doc"])
        # The dictionary: triggers with phrases that begin in different documents.
        first = found[~again]
        group = np.unique(first["trigger"], return_inverse=True)[1]
        least, most = np.full(len(first), 2**63 - 1), np.full(len(first), NO_ID)
        np.minimum.at(least, group, first["doc"])
        np.maximum.at(most, group, first["doc"])
        mixed = least[group] < most[group]
        return pa.concat_tables([as_table(known), as_table(found[again]), as_table(first[mixed], table["group"][0].as_py())])

    runs = "doc long, tag int, at int, starts int"
    parsed = docs.mapInArrow(parse, "group long, known boolean, phrases binary")
    parsed.groupBy("group").applyInArrow(meet, f"{runs}, trigger long").write.parquet(f"{folder}/phrases")
    found = spark.read.parquet(f"{folder}/phrases")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc, tag, packed, entries in zip(*(batch.column(c).to_pylist() for c in ("doc", "tag", "packed", "entries"))):
                text = unpacker.decompress(packed)
                for first in range(0, len(entries), 50_000):
                    part = entries[first:first + 50_000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([doc] * len(part), pa.int64()), pa.array([tag] * len(part), pa.int32()),
                        pa.array([e["at"] for e in part], pa.int32()), pa.array([e["trigger"] for e in part], pa.int64()),
                        pa.array([text[e["at"]:e["at"] + e["starts"] + length - 1] for e in part], pa.binary()),
                    ], names=["doc", "tag", "at", "trigger", "phrase"])

    def sort_suffixes(table: pa.Table) -> pa.Table:
        doc, tag, at = (table[c].to_numpy() for c in ("doc", "tag", "at"))
        text = table["phrase"].combine_chunks()
        size = pa.compute.binary_length(text).to_numpy()
        body = np.frombuffer(b"".join(text.to_pylist()), np.uint8)
        many = size - length + 1
        entry = np.repeat(np.arange(len(doc)), many)
        inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        start = np.repeat(np.cumsum(size) - size, many) + inner
        repeated = np.zeros(len(start), bool)
        order, number = suffix_order(np.lib.stride_tricks.sliding_window_view(body, length)[start])
        by_doc = np.lexsort((doc[entry[order]], number))
        repeated[order[by_doc]] = later(number[by_doc], doc[entry[order]][by_doc])
        hit = np.flatnonzero(repeated)
        breaks = np.flatnonzero((np.diff(hit) > 1) | (np.diff(entry[hit]) > 0)) + 1
        first = hit[np.concatenate([[0], breaks])] if len(hit) else hit
        runs_ = np.diff(np.concatenate([[0], breaks, [len(hit)]])) if len(hit) else hit
        return pa.table({
            "doc": doc[entry[first]], "tag": tag[entry[first]], "at": (at[entry[first]] + inner[first]).astype(np.int32),
            "starts": runs_.astype(np.int32),
        })

    wanted = found.filter("trigger IS NOT NULL").groupBy("doc", "tag").agg(
        F.collect_list(F.struct("at", "starts", "trigger")).alias("entries")
    )
    suffixes = (
        _texts(docs).join(wanted, ["doc", "tag"]).mapInArrow(cut, "doc long, tag int, at int, trigger long, phrase binary")
        .groupBy(F.pmod(F.xxhash64("trigger"), F.lit(2 ** (bits + 2))).alias("part")).applyInArrow(sort_suffixes, runs)
    )
    suffixes.write.parquet(f"{folder}/suffixes")
    return found.filter("trigger IS NULL").drop("trigger").union(spark.read.parquet(f"{folder}/suffixes"))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts in a document with a smaller ``doc_id``.

    Returns doc_id, ``kept`` (the remaining bytes; they may cut a character),
    n_bytes, n_removed and n_spans, the number of removed runs.  Texts are
    UTF-8 bytes, null ones empty; strings never cross documents.  Rows of equal
    ``doc_id`` are no repeats of each other; a null ``doc_id`` is the smallest.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(text).alias("tag"), text.alias("text")
    )
    repeats = find_repeats(docs, length, run_folder(spark, "substring_dedup"))
    per_doc = repeats.groupBy("doc", "tag").agg(F.collect_list(F.struct("at", "starts")).alias("runs"))
    out = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            kept, sizes = [], []
            for packed, runs in zip(batch.column("packed").to_pylist(), batch.column("runs")):
                body = unpacker.decompress(packed)
                if not runs.is_valid:
                    kept.append(body)
                    sizes.append((len(body), 0, 0))
                    continue
                at, starts = (runs.values.field(i).to_numpy() for i in (0, 1))
                edge = np.zeros(len(body) + 1, np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + starts + length - 1, -1)
                gone = np.cumsum(edge)[:-1] > 0
                kept.append(np.frombuffer(body, np.uint8)[~gone].tobytes())
                sizes.append((len(body), int(gone.sum()), int(np.diff(gone.astype(np.int8), prepend=0).clip(0).sum())))
            ids = [None if d == NO_ID else d for d in batch.column("doc").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(kept, pa.binary())]
                + [pa.array([s[i] for s in sizes], pa.int64()) for i in range(3)],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    return _texts(docs).join(per_doc, ["doc", "tag"], "left").mapInArrow(remove, out)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that earlier documents already have: sizes and
    the SHA-256 of what is kept."""
    out = remove_repeats(read_table(spark, folder, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
