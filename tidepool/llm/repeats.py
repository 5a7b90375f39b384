"""Removing passages that occur earlier in the corpus, to the byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier.

Runs.  Each string is represented by its gram with the smallest hash.  Equal strings have the same one
at the same place, so only strings with equal grams need to be compared.  Neighbouring
strings mostly share their gram and form a run.  Equal runs repeat as a whole.  Their hashes
show this, and copied documents need nothing more.

Suffix arrays.  What remains are runs that share a gram and differ elsewhere, at the ends of
a repeated passage.  Their bytes are gathered by gram.  Each task sorts them in small shards, as
Burrows-Wheeler transforms, and merges these: starting from the shards one after another, each round
orders the interleave by two more letters, with a stable pass over the transforms.  Where
that first separates two neighbours is the length of their common prefix.  Neighbours that
are still together after ``LENGTH`` letters are repeats, and only the earliest of them stays.

A gram that many documents hold, such as one in a common line, would gather too much in one task.  A sample shows which
grams these are.  Their strings are compared one by one, by hash.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.frames import settled, unpacked, with_columns, with_rest
from tidepool.workspace import read_table

#: Length in bytes of a repeated string, and of the gram that stands for it.
LENGTH, GRAM = 100, 32
#: Grams that a string of that length holds.
GRAMS = LENGTH - GRAM + 1
#: Bytes between the places that a string's shorter piece around its gram may start at.
STEP = 17
#: Bytes that are cut into runs at a time.
TOGETHER = 1 << 17

#: Bytes of text for each part of the comparison, and bits that mark grams of unequal runs (16 MB).
PART, MARKS = 1 << 24, 27
#: Documents that show which grams are common, and the share of them that makes one so.
SAMPLE, COMMON = 4000, 0.02
#: Bytes of a shard whose suffixes are sorted at once.
SHARD = 1 << 18
RUN = np.dtype([("gram", "<u8"), ("all", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("size", "<i8")])

FACTOR = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


UP, DOWN = _powers(FACTOR, TOGETHER + LENGTH), _powers(pow(FACTOR, -1, 1 << 64), TOGETHER + LENGTH)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the gram at each place, by running sums."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * UP[:len(data)], out=total[1:])
    found = (total[GRAM:] - total[:-GRAM]) * DOWN[:len(data) - GRAM + 1]
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ (found >> np.uint64(32))


def anchors(hashes: np.ndarray) -> np.ndarray:
    """For each string, the place of its gram with the smallest hash, the first of equal ones."""
    place, span = np.arange(len(hashes)), 1
    while span < GRAMS:
        step = min(span, GRAMS - span)
        one, two = place[:-step], place[step:]
        place = np.where(hashes[one] <= hashes[two], one, two)
        span += step
    return place


def runs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The strings of a text in runs with one anchor each: hash, place of the anchor, first and last string.

    The smallest hashes lie close together, so a factor spreads them over all numbers again.
    """
    found = []
    for at in range(0, len(text) - LENGTH + 1, TOGETHER):
        data = np.frombuffer(text[at:at + TOGETHER + LENGTH - 1], np.uint8)
        hashes = gram_hashes(data)
        place = anchors(hashes)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        found.append((hashes[place[first]] * np.uint64(FACTOR), at + place[first], at + first, at + np.append(first[1:], len(place)) - 1))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.uint64), *[np.zeros(0, int)] * 3)


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in order and the two letters before each; every text ends with a letter 0 of its own.

    Letters of the texts count one more.  Behind its end, a text goes on with its beginning.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    letter = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
    letter[starts + sizes - 1] = 0
    text = np.repeat(np.arange(len(texts)), sizes)
    own = np.arange(len(letter)) - starts[text]
    rank, span = letter, 1
    while True:
        key = rank * (len(letter) + 257) + rank[starts[text] + (own + span) % sizes[text]]
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
        span *= 2
        if span >= sizes.max():
            two, one = (letter[starts[text] + (own - back) % sizes[text]] for back in (2, 1))
            return order, (two << 8 | one)[order].astype(np.uint16)  # UTF-8 has no byte 255


def merge(transforms: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merges the transforms of shards by the first ``length`` letters of the suffixes, an even number.

    Returns the shard that each merged suffix comes from, and the length of the prefix that it has in common with
    the one before it, rounded down to an even number.
    """
    sizes, letters = [len(t) for t in transforms], np.concatenate(transforms)
    shard = np.repeat(np.arange(len(sizes), dtype=np.uint8 if len(sizes) < 256 else np.int32), sizes)
    common, group = np.zeros(len(letters), np.int32), np.zeros(len(letters), np.int32)
    for _ in range(length // 2):
        before = np.empty_like(letters)
        before[np.argsort(shard, kind="stable")] = letters  # shards follow each other there
        order = np.argsort(before, kind="stable")
        shard, group, before = shard[order], group[order], before[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (before[1:] != before[:-1])])
        group = np.cumsum(new, dtype=np.int32)
        common += 2 * ~new
    return shard, common


def repeated(texts: list[bytes], docs: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Which strings of ``texts``, which start at ``starts`` in ``docs``, start earlier too: text, first and last of them."""
    shards, size = [[]], 0
    for text in texts:
        if size > SHARD:
            shards.append([])
            size = 0
        shards[-1].append(text)
        size += len(text)
    sorted_, base = [transform(s) for s in shards], 0
    for (order, _), own in zip(sorted_, shards, strict=True):
        order += base
        base += sum(len(t) + 1 for t in own)
    shard, common = merge([letters for _, letters in sorted_], LENGTH)
    place = np.empty(len(shard), np.int64)
    place[np.argsort(shard, kind="stable")] = np.concatenate([order for order, _ in sorted_])
    sizes = np.array([len(t) + 1 for t in texts])
    first = np.cumsum(sizes) - sizes
    text = np.repeat(np.arange(len(texts)), sizes)[place]
    offset = place - first[text]
    interval = np.cumsum(common < LENGTH)
    whole = np.flatnonzero((offset + LENGTH < sizes[text]) & (np.bincount(interval)[interval] > 1))
    text, offset, interval = text[whole], offset[whole], interval[whole]
    order = np.lexsort((starts[text] + offset, docs[text], interval))
    again = order[1:][interval[order[1:]] == interval[order[:-1]]]
    found = np.sort(text[again] * (1 << 32) + offset[again])
    ends = np.flatnonzero(np.append(np.diff(found) != 1, True)) if len(found) else found
    for a, b in zip(np.append(0, ends[:-1] + 1) if len(ends) else ends, ends, strict=True):
        yield int(found[a] >> 32), int(found[a] & 0xFFFFFFFF), int(found[b] & 0xFFFFFFFF)


def _common_grams(docs: DataFrame) -> np.ndarray:
    """Hashes of grams that stand for strings in many of the sampled documents."""
    count = docs.count()
    sample = docs.select("text").sample(min(1.0, SAMPLE / max(count, 1)), seed=1).limit(2 * SAMPLE)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(runs(t.as_py())[0]) for t in batch["text"].cast(pa.binary())]
            yield pa.record_batch([pa.array(np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64))], ["gram"])

    often = sample.mapInArrow(grams, "gram long").groupBy("gram").count().where(F.col("count") > max(20, COMMON * min(count, SAMPLE)))
    return np.sort(np.array([r["gram"] for r in often.collect()], np.int64).view(np.uint64))


def _runs_of(doc: int, text: bytes, common: np.ndarray) -> np.ndarray:
    """The runs of a text as records; those with a common gram as single strings."""
    gram, _, first, last = runs(text)
    single = np.isin(gram, common)
    if single.any():
        strings = np.concatenate([np.arange(a, b + 1) for a, b in zip(first[single], last[single], strict=True)])
        own = np.array([xxhash.xxh3_64_intdigest(text[a:a + LENGTH], 1) for a in strings.tolist()], np.uint64)
        gram, first, last = (np.concatenate(x) for x in ((gram[~single], own), (first[~single], strings), (last[~single], strings)))
    found = np.zeros(len(gram), RUN)
    found["gram"], found["doc"], found["start"], found["size"] = gram, doc, first, last - first + LENGTH
    found["all"] = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), (last + LENGTH).tolist(), strict=True)]
    return found


def _packed(doc: np.ndarray, start: np.ndarray, end: np.ndarray, parts: int) -> pa.Table:
    """Spans in one row for each group of documents."""
    group = doc % parts
    spans = np.stack([doc, start, end], axis=1).astype("<i8")[np.argsort(group, kind="stable")]
    numbers, first = np.unique(spans[:, 0] % parts, return_index=True)
    pieces = [spans[a:b].tobytes() for a, b in zip(first, np.append(first, len(spans))[1:], strict=True)]
    return pa.table({"docs": pa.array(numbers, pa.int64()), "spans": pa.array(pieces, pa.binary())})


def _per_document(table: pa.Table) -> pa.Table:
    """One row for each document of a group, with its spans joined where they overlap or touch."""
    spans = np.concatenate([np.frombuffer(x.as_py(), "<i8").reshape(-1, 3) for x in table["spans"]])
    doc, start, end = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    # Spans of later documents lie behind those of earlier ones, so that one running maximum serves all.
    shift = np.cumsum(np.append(0, np.diff(doc) != 0)) * (int(end.max()) + 1)
    furthest = np.maximum.accumulate(end + shift)
    first = np.flatnonzero(np.append(True, (start + shift)[1:] > furthest[:-1]))
    last = np.append(first[1:], len(doc)) - 1
    owner = np.flatnonzero(np.append(True, np.diff(doc[first]) != 0))
    joined = pa.StructArray.from_arrays([pa.array(start[first]), pa.array((furthest - shift)[last])], ["start", "end"])
    return pa.table({"doc_id": pa.array(doc[first][owner]),
                     "spans": pa.ListArray.from_arrays(pa.array(np.append(owner, len(first)), pa.int32()), joined)})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Bytes that repeat earlier ones: ``doc_id`` and ``spans``, an array of ``start`` and ``end``, for each document with any.

    ``docs`` has ``doc_id`` (unique, not null) and ``text`` (not null).
    """
    common = _common_grams(docs)
    parts = max(8, int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PART))

    def part_of(gram: np.ndarray) -> np.ndarray:
        return ((gram >> np.uint64(64 - MARKS)) * np.uint64(parts) >> np.uint64(MARKS)).astype(np.int32)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send() -> pa.RecordBatch:
            own = np.concatenate(held)
            own = own[np.argsort(part_of(own["gram"]), kind="stable")]
            numbers, first = np.unique(part_of(own["gram"]), return_index=True)
            pieces = [own[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(own)), strict=True)]
            return pa.record_batch([pa.array(numbers, pa.int32()), pa.array(pieces, pa.binary())], ["part", "runs"])

        held, size = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()), strict=True):
                held.append(_runs_of(doc, text.as_py(), common))
                size += len(held[-1])
                if size > 1 << 19:
                    yield send()
                    held, size = [], 0
        if size:
            yield send()

    def match(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.concatenate([np.frombuffer(x.as_py(), RUN) for batch in batches for x in batch["runs"]])
        own = own[np.lexsort((own["start"], own["doc"], own["all"], own["gram"]))]
        same_gram = own["gram"][1:] == own["gram"][:-1]
        same = np.append(False, same_gram & (own["all"][1:] == own["all"][:-1]))
        unequal = np.unique(own["gram"][1:][same_gram & ~same[1:]] >> np.uint64(64 - MARKS))
        again = own[same]
        found = _packed(again["doc"], again["start"], again["start"] + again["size"], parts)
        yield from found.append_column("unequal", pa.nulls(len(found), pa.binary())).to_batches()
        yield pa.record_batch([pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([unequal.astype("<u4").tobytes()], pa.binary())],
                              ["docs", "spans", "unequal"])

    matched = settled(docs.mapInArrow(cut, "part int, runs binary").groupBy("part")
                      .applyInArrow(match, "docs long, spans binary, unequal binary"))
    marks = np.zeros(1 << MARKS - 3, np.uint8)
    for row in matched.where("unequal is not null").select("unequal").toLocalIterator():
        at = np.frombuffer(row[0], "<u4")
        np.bitwise_or.at(marks, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
    known = docs.sparkSession.sparkContext.broadcast(marks.tobytes())

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.frombuffer(known.value, np.uint8)
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()), strict=True):
                text = text.as_py()
                gram, place, first, last = runs(text)
                at = gram >> np.uint64(64 - MARKS)
                wanted = (marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool) & ~np.isin(gram, common)
                rows += [(g, doc, a, p - a, text[a:b + LENGTH]) for g, p, a, b in
                         zip(gram[wanted].view(np.int64).tolist(), *(x[wanted].tolist() for x in (place, first, last)), strict=True)]
            for a in range(0, len(rows), 1 << 16):
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows[a:a + (1 << 16)], strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()),
                                                                       strict=True)], ["gram", "doc_id", "start", "place", "bytes"])

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("gram", "ascending"), ("doc_id", "ascending"), ("start", "ascending")])
        texts, firsts = table["bytes"].to_pylist(), {}
        for at, text in enumerate(texts):
            firsts.setdefault(text, at)
        # Every string of a run holds one of these pieces around the gram; a run that shares none repeats nothing.
        pieces = [{text[p - a:p - a + LENGTH - STEP] for a in range(0, GRAMS - 1, STEP) if a <= p and p - a + LENGTH - STEP <= len(text)}
                  for text, p in zip(firsts, table["place"].to_numpy()[list(firsts.values())].tolist(), strict=True)]
        often = Counter(piece for own in pieces for piece in own)
        at = np.array([i for i, own in zip(firsts.values(), pieces, strict=True) if any(often[piece] > 1 for piece in own)], np.int64)
        docs, starts = (table[c].to_numpy()[at] for c in ("doc_id", "start"))
        found = np.array(list(repeated([texts[i] for i in at], docs, starts)) if len(at) else [], np.int64).reshape(-1, 3)
        text, first, last = found.T
        return _packed(docs[text], starts[text] + first, starts[text] + last + LENGTH, parts)

    small = F.pmod(F.xxhash64("gram"), F.lit(8 * parts)).alias("part")
    ends = (docs.mapInArrow(fetch, "gram long, doc_id long, start long, place long, bytes binary")
            .select("*", small).groupBy("part").applyInArrow(compare, "docs long, spans binary"))
    return (matched.where("unequal is null").drop("unequal").union(ends).groupBy("docs")
            .applyInArrow(_per_document, "doc_id long, spans array<struct<start: long, end: long>>"))


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Removes from each ``text`` the bytes that repeat earlier ones, in order of ``doc_id``.

    ``text`` becomes binary, since a character may lose some of its bytes.  ``n_bytes``, ``n_removed`` and
    ``n_spans`` count bytes, removed bytes and removed stretches.  Other columns stay, except any with these names.  Null
    texts are empty.  Rows without an id stay whole and count for nothing, and so do rows that repeat an
    id, except one with the longest text.
    """
    packed, rest = with_rest(docs, ["doc_id", "text"], ["n_bytes", "n_removed", "n_spans"])
    packed = packed.withColumn("text", F.coalesce("text", F.lit("")))
    unique = packed.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()
    longest = Window.partitionBy("doc_id").orderBy(F.desc(F.octet_length("text")), F.xxhash64("text"))
    numbered = packed.withColumn("turn", F.lit(1) if unique else F.row_number().over(longest))
    spans = (repeated_spans(numbered.where("doc_id is not null and turn = 1").select("doc_id", "text"))
             .withColumn("turn", F.lit(1)))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, spans in zip(batch["text"].cast(pa.large_binary()), batch["spans"], strict=True):
                text, kept, end, removed, stretches = text.as_py(), [], 0, 0, 0
                for a, b in ((s["start"], s["end"]) for s in spans.as_py() or ()):
                    kept.append(text[end:a])
                    stretches += 1
                    removed += b - a
                    end = b
                texts.append(b"".join([*kept, text[end:]]))
                counts.append((len(text), removed, stretches))
            own = dict(zip(batch.schema.names, batch.columns, strict=True)) | {"text": pa.array(texts, pa.binary())}
            del own["spans"]
            own |= {n: pa.array(c, pa.int64()) for n, c in zip(("n_bytes", "n_removed", "n_spans"), zip(*counts, strict=True), strict=True)} if counts else {
                n: pa.array([], pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")}
            yield pa.record_batch(list(own.values()), list(own))

    kept = packed.withColumn("text", F.col("text").cast("binary"))
    joined = numbered.join(spans, ["doc_id", "turn"], "left").select(*packed.columns, "spans")
    return (joined.mapInArrow(strip, with_columns(kept.schema, "n_bytes long, n_removed long, n_spans long"))
            .select("doc_id", "text", *unpacked(rest), "n_bytes", "n_removed", "n_spans"))


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of each document once passages of 100 bytes or more that occur earlier are removed."""
    kept = drop_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
