"""Phrases whose words keep company more often than chance would have it.

1. Texts become blocks of word numbers. Each block's distinct words are dealt out
   by ranges of their hashes; a range counts its words over all blocks, numbers
   those frequent enough for a phrase, and tells every block the numbers. Other
   words end a phrase as punctuation does.
2. Phrases of two words are counted, then of three and so on. A phrase can be
   frequent only if it is so without its first and without its last word, so
   only such phrases are counted. Each block counts into quotient filters, one
   for each range of keys; filters of a range are merged across all blocks, and
   every block learns by one bit for each of its phrases which are frequent.
3. Every frequent phrase is weighed against its parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropsignal.llm import quotient_filter as qf
from cropsignal.llm import wordhash
from cropsignal.llm.stored import stored

LEAST_COUNT = 100
LONGEST = 5
TOP = 2000
#: A language's texts in a task are gathered into blocks of about this size.
BLOCK_BYTES = 8 << 20
#: Ranges of keys are so many that a range gets about this many entries at most.
RANGE_ENTRIES = 2_000_000
#: First, the best phrases of each of so many parts of a language are found.
PARTS = 64

_STOP = re.compile(rb"[.,;:!?\n\x0b\x0c\r]+")
_BLOCK = "block bigint, lang string, words array<string>, counts array<bigint>, codes binary"
_MERGED = ("block bigint, lang string, size int, range int, entries int, frequent binary, "
           "phrases array<struct<ids: array<int>, f: bigint>>")
_NUMBERED = ("block bigint, lang string, range int, ids array<int>, "
             "frequent array<struct<word: string, id: int, f: bigint>>, n bigint")
_WORDS = pa.list_(pa.struct([("word", pa.string()), ("id", pa.int32()), ("f", pa.int64())]))
_PHRASES = pa.list_(pa.struct([("ids", pa.list_(pa.int32())), ("f", pa.int64())]))


class _Numbers(dict):
    """Numbers words in the order of their first use; a stop is 0."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one language each: its distinct words with their counts, and the texts as word numbers."""
    open_blocks: dict[str, tuple[_Numbers, list[np.ndarray], list[int]]] = {}
    base, made = TaskContext.get().partitionId() << 32, 0

    def closed(lang: str) -> pa.RecordBatch:
        nonlocal made
        numbers, texts, _ = open_blocks.pop(lang)
        codes = np.concatenate(texts)
        count = np.bincount(codes, minlength=len(numbers))[1:]
        words = [word.decode("utf-8", "replace") for word in numbers][1:]
        made += 1
        return pa.RecordBatch.from_arrays(
            [pa.array([base + made]), pa.array([lang]), pa.array([words], pa.list_(pa.string())),
             pa.array([count], pa.list_(pa.int64())), pa.array([codes.tobytes()], pa.binary())],
            ["block", "lang", "words", "counts", "codes"])

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            data = (text.as_py() or "").encode("utf-8", "replace").lower()
            numbers, texts, size = open_blocks.setdefault(lang, (_Numbers(), [], [0]))
            words = _STOP.sub(b" . ", data).split()
            texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
            texts.append(np.zeros(1, np.int32))
            size[0] += len(data)
            if size[0] >= BLOCK_BYTES:
                yield closed(lang)
            elif len(open_blocks) > 8 and sum(b[2][0] for b in open_blocks.values()) >= 8 * BLOCK_BYTES:
                yield closed(max(open_blocks, key=lambda key: open_blocks[key][2][0]))
    for lang in list(open_blocks):
        yield closed(lang)


def _dealt(words: pa.Array, ranges: int) -> tuple[np.ndarray, np.ndarray]:
    """An order in which words lie by their ranges, and where each range begins (one more than ranges)."""
    data, at = wordhash.utf8(words)
    of = (wordhash.word_hashes(data, at[:-1], at[1:], fold=False) % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(of, kind="stable")
    return order, np.searchsorted(of[order], np.arange(ranges + 1))


def _words_by_range(ranges: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, counts = batch.column("words")[row].values, batch.column("counts")[row].values
                order, at = _dealt(words, ranges)
                at = pa.array(at, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("block")[row].as_py()] * ranges, pa.int64()),
                     pa.array([batch.column("lang")[row].as_py()] * ranges, pa.string()),
                     pa.array(range(ranges), pa.int32()), pa.ListArray.from_arrays(at, words.take(pa.array(order))),
                     pa.ListArray.from_arrays(at, counts.take(pa.array(order)))],
                    ["block", "lang", "range", "words", "counts"])
    return run


def _number_words(ranges: int, least: int):
    """Count the words of a range, and number the frequent ones so that no two ranges share a number."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        words, counts = (table.column(c).combine_chunks() for c in ("words", "counts"))
        distinct = words.flatten().dictionary_encode()
        which, each = distinct.indices.to_numpy(), counts.flatten().to_numpy()
        total = np.zeros(len(distinct.dictionary), np.int64)
        np.add.at(total, which, each)
        often = total >= least
        ids = np.where(often, (np.cumsum(often) - 1) * ranges + table.column("range")[0].as_py() + 1, 0)
        size = words.value_lengths().to_numpy()
        found = [{"word": w, "id": i, "f": f} for w, i, f in zip(
            distinct.dictionary.filter(pa.array(often)).to_pylist(), ids[often].tolist(), total[often].tolist())]
        rest = [None] * (table.num_rows - 1)
        return pa.table([table.column("block"), table.column("lang"), table.column("range"),
                         pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()),
                                                  pa.array(ids[which], pa.int32())),
                         pa.array([found, *rest], _WORDS), pa.array([int(each.sum()), *rest], pa.int64())],
                        names=["block", "lang", "range", "ids", "frequent", "n"])
    return run


def _renumber(ranges: int):
    """Replace a block's own word numbers by those of the frequent words, and all others by 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, known = batch.column("words")[row].values, batch.column("known")[row].values
                ids = np.zeros(len(words) + 1, np.int32)
                ids[_dealt(words, ranges)[0] + 1] = known.field("ids").flatten().to_numpy()
                codes = np.frombuffer(batch.column("codes")[row].as_py(), np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("block").slice(row, 1), batch.column("lang").slice(row, 1),
                     pa.array([ids[codes].tobytes()], pa.binary())], ["block", "lang", "ids"])
    return run


def _phrases(ids: np.ndarray, bits: int, length: int, frequent: dict[int, np.ndarray]):
    """The distinct phrases of a block that may be frequent: packing, keys and counts.

    ``frequent`` tells for each lesser length which phrases of the block are frequent.
    """
    begins = ids > 0
    for size in range(2, length + 1):
        start = np.flatnonzero(begins[:-1] & begins[1:])
        packing = qf.Packing(size, bits)
        parts, counts, which = qf.counted(packing.pack([ids[start + k] for k in range(size)]),
                                          np.ones(len(start), np.int64))
        if size < length:
            begins = np.zeros(len(ids), bool)
            begins[start[frequent[size][which]]] = True
    return packing, parts, counts


def _filters(length: int, bits: int, prefix: int):
    """Count a block's phrases into one filter for each range of keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lang, ids, done in zip(*(batch.column(c) for c in ("block", "lang", "ids", "done"))):
                frequent: dict[int, list[np.ndarray]] = {size: [np.zeros(0, bool)] for size in range(2, length)}
                for x in done.as_py() or ():
                    frequent[x["size"]].append(np.unpackbits(np.frombuffer(x["frequent"], np.uint8),
                                                             count=x["entries"]).astype(bool))
                packing, parts, counts = _phrases(np.frombuffer(ids.as_py(), np.int32), bits, length,
                                                  {size: np.concatenate(x) for size, x in frequent.items()})
                first = min(prefix, packing.width[0])
                ranges, at = np.unique(parts[0] >> np.uint64(packing.width[0] - first), return_index=True)
                filters = [qf.write(packing, [p[a:b] for p in parts], counts[a:b], first)
                           for a, b in zip(at.tolist(), np.append(at[1:], len(counts)).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * len(at), pa.int64()), pa.array([lang.as_py()] * len(at), pa.string()),
                     pa.array(ranges.astype(np.int32)), pa.array(filters, pa.binary())],
                    ["block", "lang", "range", "filter"])
    return run


def _merge(length: int, bits: int, prefix: int, least: int):
    """Merge the filters of a range: its frequent phrases, and for each block which of its own they are."""
    def run(table: pa.Table) -> pa.Table:
        packing = qf.Packing(length, bits)
        first = min(prefix, packing.width[0])
        found = [qf.read(packing, f.as_py(), first) for f in table.column("filter")]
        size = [len(counts) for _, counts in found]
        parts, counts, which = qf.counted([np.concatenate(part) for part in zip(*(keys for keys, _ in found))],
                                          np.concatenate([counts for _, counts in found]))
        often = counts >= least
        masks = [np.packbits(mask).tobytes() for mask in np.split(often[which], np.cumsum(size)[:-1])]
        ids = packing.unpack([part[often] for part in parts]).astype(np.int32)
        phrases = [{"ids": i, "f": f} for i, f in zip(ids.tolist(), counts[often].tolist())]
        n = table.num_rows
        return pa.table([table.column("block"), table.column("lang"), pa.array([length] * n, pa.int32()),
                         table.column("range"), pa.array(size, pa.int32()), pa.array(masks, pa.binary()),
                         pa.array([phrases] + [None] * (n - 1), _PHRASES)],
                        names=["block", "lang", "size", "range", "entries", "frequent", "phrases"])
    return run


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, lang: str = "lang",
                  text: str = "text") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Frequent phrases, frequent words and sizes of every language of a corpus.

    The tables are (lang, ids, f) with every phrase of up to ``longest`` words
    that occurs ``least`` times, single words included, (lang, word, id), and
    (lang, n) with the number of all words. A null language is called ``und``;
    a null text has no words; repeated rows count each.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    blocks = stored(texts.mapInArrow(_blocks, _BLOCK), "word-blocks")
    ranges = 1 + (blocks.agg(F.sum(F.size("words"))).first()[0] or 0) // RANGE_ENTRIES
    numbered = stored(blocks.select("block", "lang", "words", "counts")
                      .mapInArrow(_words_by_range(ranges), "block bigint, lang string, range int, "
                                                           "words array<string>, counts array<bigint>")
                      .groupBy("lang", "range").applyInArrow(_number_words(ranges, least), _NUMBERED), "numbered-words")
    sizes = numbered.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = numbered.select("lang", F.explode("frequent").alias("x")).select("lang", "x.*")
    words = frequent.select("lang", "word", "id")
    counts = [frequent.select("lang", F.array("id").alias("ids"), "f")]
    most = frequent.agg(F.max("id").alias("id"), F.sum("f").alias("f")).first()
    if most.id is not None:
        bits = int(most.id).bit_length()
        prefix = (most.f // RANGE_ENTRIES).bit_length()
        known = numbered.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "ids"))).alias("known"))
        coded = stored(blocks.select("block", "lang", "words", "codes").join(known, "block")
                       .mapInArrow(_renumber(ranges), "block bigint, lang string, ids binary"), "coded-blocks")
        done = None
        for length in range(2, longest + 1):
            rows = coded.withColumn("done", F.lit(None)) if done is None else coded.join(
                done.groupBy("block").agg(F.sort_array(F.collect_list(
                    F.struct("size", "range", "entries", "frequent"))).alias("done")), "block")
            filters = rows.mapInArrow(_filters(length, bits, prefix),
                                      "block bigint, lang string, range int, filter binary")
            merged = stored(filters.groupBy("lang", "range").applyInArrow(_merge(length, bits, prefix, least), _MERGED),
                            "merged-filters")
            counts.append(merged.select("lang", F.explode("phrases").alias("x")).select("lang", "x.ids", "x.f"))
            if counts[-1].isEmpty():
                break
            masks = merged.drop("phrases", "lang")
            done = masks if done is None else done.unionByName(masks)
    every = counts[0]
    for more in counts[1:]:
        every = every.unionByName(more)
    return stored(every, "phrase-counts"), words, sizes


def collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, percent: int = 100,
                 top: int = TOP, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language.

    Words are runs without spaces and tabs between stops, in which A-Z count as
    a-z. A phrase of ``a`` occurrences is cut in two where its parts, which
    occur ``l`` and ``r`` times, explain it best: where the score, 1000 times
    a * n / (l * r) rounded down, is least, at the earliest place if several
    are. A phrase within a longer one that has ``percent`` of its occurrences
    is left out. Ties are ordered by occurrences, then by the phrase. For nulls
    and repeated rows see :func:`phrase_counts`; without frequent phrases there
    are no rows. Other columns are ignored, whatever their names.
    """
    counts, words, sizes = phrase_counts(docs, least, longest, lang, text)
    phrases = counts.where(F.size("ids") > 1)
    longer = phrases.where(F.size("ids") > 2).select(
        "lang", "f", F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"),
                                       F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"))
    # What holds of a longer phrase holds of all between, so one word more is enough to look at.
    within = longer.groupBy("lang", "ids").agg(F.max("f").alias("longer"))
    kept = phrases.join(within, ["lang", "ids"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("f"))).drop("longer")
    part = lambda name: counts.select("lang", F.col("ids").alias(f"{name}_ids"), F.col("f").alias(name))
    cuts = (kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
            .select("lang", "ids", F.col("f").alias("a"), "k", F.expr("slice(ids, 1, k)").alias("l_ids"),
                    F.expr("slice(ids, k + 1, size(ids) - k)").alias("r_ids"))
            .join(part("l"), ["lang", "l_ids"]).join(part("r"), ["lang", "r_ids"]).join(sizes, "lang")
            .withColumn("score", F.expr("(1000 * cast(a as decimal(20)) * n) div (cast(l as decimal(20)) * r)")))
    scored = (cuts.groupBy("lang", "ids", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "ids", "a", "cut.l", "cut.r", "n", "cut.score"))
    best = [F.desc("score"), F.desc("a")]
    shares = Window.partitionBy("lang", F.pmod(F.xxhash64("ids"), F.lit(PARTS))).orderBy(*best)
    leading = stored(scored.withColumn("place", F.rank().over(shares)).where(F.col("place") <= top).drop("place"),
                     "leading-phrases")
    spelt = (leading.select("lang", "ids", F.posexplode("ids").alias("at", "id")).join(words, ["lang", "id"])
             .groupBy("lang", "ids").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))),
                                                                  lambda x: x.word), " ").alias("phrase")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))
    return (leading.join(spelt, ["lang", "ids"]).withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
