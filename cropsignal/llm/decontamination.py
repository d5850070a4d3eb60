"""Benchmark text inside documents, found by winnowing.

Words are hashed, and so are their runs of a few words. Of every window of
consecutive runs the least hash is kept as a fingerprint, so any passage as
long as the window that two texts share leaves the same fingerprint in both.
Documents meet the benchmark on fingerprints alone. Each hit carries the few
words around it and is extended to every benchmark passage through it, which
is confirmed on all its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropsignal.llm.runs import covered, joined_hash, least, with_runs
from cropsignal.llm.stored import stored

#: Words in a passage; a benchmark item with fewer words is one passage.
PASSAGE = 13
#: Words in a hashed run.
RUN = 6
#: Benchmark tables of up to this many rows (about 30 bytes each) are broadcast; larger ones are shuffled.
BROADCAST_ROWS = 1_000_000

_BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Characters beyond A-Z that lower() would change.
_CASED = r"[\p{Lu}\p{Lt}\x{2160}-\x{216F}\x{24B6}-\x{24CF}&&[^A-Z]]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Least and most words of 64 bits in the map of benchmark fingerprints that spares most others
#: the join. It has 16 bits or more for each fingerprint until it is half a megabyte.
_MAP_WORDS = (1 << 8, 1 << 16)
#: A fingerprint is one number: a run's hash above, its word position in the lower 28 bits.
_PLACES = 1 << 28


def _words(text: str) -> Column:
    """Hashes of a text's words: runs of digits, letters (A-Z as a-z) and non-ASCII characters."""
    low = (F.when(F.col(text).rlike(_CASED), F.translate(text, _UPPER, _UPPER.lower()))
           .otherwise(F.lower(text)))
    return F.transform(F.array_remove(F.split(F.coalesce(low, F.lit("")), _BETWEEN), ""),
                       lambda w: F.xxhash64(w))


def _upto(last: Column, step) -> Column:
    """``step`` of every number from 0 to ``last``; an empty array if ``last`` is negative."""
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), step))


def _fingerprinted(df: DataFrame, passage: int) -> DataFrame:
    """``df`` (with hashed ``words``) plus ``marks_<passage>``: its distinct fingerprints."""
    run, marks = min(RUN, passage), f"marks_{passage}"
    df = with_runs(df, "words", run, joined_hash, "runs")
    df = df.withColumn("runs", F.transform("runs", lambda x, i: x.bitwiseAND(F.lit(-_PLACES))
                                           .bitwiseOR(i.cast("bigint"))))
    df = with_runs(df, "runs", passage - run + 1, least, marks)
    return df.withColumn(marks, F.array_distinct(marks)).drop("runs")


def _bit(mark: Column, words: int) -> tuple[Column, Column]:
    """Word and bit that a fingerprint has in a map of ``words`` words, a power of two."""
    place = F.shiftright(mark, 28).bitwiseAND(F.lit(64 * words - 1)).cast("int")
    return F.shiftright(place, 6), place.bitwiseAND(F.lit(63))


def _bit_map(marks: DataFrame) -> tuple[Column, int]:
    """The map of some fingerprints and its size; once it is full-grown, more of them spare fewer others."""
    least, most = _MAP_WORDS
    words = min(most, max(least, 1 << (marks.count() // 4).bit_length()))
    word, bit = _bit(F.col("mark"), words)
    rows = (marks.groupBy(word.alias("word"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("bits")).collect())
    bits = {r.word: r.bits for r in rows}
    # One text that the optimizer turns into an array once, instead of one expression for each word.
    text = ",".join(str(bits.get(i, 0)) for i in range(words))
    return F.split(F.lit(text), ",").cast("array<bigint>"), words


def _passages(words: str, passage: Column | int) -> Column:
    """(at, code) of every run of ``passage`` words."""
    length = F.lit(passage) if isinstance(passage, int) else passage
    return _upto(F.size(words) - length, lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice(words, i + 1, length)).alias("code")))


def _sized(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if its stored rows are few enough."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def contamination(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text",
                  passage: int = PASSAGE) -> DataFrame:
    """(doc_id, n_words, n_hit, items): words of each document inside benchmark passages.

    ``n_hit`` counts the document's words within any occurrence of a passage of
    the benchmark, ``items`` lists the ids of the items that own such passages,
    sorted as strings. Null and wordless texts have no words and no hits; an
    item without an id still hits but is not listed. Rows that repeat both id
    and text give one row. Other columns are ignored, whatever their names.
    """
    items = (benchmark.select(F.col(item_id).cast("string").alias("item"), _words(item_text).alias("words"))
             .where(F.size("words") > 0).withColumn("span", F.least(F.size("words"), F.lit(passage))))
    items = stored(items, "benchmark")
    spans = sorted(r.span for r in items.select("span").distinct().collect())
    owned = stored(items.select("item", "span", F.explode_outer(_passages("words", F.col("span"))).alias("p"))
                   .select("span", F.col("p.code").alias("code"), "item").distinct(), "passages")

    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        _words(text).alias("words"))
    marks = None
    for span in spans:
        own = (_fingerprinted(items.where(F.col("span") == span), span)
               .select("span", F.explode_outer(f"marks_{span}").alias("mark"))
               .select("span", F.col("mark").bitwiseAND(F.lit(-_PLACES)).alias("mark")))
        marks = own if marks is None else marks.unionByName(own)
        texts = _fingerprinted(texts, span)
    hit = F.struct(F.lit(0).alias("span"), F.xxhash64("doc_id", "text_key").alias("mark"),
                   F.lit(0).alias("first"), F.array().cast("array<bigint>").alias("around"))
    found = F.array(hit)  # a row of its own for each document, so that those without hits stay
    if marks is not None:
        marks = stored(marks.distinct().withColumn("known", F.lit(True)), "fingerprints")
        bits, size = _bit_map(marks)
        for span in spans:
            likely = F.filter(f"marks_{span}", lambda m: F.call_function(
                "shiftright", F.get(bits, _bit(m, size)[0]), _bit(m, size)[1]).bitwiseAND(F.lit(1)) == 1)
            found = F.concat(found, F.transform(likely, _seed(span)))
    seeds = texts.select("doc_id", "text_key", F.size("words").alias("n_words"), F.inline_outer(found))
    if marks is not None:
        seeds = seeds.join(_sized(marks), ["span", "mark"], "left").where("known or span = 0")
        near = seeds.withColumn("p", F.explode_outer(F.when(F.col("span") > 0,
                                                            _passages("around", F.col("span")))))
        hits = near.select("doc_id", "text_key", "n_words", "span", (F.col("first") + F.col("p.at")).alias("at"),
                           F.coalesce("p.code", "mark").alias("code")).join(
            _sized(owned).withColumn("owned", F.lit(True)), ["span", "code"], "left")
    else:
        hits = seeds.select("doc_id", "text_key", "n_words", "span", F.lit(0).alias("at"),
                            F.lit(None).cast("string").alias("item"), F.lit(None).cast("boolean").alias("owned"))
    return (hits.groupBy("doc_id", "text_key", "n_words")
            .agg(F.array_sort(F.collect_set(F.when(F.col("owned"), F.struct("at", "span")))).alias("hits"),
                 F.array_sort(F.collect_set("item")).alias("items"))
            .select("doc_id", F.col("n_words").cast("bigint").alias("n_words"),
                    covered("hits").alias("n_hit"), "items"))


def _seed(span: int):
    """Adds to a fingerprint the words around it that passages of ``span`` words through it can reach."""
    def seed(mark: Column) -> Column:
        at = mark.bitwiseAND(F.lit(_PLACES - 1)).cast("int")
        first = F.greatest(F.lit(0), at - (span - min(RUN, span)))
        return F.struct(F.lit(span).alias("span"), mark.bitwiseAND(F.lit(-_PLACES)).alias("mark"),
                        first.alias("first"), F.slice("words", first + 1, at + span - first).alias("around"))
    return seed


def is_contaminated(n_hit: str = "n_hit", n_words: str = "n_words") -> Column:
    """True if benchmark passages make up a twentieth of the words or more."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
