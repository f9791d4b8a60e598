"""How the sources of each language differ in their words.

Words are counted without building them as strings.  Each task keeps pointers to
the word starts in the bytes of its texts and sorts the pointers by what they point
to: first by eight bytes, then, inside runs of equal ones, by the next eight.  Equal
pointers then lie together, and a run's length, documents and sources are its counts.
Spark adds up the runs of all tasks.

Two groups of texts are compared word by word: with the smoothed shares p and q of a
word, (p - q)^2 / (p + q) says how much it tells them apart.  All shares and sums are
whole numbers, so results don't depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from loomkit.llm.tables import read_corpus_table, stored

#: Documents of a language that must hold a word.
MIN_DOCUMENTS = 10
#: Words listed for each source.
TOP_TERMS = 10
#: A share of 1 in whole numbers.
UNIT = 1_000_000_000
#: Text bytes whose word pointers are sorted at once.
SLICE_BYTES = 8 << 20
#: Eight-byte steps by which pointers are sorted; what is equal so far is then told
#: apart as whole words.
STEPS = 8
_WIDTH = 8

#: Words are runs of these bytes: letters A-Z and a-z, and all beyond ASCII.
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32
#: Keeps the first n of eight bytes.
_FIRST = np.array([0, *((0xFFFFFFFFFFFFFFFF << 8 * (_WIDTH - n)) & 0xFFFFFFFFFFFFFFFF for n in range(1, 9))], np.uint64)

COUNTS_SCHEMA = "lang string, source string, term string, n long, documents long"


def word_pointers(data: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and length of each word; no word crosses the start of a text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[text_starts] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends - starts


def equal_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A number for each pointer, the same for equal words only.

    ``data`` must go on for eight bytes after the last word.
    """
    eight = np.ndarray((len(data) - _WIDTH + 1,), dtype=">u8", buffer=data, strides=(1,))

    def slice_at(pointers: np.ndarray, step: int) -> np.ndarray:
        left = np.clip(lengths[pointers] - step * _WIDTH, 0, _WIDTH)
        at = np.minimum(starts[pointers] + step * _WIDTH, len(eight) - 1)
        return eight[at].astype(np.uint64) & _FIRST[left]

    runs = np.zeros(len(starts), dtype=np.int64)
    open_pointers, used = np.arange(len(starts)), 0
    for step in range(STEPS):
        if not len(open_pointers):
            return runs
        key = slice_at(open_pointers, step)
        if step == 0:
            order = np.argsort(key)
        else:
            order = np.lexsort((key, runs[open_pointers]))
        sorted_pointers, key = open_pointers[order], key[order]
        before = runs[sorted_pointers]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (key[1:] != key[:-1]) | (before[1:] != before[:-1])
        number = np.cumsum(new) - 1
        runs[sorted_pointers] = used + number
        used += int(number[-1]) + 1
        # Only runs that hold a longer word, and more than one pointer, stay open.
        longer = np.bincount(number, lengths[sorted_pointers] > (step + 1) * _WIDTH) > 0
        open_pointers = sorted_pointers[(longer & (np.bincount(number) > 1))[number]]
    whole: dict[tuple[int, bytes], int] = {}
    for p in open_pointers.tolist():
        word = (int(runs[p]), data[starts[p] : starts[p] + lengths[p]].tobytes())
        runs[p] = whole.setdefault(word, used + len(whole))
    return runs


def _words_at(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The words at the pointers as an Arrow column."""
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[at]))]
    return pa.Array.from_buffers(pa.large_string(), len(starts), buffers).cast(pa.string())


def count_slice(texts: pa.Table) -> pa.RecordBatch:
    """Occurrences and documents of each word in each ``lang`` and ``source``."""
    groups = texts.group_by(["lang", "source"]).aggregate([])
    keys = {key: i for i, key in enumerate(zip(groups["lang"].to_pylist(), groups["source"].to_pylist()))}
    group = np.array([keys[k] for k in zip(texts["lang"].to_pylist(), texts["source"].to_pylist())], np.int64)
    column = texts["text"].cast(pa.large_string()).combine_chunks()
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + _WIDTH, np.uint8)
    if size:
        np.take(_LOWER, np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], out=data[:size])
    begins = offsets - offsets[0]
    starts, lengths = word_pointers(data[:size], begins)
    runs = equal_runs(data, starts, lengths)
    document = np.searchsorted(begins, starts, "right") - 1
    # Pointers of one word, group and document come together.
    order = np.lexsort((document, group[document], runs))
    runs, document = runs[order], document[order]
    new_document = np.ones(len(order), dtype=bool)
    new_document[1:] = (runs[1:] != runs[:-1]) | (document[1:] != document[:-1])
    new_group = np.ones(len(order), dtype=bool)
    new_group[1:] = (runs[1:] != runs[:-1]) | (group[document[1:]] != group[document[:-1]])
    first = np.flatnonzero(new_group)
    count = np.diff(np.concatenate((first, [len(order)])))
    documents = np.add.reduceat(new_document.astype(np.int64), first) if len(first) else count
    of = pa.array(group[document[first]])
    return pa.RecordBatch.from_arrays(
        [groups["lang"].combine_chunks().take(of), groups["source"].combine_chunks().take(of),
         _words_at(data, starts[order[first]], lengths[order[first]]), pa.array(count), pa.array(documents)],
        ["lang", "source", "term", "n", "documents"],
    )


def _count_words(slice_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
            at = 0
            while at < batch.num_rows:
                before = int(ends[at - 1]) if at else 0
                stop = max(at + 1, int(np.searchsorted(ends, before + slice_bytes - size, "right")))
                held.append(batch.slice(at, stop - at))
                size += int(ends[stop - 1]) - before
                at = stop
                if size >= slice_bytes or at < batch.num_rows:
                    yield count_slice(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield count_slice(pa.Table.from_batches(held))

    return run


def word_counts(docs: DataFrame, slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``lang, source, term, n, documents`` of the columns ``text, lang, source``, nulls
    read as empty text.  A word is a run of letters A-Z (lower-cased) and characters
    beyond ASCII."""
    whole = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    return whole.mapInArrow(_count_words(slice_bytes), COUNTS_SCHEMA).groupBy("lang", "source", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents")
    )


def _share(count: Column, total: Column, terms: Column) -> Column:
    """A word's smoothed share of a group's words, in units; exact for any counts."""
    top = F.lit(UNIT).cast("decimal(38,0)") * (count + 2).cast("decimal(19,0)")
    return 1 + F.call_function("div", top, total + 2 * terms)


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(groups: list[tuple[str, str, int]]):
    """Differences of all pairs of a language's sources, summed over a task's words.

    A word comes with the shares of the sources that have it; ``groups`` names every
    ``(lang, source)`` and its share of a word that it lacks.
    """
    by_lang: dict[str, tuple[dict[str, int], list[int]]] = {}
    for lang, source, absent in sorted(groups):
        places, shares = by_lang.setdefault(lang, ({}, []))
        places[source] = len(shares)
        shares.append(absent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(s), len(s)), np.int64) for lang, (_, s) in by_lang.items()}
        for batch in batches:
            langs, present = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                places, absent = by_lang[lang]
                rows = [r for name, r in zip(langs, present) if name == lang]
                shares = np.tile(np.array(absent, np.int64), (len(rows), 1))
                at = [(i, places[s["source"]], s["share"]) for i, row in enumerate(rows) for s in row]
                row, column, share = (np.array(x, np.int64) for x in zip(*at))
                shares[row, column] = share
                for i in range(len(absent)):
                    p = shares[:, i : i + 1]
                    sums[lang][i] += ((p - shares) ** 2 // (p + shares)).sum(axis=0)
        rows = [
            (lang, a, b, int(sums[lang][i, k]))
            for lang, (places, _) in by_lang.items() for a, i in places.items() for b, k in places.items() if a != b
        ]
        columns = list(zip(*rows)) or [(), (), (), ()]
        types = (pa.string(), pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "source", "item", "value"])

    return run


def source_differences(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source's words differ.

    Words in fewer than ``min_documents`` documents of their language don't count.
    Part ``pair`` has one row for each other source of the language: the differences of
    all words, summed.  Part ``term`` has the words that a source uses more than its
    language does, the ``top_terms`` strongest.  Ranks go by falling value, then by item.

    * Null texts, languages and sources count as empty ones.
    * Repeated rows are documents of their own.
    * A source without words has its pairs; a language with one source has none.
    * An empty table gives no rows.

    One row for each language and source goes through the driver, and every task of
    the pair sums holds a number for each pair of sources: with a thousand sources a
    language, 8 MB.
    """
    groups = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    by_source = F.collect_list(F.struct("source", "n"))
    terms = stored(
        word_counts(docs, slice_bytes).groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"), by_source.alias("by_source"))
        .where(F.col("documents") >= min_documents),
        "word-counts",
    )
    spread = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("by_source").alias("s")).select(
        "lang", "term", "lang_n", "s.source", "s.n"
    )
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = (
        groups.join(spread.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")])
    )
    totals = stored(totals, "source-totals")

    # A language without kept words has no shares, and sums of 0.
    has_terms = F.col("terms") > 0
    absent = F.when(has_terms, _share(F.lit(0).cast("long"), F.col("total"), F.when(has_terms, F.col("terms"))))
    absent_shares = [(r[0], r[1], r[2] or 0) for r in totals.select("lang", "source", absent).collect()]
    shares = spread.join(totals, ["lang", "source"]).select(
        "lang", "source", "term",
        _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    present = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share")).alias("present"))
    summed = present.select("lang", "present").mapInArrow(
        _pair_sums(absent_shares), "lang string, source string, item string, value long"
    ).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (
        groups.join(groups.withColumnRenamed("source", "item"), "lang").where("source <> item")
        .join(summed, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    stronger = shares.where("share > lang_share").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _difference(F.col("share"), F.col("lang_share")).alias("value"),
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    top = stronger.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(top)


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the words of each source of ``documents`` differ from those of others."""
    return source_differences(read_corpus_table(spark, tables_dir, "documents"))
