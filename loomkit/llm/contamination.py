"""Benchmark decontamination: training documents that hold test items.

Copies are found in two steps.  Every word triple of a test item is a seed.
Where a document has a seed, the item is aligned with the words around it
(Smith-Waterman), so copies with words changed, added or left out are found too.
An alignment is left out only if the text has too few of the item's words for a
copy in any order.

The benchmark is taken in blocks of bounded size, each compared with all
documents in place: documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.tables import read_corpus_table
from loomkit.llm.word_hashes import ngrams, text_blocks

SEED_WORDS = 3
#: An alignment counts 1 for an equal word and minus this for a changed, added
#: or missing one.
PENALTY = 0.5
#: What counts as a copy: half of the item's words, or a passage this long.
ITEM_SHARE = 0.5
PASSAGE_WORDS = 30
#: Characters of test items in one block.
BLOCK_CHARS = 16_000_000
#: Seeds found in texts are looked at about this many at a time.
SEEDS_AT_ONCE = 2_000_000


@dataclass
class TestItems:
    """One block of test items, ready to be looked up in texts."""

    ids: list
    words: list[np.ndarray]
    grams: np.ndarray  # sorted seeds, one entry for each place in an item
    item: np.ndarray
    place: np.ndarray
    vocabulary: np.ndarray  # sorted distinct words of all items
    codes: np.ndarray  # places in the vocabulary of all items' words, item by item
    least: np.ndarray  # the score that makes a copy of each item

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> TestItems:
        words, grams, item, place = [], [], [], []
        for first, stop, hashes, owner in text_blocks(pa.array(texts, pa.large_string())):
            begins = np.searchsorted(owner, np.arange(stop - first + 1))
            words += [hashes[a:b].copy() for a, b in zip(begins[:-1], begins[1:])]
            found, at = ngrams(hashes, owner, SEED_WORDS)
            grams.append(found)
            item.append(owner[at] + first)
            place.append(at - begins[owner[at]])
        grams = np.concatenate([np.zeros(0, np.uint64), *grams])
        order = np.argsort(grams, kind="stable")
        pick = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])[order]
        vocabulary, codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *words]), return_inverse=True)
        least = np.minimum(ITEM_SHARE * np.array([len(w) for w in words]), PASSAGE_WORDS)
        return cls(ids, words, grams[order], pick(item), pick(place), vocabulary, codes, least)


def alignment_score(item: np.ndarray, words: np.ndarray) -> float:
    """Best local alignment of two word sequences, in net equal words."""
    steps = np.arange(len(words) + 1) * PENALTY
    row, best = np.zeros(len(words) + 1), 0.0
    for word in item:
        new = np.maximum(row - PENALTY, 0.0)
        np.maximum(new[1:], row[:-1] + np.where(words == word, 1.0, -PENALTY), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps
        best = max(best, float(row.max()))
    return best


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, one range after another."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _enough_words(
    items: TestItems, hashes: np.ndarray, bounds: np.ndarray, row: np.ndarray, item: np.ndarray
) -> np.ndarray:
    """Whether each text has as many words of the item as a copy needs.  Rows are
    sorted."""
    sizes = np.array([len(w) for w in items.words])
    starts = np.cumsum(sizes) - sizes
    enough, there = np.zeros(len(row), dtype=bool), np.zeros(len(items.vocabulary), dtype=bool)
    cuts = np.flatnonzero(np.concatenate(([True], row[1:] != row[:-1], [True])))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        words = hashes[bounds[row[a]] : bounds[row[a] + 1]]
        code = np.minimum(np.searchsorted(items.vocabulary, words), len(there) - 1)
        code = code[items.vocabulary[code] == words]
        there[code] = True
        of = item[a:b]
        shared = there[items.codes[_ranges(starts[of], sizes[of])]]
        enough[a:b] = np.add.reduceat(shared, np.cumsum(sizes[of]) - sizes[of], dtype=np.int64) >= items.least[of]
        there[code] = False
    return enough


def _copies(items: TestItems, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
    """``(row, item, share)`` of every copy of an item in a column of texts."""
    for first, stop, hashes, owner in text_blocks(texts):
        grams, at = ngrams(hashes, owner, SEED_WORDS)
        low = np.searchsorted(items.grams, grams, "left")
        hit = np.flatnonzero(low < len(items.grams))
        hit = hit[items.grams[low[hit]] == grams[hit]]
        if not len(hit):
            continue
        low, at = low[hit], at[hit]
        counts = np.searchsorted(items.grams, grams[hit], "right") - low
        bounds = np.searchsorted(owner, np.arange(stop - first + 1))
        # Whole texts go together, so that no copy is cut.
        part = (np.cumsum(counts) - counts)[np.searchsorted(owner[at], owner[at])] // SEEDS_AT_ONCE
        cuts = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            for r, i, share in _aligned(items, hashes, owner, bounds, at[a:b], low[a:b], counts[a:b]):
                yield first + r, i, share


def _aligned(
    items: TestItems, hashes: np.ndarray, owner: np.ndarray, bounds: np.ndarray,
    at: np.ndarray, low: np.ndarray, counts: np.ndarray,
) -> Iterator[tuple[int, int, float]]:
    """The copies around seeds at ``at``, which are ``counts`` entries of the
    items' seeds from ``low`` on."""
    entry, at = _ranges(low, counts), np.repeat(at, counts)
    row, item, begin = owner[at], items.item[entry], at - items.place[entry]
    order = np.lexsort((begin, item, row))
    row, item, begin = row[order], item[order], begin[order]
    fresh = np.ones(len(row), dtype=bool)
    fresh[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
    enough = _enough_words(items, hashes, bounds, row[fresh], item[fresh])[np.cumsum(fresh) - 1]
    row, item, begin, fresh = row[enough], item[enough], begin[enough], fresh[enough]
    if not len(row):
        return
    length = np.array([len(w) for w in items.words])[item]
    fresh[1:] |= begin[1:] - begin[:-1] > length[1:]
    cuts = np.append(np.flatnonzero(fresh), len(row))
    best: dict[tuple[int, int], float] = {}
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        r, i, n = int(row[a]), int(item[a]), int(length[a])
        words = hashes[max(bounds[r], begin[a] - n // 2) : min(bounds[r + 1], begin[b - 1] + n + n // 2)]
        if np.isin(items.words[i], words).sum() < items.least[i]:
            continue
        score = alignment_score(items.words[i], words)
        if score >= items.least[i]:
            best[r, i] = max(best.get((r, i), 0.0), score / n)
    for (r, i), share in best.items():
        yield r, i, share


def _test_item_blocks(benchmark: DataFrame) -> Iterator[TestItems]:
    texts = benchmark.where("text is not null").select("item_id", "text")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        items = TestItems.of([r[0] for r in rows], [r[1] for r in rows])
        if len(items.grams):
            yield items


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Copies of test items: one row ``id, item_id, share`` for each document and
    item, with the share of the item's words found, less penalties.

    A copy has half of the item's words in order, or a passage of 30 words, and
    somewhere three words in a row as in the item.
    Null and empty texts hold nothing.  Items that are null or shorter than
    three words match nothing: they can't be told from chance.  Repeated rows
    are each reported.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"id {id_type}, item_id {item_type}, share double"
    item_ids = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _test_item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def report(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(_copies(shared.value, batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([h[0] for h in hits], pa.int64())),
                     pa.array([shared.value.ids[h[1]] for h in hits], item_ids),
                     pa.array([h[2] for h in hits], pa.float64())],
                    ["id", "item_id", "share"],
                )

        found = found.unionByName(docs.select(id_column, text_column).mapInArrow(report, schema))
    return found


def without_test_items(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that hold no copy of a test item, all columns unchanged."""
    at = docs.columns.index(text_column)
    for items in _test_item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, dtype=bool)
                keep[[h[0] for h in _copies(shared.value, batch.column(at))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, share``."""
    found = leaked_items(
        read_corpus_table(spark, tables_dir, "documents"), read_corpus_table(spark, tables_dir, "benchmark")
    )
    return found.withColumnRenamed("id", "doc_id")
