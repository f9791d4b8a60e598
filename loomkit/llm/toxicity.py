"""Toxicity scores from two language models.

One model is fitted to toxic texts and one to ordinary texts.  Both predict each
letter from the three before it, by Kneser-Ney smoothing: what a model has not
seen often is left to backoff counts that both share, so rare and foreign words
say little about either.  A document's evidence is how much likelier the toxic
model finds it, divided by its length: over all words, and over the words that
speak clearly for it.

A logistic curve turns the evidence into a score.  It is fitted on all labelled
documents, each weighed by models that left out its quarter of the labels, so
few labels are enough.

The models' counts are made by Spark over all labelled texts.  The evidence of
letter sequences is sent to the tasks; if there are too many, that of the rarer
ones is joined instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.tables import read_corpus_table, stored
from loomkit.llm.word_hashes import byte_blocks, mix

#: Letters in a sequence, chosen by the likelihood of left-out labels in
#: cross-validation.
ORDER = 4
#: Letter sequences sent to tasks at most; the evidence of rarer ones is joined.
SEQUENCES_TO_SEND = 2_000_000
#: What is taken off a count of 1, 2, and 3 or more, for the backoff.
DISCOUNTS = (1.0, 1.6, 2.0)
#: Log-likelihood difference from which a word speaks clearly for the toxic model.
CLEAR = 3.0
#: Labels are sent to all tasks up to this number, and joined by a shuffle beyond.
LABELS_TO_SEND = 5_000_000
#: Parts of the labelled documents; each is left out of one pair of models.
PARTS = 4

_LETTER = np.full(256, 32, dtype=np.uint8)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _sequences(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letter sequence that ends at each byte of some texts, as a number,
    with the letters and the row of each.  Every text gets blanks around it."""
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    letters = np.full(len(data) + ORDER * (len(begins) - 1) + ORDER - 1, 32, dtype=np.uint8)
    letters[np.arange(len(data)) + ORDER * (owner + 1) - 1] = _LETTER[data]
    size = len(letters) - ORDER + 1
    numbers = np.zeros(size, dtype=np.int64)
    for k in range(ORDER):
        numbers <<= 8
        numbers |= letters[k : k + size]
    ends = begins[1:] + ORDER * np.arange(1, len(begins))
    return numbers, letters[ORDER - 1 :], np.searchsorted(ends, np.arange(size), "right")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kind = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for first, _, data, begins in byte_blocks(batch.column(0)):
            numbers, _, row = _sequences(data, begins)
            row = np.minimum(row, len(begins) - 2)
            found, n = np.unique(numbers << 8 | kind[first + row], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found >> 8), pa.array(found & 255), pa.array(n)], ["letters", "kind", "n"]
            )


def letter_evidence(texts: DataFrame) -> DataFrame:
    """Fit both models to ``text, toxic, part``, with parts from 1 to ``PARTS``.

    Returns ``letters, n, evidence`` for each letter sequence seen: its count, and
    how much likelier its last letter is when toxic, first by all texts and then
    by all but those of each part.  A sequence that ends in a zero byte stands for
    all letters never seen after the others: both models back off there, and the
    evidence is the ratio of their backoff weights.
    """
    parts = range(1, PARTS + 1)
    classes = {"toxic": 1, "ordinary": 0}
    seen = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n")).otherwise(0))
    counts = (
        texts.select("text", (F.col("part") * 2 + F.col("toxic").cast("int")).alias("kind"))
        .mapInArrow(_count, "letters long, kind long, n long").groupBy("letters")
        .agg(F.sum("n").alias("n"), *(seen(2 * p + k).alias(f"{c}_{p}") for c, k in classes.items() for p in parts))
    )
    without = lambda c, left_out: sum((F.col(f"{c}_{p}") for p in parts if p != left_out), F.lit(0))
    models = [(c, m) for c in classes for m in range(PARTS + 1)]
    counts = stored(
        counts.select(
            "letters", "n", F.shiftright("letters", 8).alias("before"),
            F.col("letters").bitwiseAND((1 << 8 * (ORDER - 1)) - 1).alias("shorter"),
            *(without(c, m).alias(f"{c}{m}") for c, m in models),
        ).withColumn("shorter_before", F.shiftright("shorter", 8)),
        "toxicity-counts",
    )
    one, two, more = DISCOUNTS
    off = lambda c: F.when(F.col(c) == 0, 0.0).when(F.col(c) == 1, one).when(F.col(c) == 2, two).otherwise(more)
    contexts = counts.groupBy("before").agg(
        F.sum("n").alias("n_all"),
        *(F.sum(f"{c}{m}").alias(f"{c}{m}_all") for c, m in models), *(F.sum(off(f"{c}{m}")).alias(f"{c}{m}_off") for c, m in models),
    )
    continuations = counts.groupBy("shorter").agg(F.count("*").alias("n_shorter"))
    continued = counts.groupBy("shorter_before").agg(F.count("*").alias("n_before"))

    def weight(c: str) -> Column:
        return F.when(F.col(f"{c}_all") > 0, F.col(f"{c}_off") / F.col(f"{c}_all")).otherwise(1.0)

    def chance(c: str) -> Column:
        own = F.when(F.col(f"{c}_all") > 0, (F.col(c) - off(c)) / F.col(f"{c}_all")).otherwise(0.0)
        return own + weight(c) * F.col("n_shorter") / F.col("n_before")

    def ratios(of) -> Column:
        return F.array(*(F.log(of(f"toxic{m}")) - F.log(of(f"ordinary{m}")) for m in range(PARTS + 1))).alias("evidence")

    joined = counts.join(contexts, "before").join(continuations, "shorter").join(continued, "shorter_before")
    unseen = contexts.select(F.shiftleft("before", 8).alias("letters"), F.col("n_all").alias("n"), ratios(weight))
    return joined.select("letters", "n", ratios(chance)).unionByName(unseen)


class EvidenceTable:
    """Evidence by letter sequence: a hash table that holds each sequence's own
    number, so that no two are taken for one another."""

    def __init__(self, letters: np.ndarray, evidence: np.ndarray):
        """``evidence`` has a row for each sequence and a column for each model."""
        self.letters, self.evidence = letters, evidence.astype(np.float32)
        self.places = np.full(1 << (2 * len(letters) + 1).bit_length(), -1, dtype=np.int32)
        left = np.arange(len(letters), dtype=np.int32)
        slot = self.slot(letters)
        while len(left):
            free = self.places[slot] < 0
            self.places[slot[free]] = left[free]
            done = self.places[slot] == left
            left, slot = left[~done], (slot[~done] + 1) & (len(self.places) - 1)

    def slot(self, letters: np.ndarray) -> np.ndarray:
        return (mix(letters.astype(np.uint64)) & np.uint64(len(self.places) - 1)).astype(np.int64)

    def look_up(self, letters: np.ndarray, model: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The evidence of each sequence by the model given for it, 0 for one not
        held, and whether it is held."""
        value, held = np.zeros(len(letters)), np.zeros(len(letters), dtype=bool)
        left, slot = np.arange(len(letters)), self.slot(letters)
        while len(left):
            place = self.places[slot]
            left, slot, place = left[place >= 0], slot[place >= 0], place[place >= 0]
            same = self.letters[place] == letters[left]
            held[left[same]] = True
            value[left[same]] = self.evidence[place[same], model[left[same]]]
            left, slot = left[~same], (slot[~same] + 1) & (len(self.places) - 1)
        return value, held


def _least_sent(evidence: DataFrame) -> int:
    """The count from which letter sequences are sent to tasks; 0 if all are."""
    total = 0
    for n, sequences in evidence.groupBy("n").count().orderBy(F.desc("n")).collect():
        total += sequences
        if total > SEQUENCES_TO_SEND:
            return n + 1
    return 0


def with_evidence(docs: DataFrame, evidence: DataFrame) -> DataFrame:
    """``id, overall, clear`` for documents ``id, text, model``: the mean evidence
    of a letter, and the logarithm of that of a word counting clear words only.
    ``model`` is the place in ``evidence`` of the value to use."""
    least = _least_sent(evidence)
    sent = evidence.where(F.col("n") >= least).select("letters", "evidence").toArrow()
    table = docs.sparkSession.sparkContext.broadcast(
        EvidenceTable(
            sent["letters"].to_numpy(),
            sent["evidence"].combine_chunks().flatten().to_numpy().reshape(sent.num_rows, -1)
            if sent.num_rows else np.zeros((0, 1)),
        )
    )

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((4, batch.num_rows))
            # Letter sequences to join: row, word, evidence of the word's others, letters.
            rest: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0, np.int64)]]
            n_words = 0
            models = batch.column(2).to_numpy()
            for first, stop, data, begins in byte_blocks(batch.column(1)):
                numbers, letters, row = _sequences(data, begins)
                row = np.minimum(row, stop - first - 1)
                model = models[first + row]
                value, held = table.value.look_up(numbers, model)
                if not least:
                    value[~held] = table.value.look_up(numbers[~held] >> 8 << 8, model[~held])[0]
                starts = np.flatnonzero((letters != 32) & (np.concatenate(([32], letters[:-1])) == 32))
                add = lambda k, at, what: sums[k, first:stop].__iadd__(np.bincount(at, what, stop - first))
                add(0, row, value)
                add(1, row, None)
                if len(starts):
                    words = np.add.reduceat(value, starts)
                    whole = np.ones(len(starts), dtype=bool)
                    if least:
                        other = np.flatnonzero(~held)
                        word = np.searchsorted(starts, other, "right") - 1
                        other, word = other[word >= 0], word[word >= 0]
                        whole[word] = False
                        for part, new in zip(rest, (first + row[starts[word]], n_words + word, words[word], numbers[other])):
                            part.append(new)
                        n_words += len(starts)
                    add(2, row[starts], np.where(whole & (words > CLEAR), words, 0.0))
                    add(3, row[starts], None)
            row, word, value, letters = map(np.concatenate, rest)
            ends = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=batch.num_rows)))).astype(np.int32)
            joined = pa.StructArray.from_arrays(list(map(pa.array, (word, value, letters))), ["word", "value", "letters"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), *map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends), joined)],
                ["id", "model", "total", "n_letters", "clear_total", "n_words", "rest"],
            )

    weighed = docs.select("id", "text", F.col("model").cast("int")).mapInArrow(
        weigh, f"id {docs.schema['id'].dataType.simpleString()}, model int, total double, n_letters double, clear_total double,"
        " n_words double, rest array<struct<word: bigint, value: double, letters: bigint>>"
    )
    if least:
        weighed = _with_rarer(weighed, evidence)
    return weighed.select(
        "id", (F.col("total") / F.greatest("n_letters", F.lit(1.0))).alias("overall"),
        F.log1p(100 * F.col("clear_total") / F.greatest("n_words", F.lit(1.0))).alias("clear"),
    )


def _with_rarer(weighed: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add the evidence of the letter sequences that were not sent to tasks."""
    weighed = stored(weighed.withColumn("row", F.monotonically_increasing_id()), "toxicity-sums")
    rest = weighed.select("row", "model", F.inline("rest"))
    others = evidence.select(F.col("letters").alias("unseen"), F.col("evidence").alias("backoff"))
    found = (
        rest.select("letters").distinct().join(evidence.select("letters", "evidence"), "letters", "left")
        .join(others, F.shiftleft(F.shiftright("letters", 8), 8) == F.col("unseen"), "left")
        .select("letters", F.coalesce("evidence", "backoff").alias("evidence"))
    )
    words = (
        rest.join(found, "letters").withColumn("evidence", F.get("evidence", F.col("model")))
        .groupBy("row", "word").agg(F.first("value").alias("value"), F.coalesce(F.sum("evidence"), F.lit(0.0)).alias("more"))
    )
    word = F.col("value") + F.col("more")
    more = words.groupBy("row").agg(
        F.sum("more").alias("more"), F.sum(F.when(word > CLEAR, word).otherwise(0.0)).alias("more_clear")
    )
    return weighed.join(more, "row", "left").withColumns({
        "total": F.col("total") + F.coalesce("more", F.lit(0.0)),
        "clear_total": F.col("clear_total") + F.coalesce("more_clear", F.lit(0.0)),
    })


def _fold(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % 5


def scored_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, held_out, score`` for each row of ``id, text``, with a score from 0 to
    1 that grows with the chance of label 1.

    ``labels`` has ``doc_id`` and ``toxic``.  A fifth of the ids is held out: their
    labels are never used.

    * Null and empty texts get the score of a text without evidence.
    * A label that is null is ignored; of several for one document the highest
      counts.
    * Null ids are held out.  Repeated rows are each scored.
    * Without labelled texts of both kinds nothing can be learned, and every
      score is 0.
    """
    known = stored(
        labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .withColumn("part", _fold("doc_id")).where("part > 0").withColumnRenamed("doc_id", "id"),
        "toxicity-labels",
    )
    labelled = docs.select("id", "text").join(F.broadcast(known) if known.count() <= LABELS_TO_SEND else known, "id")
    held_out = F.coalesce(_fold("id") == 0, F.lit(True)).alias("held_out")
    if labelled.select("toxic").distinct().count() < 2:
        return docs.select("id", held_out, F.lit(0.0).alias("score"))
    evidence = stored(letter_evidence(labelled), "toxicity-letters")

    left_out = labelled.select(F.struct("id", "toxic").alias("id"), "text", F.col("part").alias("model"))
    examples = stored(with_evidence(left_out, evidence).select("id.toxic", "overall", "clear"), "toxicity-examples")
    vectors = VectorAssembler(inputCols=["overall", "clear"], outputCol="features").transform(examples)
    curve = LogisticRegression(labelCol="toxic", regParam=1e-3).fit(vectors.select("features", "toxic"))
    (overall, clear), base = curve.coefficients.tolist(), curve.intercept

    whole = evidence.withColumn("evidence", F.slice("evidence", 1, 1))
    weighed = with_evidence(docs.select("id", "text", F.lit(0).alias("model")), whole)
    score = 1 / (1 + F.exp(-(F.col("overall") * overall + F.col("clear") * clear + base)))
    return weighed.select("id", held_out, score.alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``."""
    docs = read_corpus_table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    scored = scored_texts(docs, read_corpus_table(spark, tables_dir, "labels"))
    return scored.select(
        F.col("id").alias("doc_id"), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
