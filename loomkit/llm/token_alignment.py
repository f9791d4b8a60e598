"""Which tokens of one tokenizer match which of another, over a whole corpus.

Both tokenizers split the same bytes, so their tokens can be compared by where they
end.  Each text is first tokenised as a whole by both.  Every byte where a token of both
ends closes a window, and the tokens since the last such byte are a group.  The two
tokens that end there are linked.  How often two token ids are linked in the corpus says
how well they stand for each other.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.tables import read_corpus_table, stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: How byte-level tokenizers cut a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Windows whose tokens are held as text at once; a longer document takes several turns.
REMEMBERED_WINDOWS = 200_000
#: Characters tokenised at once; a longer text comes alone.
CHUNK_CHARACTERS = 1 << 20
#: Up to so many linked id pairs, their counts are sent to all executors (about 100 MB);
#: beyond it, links are shuffled to them.
PAIRS_TO_SEND = 1_000_000

ALIGNED_COLUMNS = "n_a long, n_b long, n_groups long, groups string, links array<struct<pair: long, n: long>>"


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write each byte as one visible character: Latin-1 letters
    and signs as themselves, the others as the characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@cache
def byte_tokenizer(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """A byte-level BPE tokenizer of a JSON file, and the bytes of each token.  Names of
    special tokens are ordinary text to it, as only bytes and their merges are known."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte_of = _byte_of_character()
    merged = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
    ids = [model["vocab"][t] for t in merged]
    if ids != sorted(ids):
        raise ValueError(f"{path} does not number its tokens in the order of its merges")
    table = [b""] * (max(model["vocab"].values()) + 1)
    for token in chain(byte_of, merged):
        table[model["vocab"][token]] = bytes(byte_of[c] for c in token)
    ranks = {token: i for i, token in enumerate(table) if token}
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), table


@cache
def piece_tokenizer(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A piece tokenizer of a model file, and the bytes of each token."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def piece_bytes(i: int) -> bytes:
        piece = model.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("\u2581", " ").encode()

    return model, [b"" if model.is_control(i) or model.is_unknown(i) else piece_bytes(i) for i in range(len(model))]


def _written_ids(a_size: int, b_size: int) -> np.ndarray:
    """Each token id with the sign that follows it: A's inside a group, A's at its end,
    B's inside and B's at its end."""
    return np.array([f"{i}{sign}" for size, signs in ((a_size, ",|"), (b_size, ",;")) for sign in signs for i in range(size)], object)


def align_tokens(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray, written: np.ndarray):
    """The groups of one document as text, and the codes of the linked id pairs at their
    ends: A's id times B's vocabulary size plus B's id."""
    a_ends, b_ends = np.cumsum(a_sizes[a]), np.cumsum(b_sizes[b])
    _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
    # A group's tokens of A stand before its tokens of B, and after all of earlier groups.
    a_group, b_group = np.searchsorted(a_last, np.arange(len(a))), np.searchsorted(b_last, np.arange(len(b)))
    tokens = np.empty(len(a) + len(b), np.int64)
    a_place = np.arange(len(a)) + np.concatenate(([0], b_last + 1))[a_group]
    b_place = np.arange(len(b)) + (a_last + 1)[b_group]
    tokens[a_place], tokens[b_place] = a, b + 2 * len(a_sizes)
    tokens[a_place[a_last]] += len(a_sizes)
    tokens[b_place[b_last]] += len(b_sizes)
    turns = np.split(tokens, (a_last + b_last + 2)[REMEMBERED_WINDOWS - 1 :: REMEMBERED_WINDOWS])
    groups = "".join(["".join(written[turn].tolist()) for turn in turns])
    return groups[:-1], a[a_last] * len(b_sizes) + b[b_last]


def _align(a_path: str, b_path: str):
    """Align the tokens of the text column, which comes last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_model, a_bytes = byte_tokenizer(a_path)
        b_model, b_bytes = piece_tokenizer(b_path)
        a_sizes, b_sizes = (np.array([len(t) for t in table]) for table in (a_bytes, b_bytes))
        written = _written_ids(len(a_bytes), len(b_bytes))

        def aligned(text: str | None, a: list[int], b: list[int]):
            """Token counts, groups, and codes of the linked pairs."""
            spaced_text = b" " + text.encode() if text else None
            if not text or any(b"".join(map(table.__getitem__, ids)) != spaced_text for table, ids in ((a_bytes, a), (b_bytes, b))):
                return 0, 0, "", np.array([], np.int64)
            return len(a), len(b), *align_tokens(np.array(a), np.array(b), a_sizes, b_sizes, written)

        def rows_of(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            texts, at = batch.column(batch.num_columns - 1).to_pylist(), 0
            while at < len(texts):
                stop, size = at + 1, len(texts[at] or "")
                while stop < len(texts) and size + len(texts[stop] or "") <= CHUNK_CHARACTERS:
                    size += len(texts[stop] or "")
                    stop += 1
                chunk = texts[at:stop]
                pieces = b_model.encode([t or "" for t in chunk], num_threads=1)
                rows = [aligned(t, a_model.encode_ordinary(" " + t) if t else [], b) for t, b in zip(chunk, pieces)]
                pairs = [np.unique(r[3], return_counts=True) for r in rows]
                links = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([p[i] for p in pairs])) for i in (0, 1)], ["pair", "n"]
                )
                ends = np.concatenate(([0], np.cumsum([len(p[0]) for p in pairs]))).astype(np.int32)
                n_groups = [len(r[3]) for r in rows]
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, stop - at).columns[:-1], pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows]),
                     pa.array(n_groups), pa.array([r[2] for r in rows], pa.string()), pa.ListArray.from_arrays(ends, links)],
                    [*batch.schema.names[:-1], "n_a", "n_b", "n_groups", "groups", "links"],
                )
                at = stop

        return chain.from_iterable(map(rows_of, batches))

    return run


def aligned_tokens(
    docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row a document: ``id, n_a, n_b, n_groups, groups, links``.

    A is the byte-level tokenizer and B the piece tokenizer in ``tokenizer_dir`` (by
    default the folder that ``TOKENIZER_DIR`` names); both read the text after a space.
    ``groups`` is ``a1,a2|b1;a3|b2,b3``: the ids between two bytes where tokens of both
    end.  ``links`` counts the id pairs whose tokens end together; ``pair`` is A's id
    times B's vocabulary size plus B's id.

    * Null and empty texts have no tokens, and neither have texts that a tokenizer
      doesn't give back as they are: counts of 0, empty groups and no links.
    * Repeated rows are aligned each; other columns are left out, whatever their names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        _align(*paths), f"id {id_type}, {ALIGNED_COLUMNS}"
    )


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair, count, best``: links of each id pair in the corpus, and whether no other pair
    with the same B id has more."""
    counts = aligned.select(F.explode("links").alias("l")).groupBy("l.pair").agg(F.sum("l.n").alias("count"))
    b = F.col("pair") % b_size
    highest = counts.groupBy(b.alias("b")).agg(F.max("count").alias("highest"))
    return counts.withColumn("b", b).join(highest, "b").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")
    )


def link_strength(aligned: DataFrame, b_size: int) -> DataFrame:
    """The rows of a stored table of aligned documents, plus ``n_links``, ``n_best`` (links
    that are the commonest for their B id) and ``count_sum`` (corpus counts, over links)."""
    counts = stored(pair_counts(aligned, b_size), "token-pairs")
    if counts.count() <= PAIRS_TO_SEND:
        counts = F.broadcast(counts)
    rows = aligned.withColumn("_row", F.monotonically_increasing_id())
    sums = (
        rows.select("_row", F.explode("links").alias("l")).select("_row", "l.pair", "l.n")
        .join(counts, "pair")
        .groupBy("_row").agg(
            F.sum("n").alias("n_links"),
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("count")).alias("count_sum"),
        )
    )
    return rows.join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of both tokenizers match in every document, with a digest of the
    matching groups."""
    aligned = aligned_tokens(read_corpus_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    digests = stored(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    b_size = len(piece_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_TOKENIZER))[1])
    return link_strength(digests, b_size).select(
        F.col("id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
