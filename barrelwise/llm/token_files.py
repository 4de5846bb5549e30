"""Token-id files: texts as Huffman-coded token ids in document order.

A folder of token files holds two Parquet tables:

- ``code``: the code length in bits of every token id in use.  The canonical code
  follows from the lengths, which come from the id counts of all documents.
- ``blocks``: the ids.  A block is a run of whole documents in ascending ``doc_id``
  order that decodes on its own: coded ids, bit offsets of every 64th id, and the
  number of ids of each document.

Documents with equal ``doc_id`` keep the order in which they were read; those
without one come first.  A null text counts as empty, and every document ends
with the end id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelwise.llm.huffman import STRIDE, Codec, code_lengths
from barrelwise.llm.staging import new_folder, stage
from barrelwise.llm.tokens import encoder, largest_id, read_tokenizer

END_ID = 0
BLOCK_IDS = 1 << 19
#: Ids travel through Python as text: numbers beside nulls would turn into inexact floats.
TOKENS = "row_id long, doc_id string, n_tokens long, ids binary"
BLOCKS = ("part int, block long, first_token long, n_tokens long, doc_ids array<string>, "
          "sizes array<long>, payload binary, marks binary")


def tokenize(docs: DataFrame, spec: str, width: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every text, with the end id, as packed integers of the numpy type ``width``."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.iloc[at:at + 1024]
                ids = [x + end for x in encoder(spec).encode(part["text"].tolist())]
                yield pd.DataFrame({"row_id": part["row_id"], "doc_id": part["doc_id"],
                                    "n_tokens": [len(x) // 4 for x in ids],
                                    "ids": [np.frombuffer(x, "<u4").astype(width).tobytes() for x in ids]})

    rows = docs.select(F.monotonically_increasing_id().alias("row_id"),
                       F.col("doc_id").cast("string").alias("doc_id"), "text")
    return rows.mapInPandas(run, TOKENS)


def count_ids(tokens: DataFrame, width: str) -> DataFrame:
    """How often each id occurs over all documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                found = np.bincount(np.frombuffer(b"".join(batch["ids"].iloc[at:at + 1024]), width))
                if len(found) > len(total):
                    found[:len(total)] += total
                    total = found
                else:
                    total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    counted = tokens.select("ids").mapInPandas(run, "id long, n long")
    return counted.groupBy("id").agg(F.sum("n").alias("n"))


def _coded(batches: Iterator[pd.DataFrame], lengths: np.ndarray, width: str) -> Iterator[pd.DataFrame]:
    """Rows with their ids coded: ``payload`` and ``marks``."""
    codec = Codec(lengths)
    for batch in batches:
        for at in range(0, len(batch), 512):
            part = batch.iloc[at:at + 512]
            payload, marks = codec.encode(np.frombuffer(b"".join(part["ids"]), width),
                                          part["n_tokens"].to_numpy())
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_tokens": part["n_tokens"],
                                "payload": payload, "marks": marks})


def _to_blocks(tokens: DataFrame, lengths: np.ndarray, width: str) -> DataFrame:
    """Code documents and gather them in their order into blocks of at least ``BLOCK_IDS`` ids."""

    def block(part: int, number: int, first: int, rows: list[tuple]) -> pd.DataFrame:
        doc_ids, sizes, payloads, marks = zip(*rows, strict=True)
        begins = np.concatenate([[0], np.cumsum([len(p) for p in payloads])[:-1]]) * 8
        moved = [np.frombuffer(m, "<u4") + np.uint64(b) for m, b in zip(marks, begins, strict=True)]
        return pd.DataFrame({
            "part": [part], "block": [number], "first_token": [first], "n_tokens": [sum(sizes)],
            "doc_ids": [list(doc_ids)],
            "sizes": [[int(s) for s in sizes]], "payload": [b"".join(payloads)],
            "marks": [np.concatenate(moved).astype("<u8").tobytes()]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number, first, held, rows = TaskContext.get().partitionId(), 0, 0, 0, []
        for batch in _coded(batches, lengths, width):
            for row in zip(batch["doc_id"], batch["n_tokens"], batch["payload"], batch["marks"],
                           strict=True):
                rows.append(row)
                held += int(row[1])
                if held >= BLOCK_IDS:
                    yield block(part, number, first, rows)
                    number, first, held, rows = number + 1, first + held, 0, []
        if rows:
            yield block(part, number, first, rows)

    return tokens.mapInPandas(run, BLOCKS)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str,
                      end_id: int = END_ID) -> None:
    """Write the token files of ``docs`` (``doc_id``, ``text``) to a new folder ``path``."""
    spark = docs.sparkSession
    spec = read_tokenizer(tokenizer_path)
    # Two bytes an id halve what is staged and shuffled; larger vocabularies need four.
    width = "<u2" if max(largest_id(spec), end_id) < 1 << 16 else "<u4"
    tokens = stage(tokenize(docs, spec, width, end_id), "token-ids")
    counts = count_ids(tokens, width).toPandas()  # a row for each id in use: at most the vocabulary
    size = int(counts["id"].max()) + 1 if len(counts) else 1
    total = np.zeros(size, np.int64)
    total[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    lengths = code_lengths(total)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(pd.DataFrame({"id": used, "bits": lengths[used].astype(np.int32)}),
                          "id long, bits int").coalesce(1).write.parquet(f"{path}/code")
    # Finding the ranges reads the rows once more, so they are coded after it.
    by = [F.col("doc_id").cast("long"), F.col("row_id")]
    ordered = tokens.repartitionByRange(*by).sortWithinPartitions(*by)
    (_to_blocks(ordered, lengths, width).write
     .option("compression", "none").parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` are packed
    little-endian unsigned 32-bit integers.
    """
    code = spark.read.schema("id long, bits int").parquet(f"{path}/code").toPandas()
    lengths = np.zeros(int(code["id"].max()) + 1 if len(code) else 1, np.uint8)
    lengths[code["id"].to_numpy(np.int64)] = code["bits"].to_numpy()
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(lengths)
        for batch in batches:
            for row in batch.itertuples(index=False):
                sizes = np.asarray(row.sizes, np.int64)
                runs = -(-sizes // STRIDE)
                counts = np.full(int(runs.sum()), STRIDE, np.int64)
                counts[np.cumsum(runs) - 1] = sizes - (runs - 1) * STRIDE
                ids = codec.decode(row.payload, np.frombuffer(row.marks, "<u8"), counts).tobytes()
                ends = np.cumsum(sizes)
                yield pd.DataFrame({
                    "part": row.part, "doc_id": row.doc_ids,
                    "at": row.first_token + ends - sizes, "n_tokens": sizes,
                    "ids": [ids[4 * (e - s):4 * e] for e, s in zip(ends, sizes, strict=True)]})

    # One row for each file, so the running sum is small, and can be broadcast, however long the files are.
    sums = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    read = blocks.mapInPandas(run, "part int, doc_id string, at long, n_tokens long, ids binary")
    return read.join(F.broadcast(bases), "part").select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")


def token_index(docs: DataFrame, tokenizer_path: str, path: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` and report each document as read back from them.

    ``start`` and ``n_tokens`` place a document in the sequence of all ids;
    ``ids_crc32`` is the checksum of its decoded ids.
    """
    path = path or new_folder(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_path)
    return read_token_files(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
