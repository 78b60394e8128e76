"""Ask the whole corpus about hashes: chunks of documents put questions, and parts of the hash range answer them.

The texts are stored once in chunks of bounded size, in a table bucketed by
chunk. A chunk sends its distinct keys, sorted and cut by hash range; each
range is answered by one task that sees the keys of all chunks; the answers
come back to the chunk in the order of its keys. Only keys and answers are
shuffled, and a key that fills the corpus is sent once by each chunk. Ranges
without keys are not sent, so a chunk sends at most one row more than it has
keys, however many ranges there are.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import materialise, shuffle_width
from marquee.session import work_path

MOST_BUCKETS = 100_000
QUESTIONS = "chunk bigint, part int, keys binary, extra binary"
ANSWERS = "chunk bigint, part int, answers binary"


class Chunks:
    """Documents (``row_key``, ``text`` and any other columns) stored by chunk."""

    def __init__(self, documents: DataFrame, chunk_bytes: int = 12 << 20, keys_per_part: int = 4 << 20) -> None:
        spark = documents.sparkSession
        size = documents.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count(F.lit(1))).first()
        chunks = max(1, math.ceil(size[0] / chunk_bytes), math.ceil(size[1] / 100_000))
        buckets = min(MOST_BUCKETS, math.ceil(chunks / 2))
        self.parts = max(shuffle_width(documents), math.ceil(size[0] / 6 / keys_per_part))
        name = f"chunks_{uuid.uuid4().hex}"
        (documents.withColumn("chunk", F.pmod(F.xxhash64("row_key"), F.lit(chunks))).repartition(buckets, "chunk")
         .write.bucketBy(buckets, "chunk").option("path", work_path(spark, "chunks")).option("compression", "zstd").saveAsTable(name))
        self.rows = spark.table(name)
        # The frame knows its files and buckets by now; without its name in the catalogue nothing is left behind there.
        spark.sql(f"DROP TABLE {name}")

    def ask(self, question: Callable[[pa.Table, list[bytes]], tuple[np.ndarray, np.ndarray | Callable[[np.ndarray], list[bytes]]]],
            earlier: DataFrame | None = None) -> DataFrame:
        """The questions of all chunks. ``question`` gets a chunk and the answers to earlier questions, and gives
        sorted distinct keys with one extra number each, or with a function that packs what belongs to the keys, cut
        before the given places."""
        parts = self.parts
        edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

        def cut(chunk: pa.Table, answers: list[bytes]) -> pa.Table:
            keys, extra = question(chunk, answers)
            at = np.searchsorted(keys, edges)
            packed = extra(at) if callable(extra) else [e.tobytes() for e in np.split(extra, at)]
            number = chunk["chunk"][0].as_py()
            # One range is always asked, so that a chunk without keys gets its answers too.
            slices = [(i, k, e) for i, (k, e) in enumerate(zip(np.split(keys, at), packed, strict=True)) if len(k) or i == number % parts]
            return pa.table({"chunk": pa.array([number] * len(slices), pa.int64()), "part": pa.array([i for i, *_ in slices], pa.int32()),
                             "keys": [k.tobytes() for _, k, _ in slices], "extra": [e for *_, e in slices]})

        return self.use(cut, QUESTIONS, earlier)

    def use(self, function: Callable[[pa.Table, list[bytes]], pa.Table], schema: str, answers: DataFrame | None = None) -> DataFrame:
        """Apply ``function`` to each chunk together with its answers, one for each question, in order of asking."""
        rows = self.rows.groupBy("chunk")
        if answers is None:
            return rows.applyInArrow(lambda chunk: function(chunk, []), schema)

        def with_answers(chunk: pa.Table, found: pa.Table) -> pa.Table:
            ordered = found.sort_by([("asked", "ascending"), ("part", "ascending")])
            joined: dict[int, list[bytes]] = {}
            for asked, answer in zip(ordered["asked"].to_pylist(), ordered["answers"].to_pylist(), strict=True):
                joined.setdefault(asked, []).append(answer)
            return function(chunk, [joined[a] for a in sorted(joined)])

        return rows.cogroup(answers.groupBy("chunk")).applyInArrow(with_answers, schema)


def answer(questions: DataFrame, reply: Callable[[list[bytes], list[bytes]], Iterator[tuple[int | None, bytes]]], asked: int) -> DataFrame:
    """Answer each part of the hash range by one call of ``reply``, which gets the keys and extra numbers of all
    chunks and gives (place of the chunk in these lists, answer); a place of None leaves a note without a chunk."""

    def part(table: pa.Table) -> pa.Table:
        chunks = table["chunk"].to_pylist()
        places, answers = zip(*reply(table["keys"].to_pylist(), table["extra"].to_pylist()), strict=True)
        return pa.table({"chunk": pa.array([None if i is None else chunks[i] for i in places], pa.int64()),
                         "part": pa.array([table["part"][0].as_py()] * len(places), pa.int32()), "answers": pa.array(answers, pa.binary())})

    return materialise(questions.groupBy("part").applyInArrow(part, ANSWERS).withColumn("asked", F.lit(asked)), "answers")
