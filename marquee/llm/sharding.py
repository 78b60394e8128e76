"""Rendezvous hashing: every record picks the shard that scores highest for its key.

A record's choice depends on its key and the shards alone, so adding a shard
moves only the records that the new one wins. Each record's place in its shard
is counted over slices of the hash range, not in one task per shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import row_key, running_totals


def rendezvous(key: str | Column, weights: Sequence[float]) -> Column:
    """The number of the shard that wins ``key``; shards win in proportion to their weights.

    Shard s scores ``-weight / ln(u)``, u being a hash of key and s between 0
    and 1; of equal scores the lower number wins.
    """
    def score(shard: Column, weight: Column) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-weight / F.ln(u)).alias("score"), (-shard).alias("shard"))

    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])
    return -F.array_max(F.transform(shards, lambda s: score(s["shard"], s["weight"])))["shard"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the record's place in its shard, gapless from 0, to every record.

    Records with a null key go to one shard together, as do repeated keys;
    columns named ``shard`` or ``slot`` are replaced. Places follow a hash of
    the whole record, so that a key with many records is counted by many tasks.
    """
    records = records.drop("shard", "slot")
    hashed = [f.name for f in records.schema if "map<" not in f.dataType.simpleString()]
    named = records.withColumns({"shard": rendezvous(key, weights), "_order": row_key(F.lit("slot"), *hashed), "_one": F.lit(1)})
    return running_totals(named, "shard", "_order", "_one", "slot").drop("_order", "_one")
