"""Contiguous shards of near-equal bytes from global prefix sums.

Rows are sorted by text (its hash) and document id.  Each sorted partition
contributes one total; the running sum of these totals places every partition,
and a running sum inside the partition places every row, so each row knows the
bytes and rows before it without any task seeing the whole table.  The order is
then cut at equal byte targets.

Equal texts are neighbours in this order.  A cut that would fall inside a
group of equal texts moves to the nearer end of the group if the group is
smaller than ``slack`` of a shard; larger groups are split.

Null texts count as empty, every row has a size of its text's UTF-8 bytes plus
one, and repeated rows are placed one after another.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagepulse.session import ensure_checkpoint_dir


def _placed(rows: DataFrame) -> DataFrame:
    """Add ``_before`` (bytes) and ``_index`` (rows) before each row in (_group, doc_id) order."""
    ensure_checkpoint_dir(rows.sparkSession)
    # the checkpoint fixes each row's partition, so a lost executor cannot move it
    tagged = rows.orderBy("_group", "doc_id").select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row")).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (tagged.groupBy("_part")
              .agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"),
                   F.min("_row").alias("_first"))
              .select("_part", "_first",
                      F.coalesce(F.sum("_bytes").over(earlier), F.lit(0)).alias("_part_bytes"),
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_part_rows")))
    inside = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition, so the broadcast is bounded by the partition count
    return (tagged.withColumn("_inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(F.broadcast(totals), "_part")
            .withColumn("_before", F.col("_part_bytes") + F.col("_inside"))
            .withColumn("_index", F.col("_part_rows") + F.col("_row") - F.col("_first"))
            .drop("_part", "_row", "_first", "_part_bytes", "_part_rows", "_inside"))


def _cuts(placed: DataFrame, shards: int, slack: float) -> list[int]:
    """Row index at which each shard after the first begins."""
    total = placed.agg(F.sum("size")).first()[0] or 0
    share = lambda position: F.floor(position * shards / F.lit(total))
    end = F.col("_before") + F.col("size")
    # a target lies in one row, so at most shards - 1 rows and groups are fetched
    crossed = (placed.where(share(F.col("_before")) < share(end))
               .select("_group", "_before", "size", "_index", share(F.col("_before")).alias("low"),
                       share(end).alias("high")).collect()) if total else []
    groups = {g._group: g for g in placed.where(F.col("_group").isin([r._group for r in crossed]))
              .groupBy("_group").agg(F.min("_before").alias("start"), F.sum("size").alias("bytes"),
                                     F.min("_index").alias("place"), F.count("*").alias("rows"))
              .collect()} if crossed else {}
    cuts = []
    for row in sorted(crossed, key=lambda r: r._index):
        for k in range(row.low + 1, min(row.high, shards - 1) + 1):
            target, group = k * total / shards, groups[row._group]
            if group.bytes <= slack * total / shards:
                start, size, place, rows = group.start, group.bytes, group.place, group.rows
            else:
                start, size, place, rows = row._before, row["size"], row._index, 1
            cuts.append(place if target - start < size / 2 else place + rows)
    return cuts


def shard_by_bytes(docs: DataFrame, shards: int = 16, slack: float = 0.01) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` (place in the shard) per row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = _placed(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_group")))
    cuts = _cuts(placed, shards, slack)
    shard = sum(((F.col("_index") >= cut).cast("int") for cut in cuts), F.lit(0))
    starts = F.array(*[F.lit(cut).cast("long") for cut in [0, *cuts]])
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("_index") - F.element_at(starts, F.col("shard") + 1)).alias("slot"))
