"""Shards of near-equal size through fixed virtual slots.

Records are hashed by ``doc_id`` into thousands of slots. Only the bytes of each slot are
gathered (as many rows as there are slots, whatever the table's size), and a
small map says which shard holds a slot. Rebalancing edits that map and stores
it as a new version; records of slots that stay are not touched.

Defined results: a NULL text has no bytes; every record counts one byte more
than its text; records with a NULL ``doc_id`` are hashed by their text.
Repeated rows are separate records. An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tables import read, stored
from deskpulse.session import run_dir

SLOTS = 4096
SHARDS = 8


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each virtual slot, and which edit of the map this is."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    @classmethod
    def first(cls, slots: int = SLOTS, shards: int = SHARDS) -> SlotMap:
        return cls(0, shards, tuple(slot % shards for slot in range(slots)))

    def rebalanced(self, slot_bytes: dict[int, int], shards: int | None = None) -> SlotMap:
        """Move slots from fuller shards to the emptiest one while that narrows a gap.

        Each move takes the slot whose size is nearest to half the gap, so few
        slots move and the loop ends when no single move helps any more.
        """
        shards = shards or self.shards
        shard_of = [shard % shards for shard in self.shard_of]
        held: list[dict[int, int]] = [{} for _ in range(shards)]
        for slot, shard in enumerate(shard_of):
            if slot_bytes.get(slot):
                held[shard][slot] = slot_bytes[slot]
        load = [sum(slots.values()) for slots in held]
        closed: set[int] = set()  # shards that no single move can relieve, such as one with a single giant record
        while len(closed) < shards:
            full = max((s for s in range(shards) if s not in closed), key=lambda s: load[s])
            empty = load.index(min(load))
            gap = load[full] - load[empty]
            slot = min((s for s, size in held[full].items() if size < gap),
                       key=lambda s: (abs(2 * held[full][s] - gap), s), default=None)
            if slot is None:
                closed.add(full)
                continue
            size = held[full].pop(slot)
            held[empty][slot] = size
            load[full] -= size
            load[empty] += size
            shard_of[slot] = empty
        return SlotMap(self.version + 1, shards, tuple(shard_of))

    @classmethod
    def latest(cls, spark: SparkSession, path: str) -> SlotMap | None:
        """The last version stored at ``path``, or None if there is none."""
        try:
            stored_maps = spark.read.schema("virtual_slot int, shard int, version int").parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        version = stored_maps.agg(F.max("version")).first()[0]
        rows = stored_maps.where(F.col("version") == version).orderBy("virtual_slot").collect()
        return cls(version, max(row.shard for row in rows) + 1, tuple(row.shard for row in rows))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.version, slot, shard) for slot, shard in enumerate(self.shard_of)],
            "version int, virtual_slot int, shard int")


def hashed_to_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32`` and ``virtual_slot`` of every record."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), text)), F.lit(slots))
        .cast("int").alias("virtual_slot"),
    )


def slot_sizes(records: DataFrame) -> dict[int, int]:
    """Bytes of each slot that holds a record: at most one number for each slot."""
    return {row.virtual_slot: row.bytes for row in
            records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes")).collect()}


def placed(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``shard`` and ``slot``, its place there, gapless from 0.

    Places are numbered inside each virtual slot and shifted by the records of
    the shard's earlier slots, so no task numbers a whole shard.
    """
    mapping = F.broadcast(slot_map.frame(records.sparkSession))  # one row for each slot
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("rows")).join(mapping, "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", "shard",
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("first"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (records.withColumn("place", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), "virtual_slot")
            .withColumn("slot", F.col("first") + F.col("place")).drop("first", "place"))


def balanced_shards(spark: SparkSession, tables_dir: str, map_path: str | None = None) -> DataFrame:
    """Put every document into one of eight shards of near-equal bytes.

    With ``map_path`` the run starts from the slot map stored there last, so most records stay where they are.
    """
    records = stored(hashed_to_slots(read(spark, tables_dir, "documents")), "slotted-records")
    map_path = map_path or f"{run_dir(spark, 'slot-map')}/versions"
    slot_map = (SlotMap.latest(spark, map_path) or SlotMap.first()).rebalanced(slot_sizes(records))
    slot_map.frame(spark).write.mode("append").partitionBy("version").parquet(map_path)
    return placed(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
