"""Exact deduplication over an extendible-hash index kept in shared files.

Texts are equal when identical after lower-casing A to Z. Every document has a
64-bit key. A directory over the leading key bits doubles until no bucket
holds more distinct keys than its capacity; a bucket is thus a range of keys.
The tasks that own the buckets read the texts in them: texts with the same key
form a chain and are told apart by their bytes. Texts with so many copies that
they would load one owner are merged before they are shuffled.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repcube.llm.tables import stored

KEY_BITS = 64
BUCKETS_PER_TASK = 8
# Buckets of fewer distinct keys than this aren't worth splitting.
LEAST_CAPACITY = 1000
# A text is common if it has more than this part of what one task owns.
COMMON_PART = 1 / 20


def normalised(text: str = "text") -> Column:
    """The text with A to Z in lower case and nothing else changed; empty for null."""
    col = F.coalesce(F.col(text), F.lit(""))
    only_ascii = F.octet_length(col) == F.char_length(col)
    return F.when(only_ascii, F.lower(col)).otherwise(F.translate(col, ascii_uppercase, ascii_lowercase))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id, key, body``: every document with its normalised text and that text's key."""
    texts = docs.select("doc_id", normalised().alias("body"))
    return texts.select("doc_id", F.xxhash64("body").alias("key"), "body")


def slot_of(bits: int) -> Column:
    """The directory slot of a key: its ``bits`` leading bits."""
    return F.shiftrightunsigned("key", KEY_BITS - bits)


def directory(keys: DataFrame, capacity: int) -> tuple[int, DataFrame]:
    """The directory's depth in bits, and its table: ``slot, bucket`` for every slot in use.

    ``keys`` has a row for each distinct key. The directory doubles until no
    slot has more than ``capacity`` keys. Slots then share the largest bucket
    that isn't overfull; a bucket is named after its first slot.
    """
    bits = min(KEY_BITS - 1, max(1, keys.count() // capacity).bit_length() + 2)
    slots = keys.groupBy(slot_of(bits).alias("slot")).agg(F.count("*").alias("held"))
    while bits < KEY_BITS - 1 and (slots.agg(F.max("held")).first()[0] or 0) > capacity:
        bits += 1
        slots = keys.groupBy(slot_of(bits).alias("slot")).agg(F.count("*").alias("held"))
    depths = slots.select("*", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    depths = depths.withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)"))
    fitting = depths.groupBy("depth", "bucket").agg(F.sum("held").alias("keys")).where((F.col("keys") <= capacity) | (F.col("depth") == bits))
    # Both sides have a few rows for each bucket, and there are some buckets for each task.
    table = depths.join(F.broadcast(fitting), ["depth", "bucket"]).groupBy("slot").agg(F.min_by("bucket", "depth").alias("bucket"))
    return bits, stored(table, "index-directory")


def build_index(texts: DataFrame, capacity: int | None = None, most_copies: int | None = None) -> DataFrame:
    """The stored index over ``doc_id, key, body``: a row for each document with its bucket and its group.

    Columns: ``bucket, key, doc_id, keep_id`` (largest doc_id with the same
    bytes), ``group_size, text_sha256``. ``capacity`` is the number of distinct
    keys that a bucket can hold, and keys of more than ``most_copies`` rows are
    merged before they reach their owner. By default both follow from the
    number of rows and of shuffle partitions.
    """
    digest = F.sha2(F.encode("body", "UTF-8"), 256).alias("text_sha256")
    entries = stored(texts.select("doc_id", "key", digest), "index-entries")
    keys = stored(entries.groupBy("key").agg(F.count("*").alias("copies")), "index-keys")
    distinct, rows = keys.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits, slots = directory(keys, capacity or max(LEAST_CAPACITY, distinct // (BUCKETS_PER_TASK * tasks)))
    slots = F.broadcast(slots)
    # At most tasks / COMMON_PART keys have that many copies.
    common = F.broadcast(keys.where(F.col("copies") > (most_copies or max(1, int(rows / tasks * COMMON_PART)))).select("key"))

    same = Window.partitionBy("bucket", "key", "body")
    owned = (
        texts.join(common, "key", "left_anti")
        .withColumn("slot", slot_of(bits))
        .join(slots, "slot")
        .repartition("bucket")
        .select("bucket", "key", "doc_id", F.max("doc_id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size"), digest)
    )
    merged = (
        texts.join(common, "key", "left_semi")
        .groupBy("key", "body")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", digest, "keep_id", "group_size")
    )
    copies = (
        entries.join(F.broadcast(merged), ["key", "text_sha256"])
        .withColumn("slot", slot_of(bits))
        .join(slots, "slot")
        .select(owned.columns)
    )
    return stored(owned.unionByName(copies), "index-buckets")


def exact_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest doc_id stays; rows that repeat a
    document stay or go together and count once each. Null and empty texts are
    equal to each other. An empty table gives an empty result; columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    kept = (F.col("keep_id") == F.col("doc_id")).alias("kept")
    return build_index(keyed(docs)).select("doc_id", "keep_id", "group_size", kept, "text_sha256")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, columns unchanged; a row that repeats it stays too."""
    dropped = stored(exact_groups(docs).where("not kept").select(F.col("doc_id").alias("_doc_id")), "exact-copies")
    return docs.join(dropped, docs["doc_id"] == dropped["_doc_id"], "left_anti")
