"""Fixity audit of replicated web archives with Merkle trees over ranges of offsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.sources.tables import stored

RANGE_BYTES = 1 << 20
FANOUT = 16


def audit_replicas(
    records: DataFrame, range_bytes: int = RANGE_BYTES, fanout: int = FANOUT, expected: DataFrame | None = None
) -> DataFrame:
    """(archive, offset, replica, status, digest, expected) for every record that is not the same everywhere.

    ``records`` has one row for each record of each copy: ``archive``,
    ``replica``, ``offset`` and ``record`` (binary).  Records are hashed, the
    hashes of a range of offsets are hashed in order, and ``fanout`` ranges at a
    time make the next level, up to one root for each copy of an archive.
    Roots are compared first; below, only the children of ranges that differ
    are, so an intact archive costs one comparison and damage is traced to its
    records through a logarithmic number of levels.

    The argument ``expected`` names the copies that there should be, as
    (archive, replica); by default, every replica has every archive.  A copy
    without any record of an archive lacks all of them and has no say in what
    they should be.  An archive that no replica has any more gives one
    ``missing`` row for each copy, without an offset.

    The column ``expected`` is the digest that more than half of the archive's
    remaining copies have.  Against it, a copy's record is ``altered``, ``missing``
    or ``extra``; without such a majority, the record is ``disputed`` in all
    copies that have the archive.  With a single replica there is nothing to compare.
    Repeated rows count once, a NULL record is an empty one, and rows without
    an archive, replica or offset are left out.
    """
    leaves = stored(
        records.where("archive is not null and replica is not null and offset is not null")
        .select("archive", "replica", "offset", F.sha2(F.coalesce("record", F.lit(b"")), 256).alias("digest"))
        .distinct()
    )
    present = leaves.select("archive", "replica").distinct().withColumn("present", F.lit(True))
    if expected is None:
        wanted = present.select("archive").distinct().crossJoin(present.select("replica").distinct())
    else:
        wanted = expected.where("archive is not null and replica is not null").select("archive", "replica").distinct()
    copies = stored(wanted.join(present, ["archive", "replica"], "full").withColumn("present", F.coalesce("present", F.lit(False))))
    expected_copies = copies.groupBy("archive").agg(F.count("*").alias("copies"))
    end = leaves.agg(F.max("offset")).first()[0] or 0
    levels = [stored(_hash_ranges(leaves, F.floor(F.col("offset") / range_bytes), "offset"))]
    while end >= range_bytes * fanout ** (len(levels) - 1):
        levels.append(stored(_hash_ranges(levels[-1], F.floor(F.col("node") / fanout), "node")))
    suspect = _differing(levels[-1], expected_copies)
    for level in reversed(levels[:-1]):
        below = level.withColumn("parent", F.floor(F.col("node") / fanout))
        inside = below.join(suspect.withColumnRenamed("node", "parent"), ["archive", "parent"], "left_semi")
        suspect = stored(_differing(inside, expected_copies))
    damaged = leaves.withColumn("node", F.floor(F.col("offset") / range_bytes)).join(suspect, ["archive", "node"], "left_semi")
    found = _name_damage(damaged, copies)
    if expected is None:
        return found
    lost = copies.join(present.select("archive").distinct(), "archive", "left_anti")
    return found.unionByName(lost.select("archive", "replica", F.lit("missing").alias("status")), allowMissingColumns=True)


def _hash_ranges(parts: DataFrame, node: Column, order: str) -> DataFrame:
    """One hash for each node, of its parts' places and hashes in order."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col(order).alias("at"), "digest")))
    text = F.array_join(F.transform(ordered, lambda p: F.concat_ws(":", p["at"].cast("string"), p["digest"])), ",")
    return (
        parts.withColumn("parent", node)
        .groupBy("archive", "replica", "parent")
        .agg(F.sha2(text, 256).alias("digest"))
        .withColumnRenamed("parent", "node")
    )


def _differing(nodes: DataFrame, expected_copies: DataFrame) -> DataFrame:
    """(archive, node) of the ranges whose hash is not the same in all copies of the archive."""
    compared = nodes.groupBy("archive", "node").agg(F.count("*").alias("found"), F.min("digest").alias("a"), F.max("digest").alias("b"))
    return compared.join(expected_copies, "archive").where("found < copies or a <> b").select("archive", "node")


def _name_damage(records: DataFrame, copies: DataFrame) -> DataFrame:
    """Compare every copy's record at the suspect places with what most copies of the archive have there, a missing record included."""
    place = ["archive", "offset"]
    everywhere = records.select(*place).distinct().join(copies, "archive").join(records.drop("node"), [*place, "replica"], "left")
    votes = everywhere.where("present").groupBy(*place, "digest").agg(F.count("*").alias("votes"))
    best = votes.groupBy(*place).agg(F.max(F.struct("votes", "digest")).alias("best"), F.sum("votes").alias("voters"))
    judged = everywhere.join(best, place)
    agreed = 2 * F.col("best.votes") > F.col("voters")
    expected = F.when(agreed, F.col("best.digest"))
    status = (
        F.when(~F.col("present"), "missing")
        .when(~agreed, "disputed")
        .when(F.col("digest").isNull(), "missing")
        .when(expected.isNull(), "extra")
        .otherwise("altered")
    )
    return judged.where(~agreed | ~F.col("digest").eqNullSafe(expected)).select(
        *place, "replica", status.alias("status"), "digest", expected.alias("expected")
    )
