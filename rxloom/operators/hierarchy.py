"""Organisation hierarchy walks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxloom.session import ensure_checkpoint_dir

# Rounds between lineage cuts of the walk around cycles.
CHECKPOINT_EVERY = 4


def _known_links(master: DataFrame, node: str, parent: str) -> DataFrame:
    """(``id``, ``to``): the parent links whose parent is in ``master`` itself."""
    known = master.select(F.col(node).alias("to"))
    return master.select(F.col(node).alias("id"), F.col(parent).alias("to")).join(known, "to", "left_semi").select("id", "to")


def ultimate_parent(master: DataFrame, node: str = "tps_entity_id", parent: str = "parent_org_id") -> DataFrame:
    """Follow parent links from every organisation to its top organisation.

    A step is taken while the parent is non-NULL, present in ``master`` and not
    yet on the path.  Each round doubles the length of the links, so a chain of a
    thousand organisations takes about ten rounds.  A round that brings nobody to
    a top leaves only paths into cycles, which are walked step by step.  Returns
    (node, ultimate_parent_id, depth, cycle).
    """
    ensure_checkpoint_dir(master.sparkSession)
    links = _known_links(master, node, parent)
    state = master.select(F.col(node).alias("id")).join(links, "id", "left").select(
        "id", F.coalesce("to", "id").alias("at"), F.col("to").isNotNull().cast("int").alias("depth"), F.col("to").isNull().alias("top"))
    walking = None
    while (left := state.where(~F.col("top")).count()) and left != walking:
        walking = left
        reached = state.select(F.col("id").alias("at"), F.col("at").alias("_at"), F.col("depth").alias("_depth"), F.col("top").alias("_top"))
        state = state.join(reached, "at").select("id", F.col("_at").alias("at"), (F.col("depth") + F.col("_depth")).alias("depth"),
                                                 F.col("_top").alias("top")).checkpoint()
    found = state.where("top").select("id", F.col("at").alias("ultimate_parent_id"), "depth", F.lit(0).alias("cycle"))
    if left:
        found = found.unionByName(_walk(state.where(~F.col("top")).select("id"), links))
    return found.select(F.col("id").alias(node), "ultimate_parent_id", "depth", "cycle")


def _walk(starts: DataFrame, links: DataFrame) -> DataFrame:
    """Follow links from each ``id`` until the next one is on its path already; all of them lead into cycles."""
    state = starts.select("id", F.col("id").alias("at"), F.array("id").alias("path"))
    done, rounds = None, 0
    while True:
        step = state.join(links.select(F.col("id").alias("at"), "to"), "at")
        closed = F.array_contains("path", F.col("to"))
        ended = step.where(closed).select("id", F.col("at").alias("ultimate_parent_id"), (F.size("path") - 1).alias("depth"),
                                          F.lit(1).alias("cycle"))
        done = ended if done is None else done.unionByName(ended)
        state = step.where(~closed).select("id", F.col("to").alias("at"), F.concat("path", F.array("to")).alias("path"))
        rounds += 1
        if rounds % CHECKPOINT_EVERY == 0:
            state, done = state.checkpoint(), done.checkpoint()
        if state.isEmpty():
            return done


def ancestors(master: DataFrame, node: str = "tps_entity_id", parent: str = "parent_org_id") -> DataFrame:
    """Every (``id``, ``ancestor``) where following parent links from ``id`` leads to ``ancestor``, itself included.

    Links to parents missing from ``master`` end a path; in a cycle every member
    is an ancestor of every other.  Each round doubles the length of the links, so
    a chain of a thousand organisations takes ten rounds, one more to see its end.
    """
    ensure_checkpoint_dir(master.sparkSession)
    links = _known_links(master, node, parent)
    pairs = master.select(F.col(node).alias("id"), F.col(node).alias("ancestor"))
    size = 0
    while (grown := pairs.count()) > size:
        size = grown
        further = links.join(pairs.withColumnRenamed("id", "to"), "to").select("id", "ancestor")
        pairs = pairs.union(further).distinct().checkpoint()
        onwards = links.select(F.col("id").alias("to"), F.col("to").alias("end"))
        links = links.join(onwards, "to").select("id", F.col("end").alias("to")).checkpoint()
    return pairs
