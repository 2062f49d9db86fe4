"""Deal documents to shards of equal row counts, keeping linked documents together.

Balanced label propagation: every document starts in a shard of its own choosing, and documents with
the same link move, pass after pass, to the shard where most of their neighbours are, as far as quotas
allow. All documents of one link in one shard behave alike, so a pass works on their number only: a link
has at most one row per shard however many documents share it.

Documents without neighbours come last and fill the shards up to equal counts. Only DataFrame functions are used.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.llm.frames import saved

SHARDS = 24
MOST_PASSES = 40
NO_SHARD = -1
BUCKETS = 1 << 12
OVERHEAD_BYTES = 8


def _chance(*columns: Column | str) -> Column:
    """A number from 0 to 1 that depends on the columns alone."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def _listed(values: list[bool] | list[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})")


def equal_shares(rows: int, shards: int) -> list[int]:
    """Row counts at most one apart."""
    return [rows // shards + (shard < rows % shards) for shard in range(shards)]


def move_quotas(wanted: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], float]:
    """How many of the documents that want to go from one shard to another may do so.

    Moves both ways between two shards cancel out; beyond them a shard takes in what it has room for.
    """
    swaps = {(a, b): min(n, wanted.get((b, a), 0)) for (a, b), n in wanted.items()}
    rest = [sum(n - swaps[a, b] for (a, b), n in wanted.items() if b == shard) for shard in range(len(room))]
    share = [min(1.0, max(free, 0) / left) if left else 0.0 for free, left in zip(room, rest)]
    return {(a, b): swaps[a, b] + (n - swaps[a, b]) * share[b] for (a, b), n in wanted.items()}


def propagate(groups: DataFrame, capacity: list[int]) -> DataFrame:
    """Move the documents of each link together: (link, shard, n) to (link, shard, n), shards near ``capacity``.

    A link's documents want to go to the shard that holds most of them; ties are broken by a hash. Every other pass
    looks only at shards with room. Then documents also leave full shards that their neighbours cannot enter,
    unless they make up most of such a shard themselves. Where a quota admits only some, small groups of documents move
    or stay as a whole and large ones move in part. It ends once two passes in a row move fewer than one in a thousand.
    """
    shards, idle = len(capacity), 0
    for step in range(MOST_PASSES):
        load = {r.shard: r.n for r in groups.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        room = [most - load.get(shard, 0) for shard, most in enumerate(capacity)]
        weight = F.struct("n", F.xxhash64("link", "shard").alias("tie"), "shard")
        is_open = F.get(_listed([free > 0 or step % 2 == 0 for free in room]), F.col("shard"))
        shut_out = ~is_open & (F.col("n") * 2 <= F.get(_listed(capacity), F.col("shard")))
        leaves = (F.col("shard") != F.col("goal.shard")) & ((weight < F.col("goal")) | shut_out)
        goals = groups.groupBy("link").agg(F.max(F.when(is_open, weight)).alias("goal"))
        wishes = saved(groups.join(goals, "link").select(
            "link", "shard", "n", F.when(leaves, F.col("goal.shard")).alias("to")), "shard-wishes")
        wanted = {(r.shard, r.to): r.n for r in wishes.where("to is not null").groupBy("shard", "to").agg(
            F.sum("n").alias("n")).collect()}
        quotas = move_quotas(wanted, room)
        idle = idle + 1 if sum(quotas.values()) * 1000 <= sum(load.values()) else 0
        if idle == 2:
            break
        cells = [(a, b) for a in range(shards) for b in range(shards)]
        cell = F.col("shard") * shards + F.col("to")
        quota, wish = (F.get(_listed([round(of.get(c, 0)) for c in cells]), cell) for of in (quotas, wanted))
        part = quota / wish
        luck = _chance("link", "shard", F.lit(step))
        moved = (F.when(F.col("to").isNull(), 0).when(F.col("n") * 8 > quota, F.floor(F.col("n") * part + luck))
                 .when(luck < part, F.col("n")).otherwise(0).cast("long"))
        groups = saved(wishes.withColumn("moved", moved).select("link", F.inline(F.array(
            F.struct("shard", (F.col("n") - F.col("moved")).alias("n")),
            F.struct(F.coalesce("to", "shard").alias("shard"), F.col("moved").alias("n")))))
            .where("n > 0").groupBy("link", "shard").agg(F.sum("n").alias("n")), "shard-groups")
    return groups


def numbered(rows: DataFrame, group: Column, name: str) -> DataFrame:
    """Add gapless numbers from 0 within each of a few groups, so that no group meets in one task.

    Rows are numbered inside hashed buckets, after the rows of the buckets before theirs. The rows of
    links that are ``split`` over several shards come last.
    """
    bucket = F.pmod(F.xxhash64("link", "id"), F.lit(BUCKETS)) + F.when(F.col("split"), BUCKETS).otherwise(0)
    dealt = rows.withColumns({"_group": group, "_bucket": bucket})
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_group", "_bucket").count().select(
        "_group", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy("_group", "_bucket").orderBy("link", "id")) - 1
    return (dealt.withColumn("_inside", inside).join(F.broadcast(offsets), ["_group", "_bucket"])
            .withColumn(name, F.col("_offset") + F.col("_inside")).drop("_group", "_bucket", "_offset", "_inside"))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", link: Column | None = None,
                  shards: int = SHARDS) -> DataFrame:
    """(``id_col``, size, text_crc32, shard, slot) for every row, shards 0 to ``shards`` - 1.

    The shards' row counts differ by one at most; ``slot`` numbers a shard's rows from 0. Rows with equal ``link``
    (default: the text) are linked, and stay together unless they are more than a shard holds or no room is left.
    ``size`` is the text's length in UTF-8 bytes plus a constant per row. A null text has no bytes;
    null links are equal to each other. Repeated rows are dealt one by one. Other columns are ignored.
    """
    text = F.col(text_col)
    rows = saved(docs.select(
        F.col(id_col).alias("id"), (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(text if link is None else link).alias("link")), "shard-rows")
    capacity = equal_shares(rows.count(), shards)
    first = F.pmod(F.xxhash64("id", "link"), F.lit(shards)).cast("int").alias("shard")
    tally = rows.groupBy("link", first).agg(F.count("*").alias("n"))
    linked = tally.withColumn("all", F.sum("n").over(Window.partitionBy("link"))).where(F.col("all") > 1).drop("all")
    groups = propagate(saved(linked, "shard-groups"), capacity)

    # Each link's documents are spread over its shards in the proportion found; nearly always there is one.
    so_far = lambda places, i: F.aggregate(F.slice(places, 1, i + 1), F.lit(0).cast("long"), lambda n, p: n + p["n"])
    places = groups.groupBy("link").agg(F.array_sort(F.collect_list(F.struct("shard", "n"))).alias("places"))
    spot = F.floor(_chance("id", F.lit("place")) * so_far(F.col("places"), F.size("places")))
    chosen = F.filter("places", lambda place, i: so_far(F.col("places"), i) > spot)[0]["shard"]
    chosen_first = rows.join(places, "link", "left").withColumns({
        "shard": F.coalesce(chosen, F.lit(NO_SHARD)), "split": F.coalesce(F.size("places") > 1, F.lit(False))}).drop("places")
    placed = saved(numbered(chosen_first, F.col("shard"), "slot"), "shard-places")

    # What a shard holds beyond its share, and all documents without neighbours, fill the room that is left.
    stays = (F.col("shard") != NO_SHARD) & (F.col("slot") < F.get(_listed(capacity), F.col("shard")))
    kept = {r.shard: r["count"] for r in placed.where(stays).groupBy("shard").count().collect()}
    taken = [kept.get(shard, 0) for shard in range(shards)]
    ends = list(accumulate(most - used for most, used in zip(capacity, taken)))
    free = numbered(placed.where(~F.coalesce(stays, F.lit(False))).drop("shard", "slot"), F.lit(0), "at")
    filled = free.withColumn("shard", F.size(F.filter(_listed(ends), lambda end: end <= F.col("at")))).withColumn(
        "slot", F.col("at") - F.get(_listed([0, *ends]), F.col("shard")) + F.get(_listed(taken), F.col("shard"))).drop("at")
    return placed.where(stays).unionByName(filled).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"))
