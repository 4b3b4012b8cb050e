"""Firms that go on under a new identifier, found by their names.

Names are compared, not firms: many firms may share a name. The pieces of a name are dealt to more parts than
two similar names have pieces in one only, so that at least one part is the same in both: names that have none in
common are never compared. A name then carries, for each year, no more than two of its firms: one tells the
successor, and two tell that there is a tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

PIECE = 3
MARKS = 4


def plain_name(name: Column) -> Column:
    """A name in lower case with single spaces for all that is neither letter nor digit, and one at either
    end. Accents stay."""
    words = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    return F.concat(F.lit(" "), words, F.lit(" "))


def name_pieces(names: DataFrame) -> DataFrame:
    """The distinct values of ``names.name``, of three characters at least, with their different ``pieces`` of
    three characters, each as one number. Every piece sets one of the 256 bits in ``marks``."""
    letters = F.transform(F.sequence(F.lit(1), F.length("name")),
                          lambda i: F.ascii(F.col("name").substr(i, F.lit(1))).cast("long"))
    pieces = F.array_sort(F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size("letters") - PIECE),
        lambda i: (F.get("letters", i) * 2 ** 21 + F.get("letters", i + 1)) * 2 ** 21 + F.get("letters", i + 2))))

    one = F.lit(1).cast("long")

    def mark(piece: Column) -> Column:
        return F.pmod(F.xxhash64(piece), F.lit(64 * MARKS)).cast("int")

    def marks(word: int) -> Column:
        return F.aggregate(F.filter("pieces", lambda x: F.floor(mark(x) / 64) == word), F.lit(0).cast("long"),
                           lambda bits, x: bits.bitwiseOR(F.call_function("shiftleft", one, mark(x) % 64)))

    return (names.select("name").distinct().withColumn("letters", letters).select("name", pieces.alias("pieces"))
            .select("*", F.struct(*(marks(i).alias(f"_{i}") for i in range(MARKS))).alias("marks")))


def name_parts(rows: DataFrame, pieces: str, least: float) -> DataFrame:
    """Each row once for every ``part`` of its ``pieces``. The number of parts, ``ways``, follows from the sizes of
    both names, so a name is split in each way that a similar one may ask for."""
    ways = F.sequence(*(F.floor(F.size(pieces) * differ + 1e-6).cast("int") + 1
                        for differ in (1 - least, (1 - least) / least)))
    return rows.withColumn("ways", F.explode(ways)).withColumn("part", F.explode(F.transform(
        F.sequence(F.lit(1), F.col("ways")),
        lambda i: F.xxhash64(i, F.filter(pieces, lambda x: F.pmod(F.xxhash64(x), F.col("ways")) == i - 1)))))


def similar_names(here: DataFrame, there: DataFrame, least: float, apart: Column) -> DataFrame:
    """Rows of ``here`` and ``there`` for which ``apart`` holds, with the ``similarity`` of their names: the share of
    different pieces that both have among those of either. All pairs that reach ``least`` are among them, some
    several times, and a few others. Both have the columns of ``name_pieces``; the name is that of ``here``.

    The marks show most pieces that a name has and the other lacks, so few pairs have their pieces compared."""
    there = there.drop("name").withColumnsRenamed({"pieces": "other_pieces", "marks": "other_marks"})
    size, other_size = F.size("pieces"), F.size("other_pieces")
    lacking = sum(F.bit_count(F.col(f"marks._{i}").bitwiseAND(F.bitwise_not(F.col(f"other_marks._{i}"))))
                  for i in range(MARKS))
    both = F.size(F.array_intersect("pieces", "other_pieces"))
    ways = F.floor((size + other_size) * ((1 - least) / (1 + least)) + 1e-6) + 1
    return (name_parts(here, "pieces", least).join(name_parts(there, "other_pieces", least), ["ways", "part"])
            .where(apart & (F.col("ways") == ways)
                   & (lacking <= size - (size + other_size) * (least / (1 + least)) + 1e-6))
            .withColumn("similarity", both / (size + other_size - both))
            .drop("ways", "part", "pieces", "marks", "other_pieces", "other_marks"))


def _only_best(rows: DataFrame, *key: str) -> DataFrame:
    """The greatest similarity of each key, with the first and last firm that has it."""
    return (rows.groupBy(*key, "similarity").agg(F.min("low").alias("low"), F.max("high").alias("high"))
            .groupBy(*key).agg(F.max(F.struct("similarity", "low", "high")).alias("best")).select(*key, "best.*"))


def successions(records: DataFrame, entity: str = "gvkey", period: str = "fyear", name: str = "conm",
                least: float = 0.8, longest_chain: int = 1024) -> DataFrame:
    """One row per firm with its ``predecessor``, their ``similarity``, and the first firm of its chain
    (``first_<entity>``, possibly itself).

    One firm may follow another if its first period comes after the other's last and their most similar
    names reach ``least``. It succeeds the other if each is the most similar such firm to the other; a
    tie on either side gives no succession. Spaces around identifiers, case and punctuation don't
    matter; rows without an identifier are left out, and so are names without letters and digits."""
    named = materialize(records.where(F.col(entity).isNotNull()).select(
        F.trim(entity).alias("firm"), F.col(period).alias("period"), plain_name(F.col(name)).alias("name"))
        .groupBy("firm", "name").agg(F.min("period").alias("first"), F.max("period").alias("last")), "firm_names")
    firms = materialize(named.groupBy("firm").agg(F.min("first").alias("first"), F.max("last").alias("last"))
                        .withColumn("number", F.monotonically_increasing_id()), "firms")
    held = materialize(named.where(F.length("name") >= PIECE).select("firm", "name").join(firms, "firm")
                       .drop("firm").withColumnRenamed("number", "firm"), "named_firms")
    pieces = materialize(name_pieces(held), "name_pieces")
    earliest, latest = firms.agg(F.min("last"), F.max("first")).first()
    ended, begun = held.where(F.col("last") < latest), held.where(F.col("first") > earliest)

    def best(those: DataFrame, own: str, others: DataFrame, other: str, apart: Column) -> DataFrame:
        """For each of ``those``, the most similar one of ``others`` if there is a single one. ``apart`` compares
        the period ``now`` of the firm with the other's, ``then``."""
        there = others.groupBy("name", F.col(other).alias("then")).agg(
            F.min("firm").alias("low"), F.max("firm").alias("high")).join(pieces, "name")
        here = those.select("name", F.col(own).alias("now")).distinct().join(pieces, "name")
        found = []
        for level in ((1 + least) / 2, least):  # names with a very similar one need no search for others
            found.append(materialize(_only_best(similar_names(here, there, level, apart), "name", "now")
                                     .where(F.col("similarity") >= level), "nearest"))
            here = here.join(found[-1], ["name", "now"], "left_anti")
        return _only_best(those.withColumn("now", F.col(own)).join(found[0].union(found[1]), ["name", "now"]),
                          "firm").where("low = high")

    followers = best(ended, "last", begun, "first", F.col("then") > F.col("now")).select(
        F.col("firm").alias("predecessor"), F.col("low").alias("firm"))
    leaders = best(begun, "first", ended, "last", F.col("then") < F.col("now"))
    links = leaders.select("firm", F.col("low").alias("predecessor"), "similarity").join(
        followers, ["firm", "predecessor"])
    for column in ("firm", "predecessor"):
        links = links.withColumnRenamed(column, "number").join(
            firms.select("number", F.col("firm").alias(column)), "number").drop("number")
    links = materialize(links, "successions")
    # Each round doubles how far back a firm looks.
    chain = links.select("firm", F.col("predecessor").alias("start"))
    for _ in range(longest_chain.bit_length()):
        earlier = chain.select(F.col("firm").alias("start"), F.col("start").alias("earlier"))
        longer = materialize(chain.join(earlier, "start", "left").select(
            "firm", F.coalesce("earlier", "start").alias("start"), F.col("earlier").isNotNull().alias("moved")), "chains")
        chain = longer.select("firm", "start")
        if longer.where("moved").isEmpty():
            break
    return (firms.select("firm").join(links, "firm", "left").join(chain, "firm", "left")
            .select(F.col("firm").alias(entity), "predecessor", "similarity",
                    F.coalesce("start", "firm").alias(f"first_{entity}")))
