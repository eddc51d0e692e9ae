"""Groups of accounts that keep trading wins with each other.

Friends also beat each other now and then. What stands out is a set of players in
which everyone trades wins with several others of the set. That set is found by
peeling: players with too few partners are taken out, which leaves others with too
few, until nobody has to go. What is left falls into groups along its links.

All steps are groupings and joins of links, and no task holds the graph. Matches are
counted for each pair first, so an account with very many matches costs one row for
each opponent.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.ratings import decided_matches
from gamepulse.session import written

WINS_EACH = 2
PARTNERS = 3


def trading_partners(events: DataFrame, wins_each: int = WINS_EACH) -> DataFrame:
    """(player, partner) for players who have each beaten the other ``wins_each`` times; both ways round."""
    low, high = F.least("winner", "loser"), F.greatest("winner", "loser")
    pairs = decided_matches(events).groupBy(low.alias("low"), high.alias("high")).agg(
        F.count_if(F.col("winner") == low).alias("low_wins"), F.count_if(F.col("winner") == high).alias("high_wins")
    ).where(f"low_wins >= {wins_each} AND high_wins >= {wins_each}")
    sides = F.array(F.struct(F.col("low").alias("player"), F.col("high").alias("partner")),
                    F.struct(F.col("high").alias("player"), F.col("low").alias("partner")))
    return pairs.select(F.inline(sides))


def peel(links: DataFrame, partners: int, folder: str) -> DataFrame:
    """The links of the largest set of players who all have ``partners`` partners in it."""
    links = written(links, f"{folder}/links")
    for step in count():
        few = links.groupBy("player").agg(F.count("*").alias("partners")).where(f"partners < {partners}")
        out = written(few.select("player"), f"{folder}/out-{step}")
        if out.isEmpty():
            return links
        left = links.join(out, "player", "left_anti").join(out.withColumnRenamed("player", "partner"), "partner", "left_anti")
        links = written(left.select("player", "partner"), f"{folder}/left-{step}")


def win_trading_groups(events: DataFrame, folder: str, wins_each: int = WINS_EACH, partners: int = PARTNERS) -> DataFrame:
    """(user_id, group_id, partners) of every suspect; a group is named by its least user_id.

    Intermediate tables are written below ``folder``, which must be new.
    """
    links = peel(trading_partners(events, wins_each), partners, folder)
    players = links.groupBy("player").agg(F.count("*").alias("partners"), F.min("partner").alias("least"))
    players = players.select("player", "partners", F.least("player", "least").alias("group_id"), F.lit(True).alias("moved"))
    for step in count():
        players = written(players, f"{folder}/groups-{step}")
        if players.where("moved").isEmpty():
            return players.select(F.col("player").alias("user_id"), "group_id", "partners")
        # Everyone takes the least group of their partners, and then the group which that one's player is in.
        named = players.select(F.col("player").alias("partner"), F.col("group_id").alias("theirs"))
        nearest = links.join(named, "partner").groupBy("player").agg(F.min("theirs").alias("nearest"))
        nearest = players.join(nearest, "player").withColumn("nearest", F.least("nearest", "group_id"))
        ahead = players.select(F.col("player").alias("nearest"), F.col("group_id").alias("next"))
        players = nearest.join(ahead, "nearest").select(
            "player", "partners", F.col("next").alias("group_id"), (F.col("next") != F.col("group_id")).alias("moved")
        )
