"""How many players are active, how that changes from week to week, and how long players stay.

Activity is first reduced to one row per player and day (or week), so repeated
events and very active players weigh little. Players are then counted by the
dates on which they start and stop to count as active: a player active on a day
counts for the following 1, 7 or 30 days, and overlapping stretches are joined.
Running totals of these changes give the rolling counts, and no row is copied for
each day that it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions.columns import normalized_country, week_start

#: Days, the date itself included, in which a player counts after being active.
ROLLING_DAYS = {"dau": 1, "wau": 7, "mau": 30}
#: A player not seen for so many days at the end of the data is taken to have left.
LOST_AFTER_DAYS = 14


def _with_neighbours(days: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct (device_id, day) with the player's active days before and after it and the country."""
    in_order = Window.partitionBy("device_id").orderBy("day")
    days = days.distinct().withColumn("before", F.lag("day").over(in_order)).withColumn("after", F.lead("day").over(in_order))
    joined = days.join(devices.select("device_id", "country"), "device_id", "left")
    return joined.withColumn("country", normalized_country("country"))


def _present(*rows: Column) -> Column:
    return F.explode(F.filter(F.array(*rows), lambda r: r.isNotNull()))


def active_players_daily(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Players active on a date, in the 7 days and in the 30 days up to it, per country.

    A player is active on every ``server_date`` with a row of any event name.
    Every date with a player active in its last 30 days has a row, up to the
    latest date in the log. ``stickiness`` is the share of the monthly players
    active on the date itself.
    """
    until = events.select(F.max("server_date")).scalar()
    days = _with_neighbours(events.select("device_id", F.col("server_date").alias("day")), devices)
    changes = []
    for name, length in ROLLING_DAYS.items():
        begins = F.col("before").isNull() | (F.datediff("day", "before") > length)
        ends = F.col("after").isNull() | (F.datediff("after", "day") > length)
        changes.append(F.when(begins, F.struct(F.col("day").alias("date"), F.lit(name).alias("count"), F.lit(1).alias("by"))))
        changes.append(F.when(ends, F.struct(F.date_add("day", length).alias("date"), F.lit(name).alias("count"), F.lit(-1).alias("by"))))
    per_date = days.select("country", _present(*changes).alias("c")).groupBy("country", "c.date").agg(
        *[F.sum(F.when(F.col("c.count") == name, F.col("c.by")).otherwise(0)).alias(name) for name in ROLLING_DAYS]
    )
    so_far = Window.partitionBy("country").orderBy("date")
    totals = per_date.select(
        "country", "date", F.lead("date").over(so_far).alias("next"), *[F.sum(n).over(so_far).alias(n) for n in ROLLING_DAYS]
    )
    # Counts stay the same until the next change.
    last = F.least(F.date_sub("next", 1), until)
    dates = F.explode(F.sequence("date", last)).alias("activity_date")
    return totals.where((F.col("mau") > 0) & (F.col("date") <= until)).select(
        dates, "country", *ROLLING_DAYS, (F.col("dau") / F.col("mau")).alias("stickiness")
    )


def player_flow_weekly(events: DataFrame, devices: DataFrame) -> DataFrame:
    """New, retained, returned and lapsed players of each week (from Monday) and country.

    Active players are new in their first week, retained if active in the week
    before and returned otherwise. Players active in the week before but not in
    this one have lapsed. Weeks run up to that of the latest date in the log.
    """
    until = events.select(F.max(week_start("server_date"))).scalar()
    weeks = _with_neighbours(events.select("device_id", week_start("server_date").alias("day")), devices)
    next_week = F.date_add("day", 7)
    state = F.when(F.col("before").isNull(), "new").when(F.datediff("day", "before") == 7, "retained").otherwise("returned")
    lapses = F.col("after").isNull() | (F.col("after") > next_week)
    rows = weeks.select(
        "country",
        _present(
            F.struct(F.col("day").alias("week_start"), state.alias("state")),
            F.when(lapses, F.struct(next_week.alias("week_start"), F.lit("lapsed").alias("state"))),
        ).alias("r"),
    )
    counted = [F.count_if(F.col("r.state") == s).alias(f"{s}_players") for s in ("new", "retained", "returned", "lapsed")]
    return rows.where(F.col("r.week_start") <= until).groupBy("r.week_start", "country").agg(
        F.count_if(F.col("r.state") != "lapsed").alias("active_players"), *counted
    )


def player_survival_weekly(devices: DataFrame, lost_after: int = LOST_AFTER_DAYS) -> DataFrame:
    """Share of players still playing on each day after install, per install week and country.

    Players count only for days that they could have reached, so young cohorts
    don't lower the curve. The horizon is ``lost_after`` days before the latest
    active day of all players: who was last active by then has left, and who was
    seen later is still playing at the horizon. ``surviving`` is the product of the
    shares that stayed, over all days so far.
    """
    later = F.filter(F.coalesce("dates", F.array().cast("array<date>")), lambda d: d > F.col("first_date"))
    players = devices.select(
        "first_date", normalized_country().alias("country"), F.coalesce(F.array_max(later), "first_date").alias("last")
    )
    horizon = F.date_sub(players.select(F.max("last")).scalar(), lost_after)
    seen = players.withColumn("horizon", horizon).where("first_date <= horizon")
    last_day = F.datediff(F.least("last", "horizon"), "first_date").alias("until")
    leaving = seen.groupBy(week_start("first_date").alias("week_start"), "country", last_day).agg(
        F.count("*").alias("players"), F.count_if(F.col("last") <= F.col("horizon")).alias("left")
    )
    cohort = Window.partitionBy("week_start", "country")
    from_here = cohort.orderBy(F.desc("until"))
    points = leaving.withColumn("at_risk", F.sum("players").over(from_here)).withColumn(
        "from", F.coalesce(F.lag("until").over(cohort.orderBy("until")) + 1, F.lit(0))
    )
    days = points.select("week_start", "country", "until", "left", "at_risk", F.explode(F.sequence("from", "until")).alias("day"))
    days = days.withColumn("lost", F.when(F.col("day") == F.col("until"), F.col("left")).otherwise(0).cast("long"))
    stayed = F.product(1 - F.col("lost") / F.col("at_risk")).over(cohort.orderBy("day"))
    return days.select("week_start", "country", "day", "at_risk", "lost", stayed.alias("surviving"))
