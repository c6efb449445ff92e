"""Grouped counts, rates and summaries of flight rows.

Each report is one hash aggregation: Spark computes partial aggregates on the
map side, so a hot key (a hub airport, the largest carrier) is combined
before the shuffle and never lands whole in one task.  Outputs are small
(one row per year, carrier, airport or route).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlab.functions.columns import any_positive, hour_of_hhmm, rate
from flightlab.schema import CAUSES
from flightlab.session import stored


def _delayed(col: str = "Delayed"):
    return F.col(col) == 1


def sort_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Global ascending sort (a range shuffle), used on small grouped results."""
    return df.orderBy(*cols)


def count_by(df: DataFrame, keys: list[str], out: str = "flights", sort: bool = True) -> DataFrame:
    """Row count per key, ascending by key."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    return sort_rows(counted, keys) if sort else counted


def delay_rate_by(df: DataFrame, key: str, mean_of: str = "ArrDelay", mean_name: str = "mean_arr_delay",
                  with_delayed: bool = True) -> DataFrame:
    """Flights, delayed flights, delay rate and a mean delay per key (null key is a group)."""
    aggs = [F.count(F.lit(1)).alias("flights")]
    if with_delayed:
        aggs.append(F.count_if(_delayed()).alias("delayed"))
    aggs += [rate(F.col("Delayed")).alias("delay_rate"),
             F.avg(F.col(mean_of).cast("double")).alias(mean_name)]
    return df.groupBy(key).agg(*aggs)


def route_traffic(df: DataFrame) -> DataFrame:
    """Flights, mean distance, mean elapsed time and delay rate per (Origin, Dest)."""
    return df.groupBy("Origin", "Dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.col("Distance").cast("double")).alias("mean_distance"),
        F.avg(F.col("ActualElapsedTime").cast("double")).alias("mean_elapsed"),
        rate(F.col("Delayed")).alias("delay_rate"),
    )


def delay_causes_by_year(df: DataFrame) -> DataFrame:
    """Minutes of arrival delay by cause per year, and rows with any cause."""
    names = ["carrier_minutes", "weather_minutes", "nas_minutes", "security_minutes", "late_aircraft_minutes"]
    any_cause = any_positive(CAUSES)
    return df.groupBy("Year").agg(
        F.count(F.lit(1)).alias("flights"),
        *[F.sum(F.col(c).cast("bigint")).alias(n) for c, n in zip(CAUSES, names)],
        F.count_if(any_cause).alias("with_cause"),
    )


def cancellations_by_year(raw: DataFrame) -> DataFrame:
    """Scheduled, cancelled and diverted rows per year, cancellations split by reason code."""
    cancelled = F.col("Cancelled") == 1
    code = F.col("CancellationCode")
    codes = {c: cancelled & (code == c.upper()) for c in ["a", "b", "c", "d"]}
    missing = cancelled & ~F.coalesce(code.isin("A", "B", "C", "D"), F.lit(False))
    return raw.groupBy("Year").agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(cancelled).alias("cancelled"),
        F.count_if(F.col("Diverted") == 1).alias("diverted"),
        *[F.count_if(cond).alias(f"code_{c}") for c, cond in codes.items()],
        F.count_if(missing).alias("code_missing"),
    )


def delay_by_hour(df: DataFrame) -> DataFrame:
    """Delay rate and mean departure delay by scheduled departure hour."""
    hour = hour_of_hhmm("CRSDepTime").alias("hour")
    return df.groupBy(hour).agg(
        F.count(F.lit(1)).alias("flights"),
        rate(F.col("Delayed")).alias("delay_rate"),
        F.avg(F.col("DepDelay").cast("double")).alias("mean_dep_delay"),
    )


def delay_by_day_of_week(df: DataFrame) -> DataFrame:
    """Flights, delay rate and mean arrival delay per day of the week."""
    return df.groupBy("DayOfWeek").agg(
        F.count(F.lit(1)).alias("flights"),
        rate(F.col("Delayed")).alias("delay_rate"),
        F.avg(F.col("ArrDelay").cast("double")).alias("mean_arr_delay"),
    )


def taxi_out_by_origin(df: DataFrame) -> DataFrame:
    """Flights, mean and maximum taxi-out minutes per origin."""
    return df.groupBy("Origin").agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(F.col("TaxiOut").cast("double")).alias("mean_taxi_out"),
        F.max("TaxiOut").alias("max_taxi_out"),
    )


def airport_congestion_by_hour(df: DataFrame) -> DataFrame:
    """Scheduled departures and arrivals per airport and clock hour with mean taxi times; ``peak``
    marks the hours with the airport's most movements.

    Each flight gives a departure at its origin and an arrival at its destination, unless that code is
    null, and both are counted in one aggregation.
    """
    movement = lambda code, time, out, taxi: F.struct(
        F.col(code).alias("airport"), hour_of_hhmm(time).alias("hour"), F.lit(out).alias("out"), F.col(taxi).cast("double").alias("taxi"))
    moves = df.select(F.inline(F.array(movement("Origin", "CRSDepTime", True, "TaxiOut"), movement("Dest", "CRSArrTime", False, "TaxiIn"))))
    busiest = F.max(F.col("departures") + F.col("arrivals")).over(Window.partitionBy("airport"))
    return moves.where("airport is not null").groupBy("airport", "hour").agg(
        F.count_if("out").alias("departures"), F.count_if(~F.col("out")).alias("arrivals"),
        F.avg(F.when(F.col("out"), F.col("taxi"))).alias("mean_taxi_out"),
        F.avg(F.when(~F.col("out"), F.col("taxi"))).alias("mean_taxi_in"),
    ).withColumn("peak", F.col("departures") + F.col("arrivals") == busiest)


def top_by_count(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The k most frequent non-null values of ``key`` with their share of all rows.

    Rows are counted per value first.  The top k come from a top-k
    selection (each task keeps its own k best, then the k best of those);
    the grand total is a scalar subquery over the same counts, so no join
    pairs rows with it.
    """
    counts = stored(df.groupBy(key).agg(F.count(F.lit(1)).alias("flights")), "counts")
    total = counts.agg(F.sum("flights")).scalar()
    order = [F.desc("flights"), F.asc(key)]
    top = counts.filter(F.col(key).isNotNull()).orderBy(*order).limit(k)
    # The ranking window sees only the k selected rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), key, "flights",
                         (F.col("flights") / total).alias("share"))


def approx_distinct_routes(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog counts of distinct routes, origins and carriers (non-null codes)."""
    route = F.when(F.col("Origin").isNotNull() & F.col("Dest").isNotNull(), F.struct("Origin", "Dest"))
    return df.agg(
        F.approx_count_distinct(route, rsd).alias("routes"),
        F.approx_count_distinct("Origin", rsd).alias("origins"),
        F.approx_count_distinct("UniqueCarrier", rsd).alias("carriers"),
    )


def approx_quantiles_by(df: DataFrame, key: str, col: str, probs: dict[str, float],
                        accuracy: int = 10000) -> DataFrame:
    """Per-key row count and approximate quantiles (Greenwald-Khanna sketches).

    The sketches merge on the map side, so a key holding a third of all rows
    costs one bounded sketch per task, not a sort of its rows.
    """
    aggs = [F.count(F.lit(1)).alias("flights")]
    aggs += [F.percentile_approx(col, p, accuracy).alias(name) for name, p in probs.items()]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def on_time_by(df: DataFrame, keys: list[str], late_after: int = 15) -> DataFrame:
    """Flights, on-time flights (arrival delay below ``late_after`` minutes) and the on-time rate per key."""
    on_time = F.col("ArrDelay") < late_after
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(on_time).alias("on_time"),
        rate(on_time.cast("int")).alias("on_time_rate"),
        F.avg(F.col("ArrDelay").cast("double")).alias("mean_arr_delay"),
    )


def top_per_group(df: DataFrame, group: str, keys: list[str], k: int) -> DataFrame:
    """The k most frequent ``keys`` combinations within each ``group`` value (ties by key).

    Rows are counted per (group, keys) first; the ranking window then sees
    one row per combination, not raw rows.
    """
    counts = df.groupBy(group, *keys).agg(F.count(F.lit(1)).alias("flights"))
    order = Window.partitionBy(group).orderBy(F.desc("flights"), *[F.asc(c) for c in keys])
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= k)
    return ranked.select(group, "rank", *keys, "flights")


def monthly_outliers(df: DataFrame, keys: list[str], min_flights: int = 10, excess: float = 15.0) -> DataFrame:
    """Months in which a group's mean arrival delay exceeds its own yearly mean by more than
    ``excess`` minutes (months with at least ``min_flights`` flights).

    Delay sums are aggregated per (group, year, month) first; the yearly
    level is a window over those monthly rows only.
    """
    monthly = df.groupBy(*keys, "Year", "Month").agg(
        F.count(F.lit(1)).alias("flights"), F.sum(F.col("ArrDelay").cast("double")).alias("delay_sum"))
    year = Window.partitionBy(*keys, "Year")
    level = F.sum("delay_sum").over(year) / F.sum("flights").over(year)
    scored = (monthly.withColumn("mean_arr_delay", F.col("delay_sum") / F.col("flights"))
              .withColumn("year_mean_arr_delay", level))
    return (scored.withColumn("excess", F.col("mean_arr_delay") - F.col("year_mean_arr_delay"))
            .filter((F.col("flights") >= min_flights) & (F.col("excess") > excess))
            .select(*keys, "Year", "Month", "flights", "mean_arr_delay", "year_mean_arr_delay", "excess"))


def utilisation_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Flights, airborne hours and miles flown per key (an aircraft and a period).

    One hash aggregation; a registration flying a third of all rows is still
    combined to one partial row per task before the shuffle.
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        (F.sum(F.col("AirTime").cast("bigint")) / 60.0).alias("airborne_hours"),
        F.sum(F.col("Distance").cast("bigint")).alias("miles"),
    )


def late_aircraft_share_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Delay-cause minutes per key and the share of them caused by a late incoming aircraft.

    ``late_aircraft_share`` is late-aircraft minutes over all cause minutes,
    null where no cause minutes were reported (flights before causes were
    recorded carry zeros after cleaning).
    """
    cause_minutes = sum((F.col(c).cast("bigint") for c in CAUSES[1:]), F.col(CAUSES[0]).cast("bigint"))
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(any_positive(CAUSES)).alias("with_cause"),
        F.sum(cause_minutes).alias("cause_minutes"),
        F.sum(F.col("LateAircraftDelay").cast("bigint")).alias("late_aircraft_minutes"),
    )
    share = F.when(F.col("cause_minutes") > 0, F.col("late_aircraft_minutes") / F.col("cause_minutes"))
    return grouped.withColumn("late_aircraft_share", share)


def cancellation_rates_by(raw: DataFrame, keys: list[str]) -> DataFrame:
    """Scheduled, cancelled and diverted rows per key, with the cancellation and diversion rates."""
    cancelled = (F.col("Cancelled") == 1).cast("int")
    diverted = (F.col("Diverted") == 1).cast("int")
    return raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count_if(cancelled == 1).alias("cancelled"),
        F.count_if(diverted == 1).alias("diverted"),
        rate(cancelled).alias("cancel_rate"),
        rate(diverted).alias("divert_rate"),
    )


def share_within(df: DataFrame, group: str, keys: list[str]) -> DataFrame:
    """Rows per (group, keys) and their share of the group's rows.

    Rows are counted per combination first (combined on the map side); the
    group totals come from a window over those counts, one row per
    combination, so the window never sees raw rows.
    """
    counts = df.groupBy(group, *keys).agg(F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy(group))
    return counts.withColumn("share", F.col("flights") / total)


def schedule_padding_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Mean scheduled and actual elapsed minutes per key, and the mean padding (scheduled minus
    actual), which shows how much slack timetables build into each route."""
    scheduled = F.col("CRSElapsedTime").cast("double")
    actual = F.col("ActualElapsedTime").cast("double")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(scheduled).alias("mean_scheduled_minutes"),
        F.avg(actual).alias("mean_actual_minutes"),
        F.avg(scheduled - actual).alias("mean_padding_minutes"),
        rate((F.col("ArrDelay") < 0).cast("int")).alias("early_arrival_rate"),
    )


def delay_recovery_by(df: DataFrame, keys: list) -> DataFrame:
    """Mean departure and arrival delay per key, the mean minutes made up in the air (departure
    minus arrival delay), and the share of late departures that still arrived on time."""
    dep = F.col("DepDelay").cast("double")
    arr = F.col("ArrDelay").cast("double")
    late_out = F.col("DepDelay") > 0
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg(dep).alias("mean_dep_delay"),
        F.avg(arr).alias("mean_arr_delay"),
        F.avg(dep - arr).alias("mean_recovered_minutes"),
        F.count_if(late_out).alias("late_departures"),
        F.count_if(late_out & (F.col("ArrDelay") <= 0)).alias("recovered_departures"),
    )


def rates_against_peers(df: DataFrame, unit: str, same: list[str]) -> DataFrame:
    """Per ``unit``: its rows, those with peers, their delay rate and the mean delay rate of the peers.

    A row's peers are the rows of other units with equal ``same`` columns.  Rows are counted before they are compared,
    so the windows hold one row per unit.
    """
    counts = df.groupBy(*same, unit).agg(F.count(F.lit(1)).alias("n"), F.count_if(_delayed()).alias("late"))
    place = Window.partitionBy(*same)
    others = counts.withColumns({"peers": F.sum("n").over(place) - F.col("n"), "late_peers": F.sum("late").over(place) - F.col("late")})
    n = F.when(F.col("peers") > 0, F.col("n"))
    compared = F.coalesce(F.sum(n), F.lit(0))
    return others.groupBy(unit).agg(
        F.sum("n").alias("flights"), compared.alias("compared"),
        F.try_divide(F.sum(F.when(n.isNotNull(), F.col("late"))).cast("double"), compared).alias("delay_rate"),
        F.try_divide(F.sum(n * F.try_divide(F.col("late_peers").cast("double"), F.col("peers"))), compared).alias("expected_rate"))
