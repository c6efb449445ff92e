"""Traffic and delay reports over cleaned flights, and the chart data.

Every report reads the flights table, cleans it on the fly (a narrow,
pushed-down filter) and runs one aggregation.  The ``*_SQL`` constants give
the same results over a ``flights`` view (and ``airports`` / ``carriers``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.functions.columns import hour_of_hhmm
from flightlab.operators import aggregates as agg
from flightlab.operators import profiling as prof
from flightlab.operators import reference as ref
from flightlab.operators import connections, network, sampling, sequences, stats
from flightlab.operators.cleaning import select_columns, usable
from flightlab.plans.cleaning import CLEAN_FLIGHTS_SQL, USABLE_FLIGHT_PREDICATE_SQL, cleaned
from flightlab.schema import CORRELATION_COLUMNS
from flightlab.sources.tables import read_airports, read_carriers, read_flights

_C = f"({CLEAN_FLIGHTS_SQL})"

VALID_FLIGHTS_PER_YEAR_SQL = f"SELECT Year, count(*) AS flights FROM {_C} GROUP BY Year ORDER BY Year"
YEAR_MONTH_COUNTS_SQL = f"SELECT Year, Month, count(*) AS flights FROM {_C} GROUP BY Year, Month"
DELAY_RATE_BY_CARRIER_SQL = f"""
SELECT UniqueCarrier, count(*) AS flights, count(*) FILTER (WHERE Delayed = 1) AS delayed,
       avg(Delayed::DOUBLE) AS delay_rate, avg(ArrDelay::DOUBLE) AS mean_arr_delay
FROM {_C} GROUP BY UniqueCarrier"""
DELAY_RATE_BY_ORIGIN_SQL = f"""
SELECT Origin, count(*) AS flights, count(*) FILTER (WHERE Delayed = 1) AS delayed,
       avg(Delayed::DOUBLE) AS delay_rate, avg(ArrDelay::DOUBLE) AS mean_arr_delay
FROM {_C} GROUP BY Origin"""
ROUTE_TRAFFIC_SQL = f"""
SELECT Origin, Dest, count(*) AS flights, avg(Distance::DOUBLE) AS mean_distance,
       avg(ActualElapsedTime::DOUBLE) AS mean_elapsed, avg(Delayed::DOUBLE) AS delay_rate
FROM {_C} GROUP BY Origin, Dest"""
DELAY_CAUSES_BY_YEAR_SQL = f"""
SELECT Year, count(*) AS flights,
       sum(CarrierDelay)::BIGINT AS carrier_minutes, sum(WeatherDelay)::BIGINT AS weather_minutes,
       sum(NASDelay)::BIGINT AS nas_minutes, sum(SecurityDelay)::BIGINT AS security_minutes,
       sum(LateAircraftDelay)::BIGINT AS late_aircraft_minutes,
       count(*) FILTER (WHERE greatest(CarrierDelay, WeatherDelay, NASDelay, SecurityDelay,
                                       LateAircraftDelay) > 0) AS with_cause
FROM {_C} GROUP BY Year"""
CANCELLATIONS_BY_YEAR_SQL = """
SELECT Year, count(*) AS scheduled,
       count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS diverted,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'A') AS code_a,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'B') AS code_b,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'C') AS code_c,
       count(*) FILTER (WHERE Cancelled = 1 AND CancellationCode = 'D') AS code_d,
       count(*) FILTER (WHERE Cancelled = 1 AND NOT coalesce(CancellationCode IN ('A', 'B', 'C', 'D'), false))
         AS code_missing
FROM flights GROUP BY Year"""
DELAY_BY_HOUR_SQL = f"""
SELECT CAST(floor(CRSDepTime / 100) AS INTEGER) AS hour, count(*) AS flights,
       avg(Delayed::DOUBLE) AS delay_rate, avg(DepDelay::DOUBLE) AS mean_dep_delay
FROM {_C} GROUP BY 1"""
DELAY_BY_DAY_OF_WEEK_SQL = f"""
SELECT DayOfWeek, count(*) AS flights, avg(Delayed::DOUBLE) AS delay_rate,
       avg(ArrDelay::DOUBLE) AS mean_arr_delay
FROM {_C} GROUP BY DayOfWeek"""
TAXI_OUT_BY_ORIGIN_SQL = f"""
SELECT Origin, count(*) AS flights, avg(TaxiOut::DOUBLE) AS mean_taxi_out, max(TaxiOut) AS max_taxi_out
FROM {_C} GROUP BY Origin"""
AIRPORT_CONGESTION_BY_HOUR_SQL = """
WITH m AS (
    SELECT Origin AS airport, CRSDepTime // 100 AS hour, 1 AS out, TaxiOut AS taxi FROM flights
    UNION ALL SELECT Dest, CRSArrTime // 100, 0, TaxiIn FROM flights)
SELECT airport, hour, count(*) FILTER (out = 1) AS departures, count(*) FILTER (out = 0) AS arrivals,
       avg(taxi::DOUBLE) FILTER (out = 1) AS mean_taxi_out, avg(taxi::DOUBLE) FILTER (out = 0) AS mean_taxi_in,
       count(*) = max(count(*)) OVER (PARTITION BY airport) AS peak
FROM m WHERE airport IS NOT NULL GROUP BY airport, hour"""
TOP_ORIGINS_SQL = f"""
WITH c AS (SELECT Origin, count(*) AS flights FROM {_C} GROUP BY Origin),
t AS (SELECT sum(flights) AS total FROM c)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, Origin) AS INTEGER) AS rank, Origin, flights,
       flights / total AS share
FROM c, t WHERE Origin IS NOT NULL
QUALIFY rank <= 10"""
CARRIER_SUMMARY_NAMED_SQL = f"""
WITH c AS (SELECT UniqueCarrier, count(*) AS flights, avg(Delayed::DOUBLE) AS delay_rate
           FROM {_C} GROUP BY UniqueCarrier)
SELECT c.UniqueCarrier, trim(k.description) AS description, c.flights, c.delay_rate
FROM c LEFT JOIN carriers k ON k.code = c.UniqueCarrier"""
AIRPORT_TRAFFIC_NAMED_SQL = f"""
WITH e AS (SELECT Origin AS iata, 1 AS dep, 0 AS arr FROM {_C}
           UNION ALL SELECT Dest, 0, 1 FROM {_C}),
t AS (SELECT iata, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals
      FROM e WHERE iata IS NOT NULL GROUP BY iata)
SELECT t.iata, trim(a.airport) AS airport, a.city, a.state, t.departures, t.arrivals
FROM t LEFT JOIN airports a ON a.iata = t.iata"""
CODE_REFERENCE_CHECK_SQL = """
WITH r AS (SELECT 'carrier' AS kind, UniqueCarrier AS code FROM flights
           UNION ALL SELECT 'origin', Origin FROM flights
           UNION ALL SELECT 'dest', Dest FROM flights),
g AS (SELECT kind, code, count(*) AS flights FROM r WHERE code IS NOT NULL GROUP BY kind, code)
SELECT * FROM g
WHERE (kind = 'carrier' AND code NOT IN (SELECT code FROM carriers))
   OR (kind <> 'carrier' AND code NOT IN (SELECT iata FROM airports))"""
APPROX_DISTINCT_ROUTES_SQL = f"""
SELECT count(DISTINCT CASE WHEN Origin IS NOT NULL AND Dest IS NOT NULL THEN Origin || chr(0) || Dest END) AS routes,
       count(DISTINCT Origin) AS origins, count(DISTINCT UniqueCarrier) AS carriers
FROM {_C}"""
_CORR_CAST = ", ".join(f"{c}::DOUBLE AS {c}" for c in CORRELATION_COLUMNS)
CORRELATION_MATRIX_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, {_CORR_CAST} FROM {_C}),
l AS (UNPIVOT c ON {", ".join(CORRELATION_COLUMNS)} INTO NAME col VALUE v)
SELECT a.col AS col_a, b.col AS col_b,
       CASE WHEN stddev_pop(a.v) = 0 OR stddev_pop(b.v) = 0 THEN NULL ELSE corr(a.v, b.v) END AS corr
FROM l a JOIN l b USING (rid) GROUP BY a.col, b.col"""

def valid_flights_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights per year, unsampled, ascending by year."""
    return agg.count_by(cleaned(spark, tables_dir), ["Year"])


def flights_by_year(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Chart data: cleaned flights per year in a Bernoulli sample, counts not scaled up."""
    return agg.count_by(sampling.sample_rows(cleaned(spark, tables_dir), fraction, seed), ["Year"])


def flights_by_month(spark: SparkSession, tables_dir: str, fraction: float = 0.75, seed: int = 42) -> DataFrame:
    """Chart data: cleaned flights per calendar month, pooled over years, in a sample."""
    return agg.count_by(sampling.sample_rows(cleaned(spark, tables_dir), fraction, seed), ["Month"])


def year_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned flights per (year, month)."""
    return agg.count_by(cleaned(spark, tables_dir), ["Year", "Month"])


def delay_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights, delay rate and mean arrival delay per carrier."""
    return agg.delay_rate_by(cleaned(spark, tables_dir), "UniqueCarrier")


def delay_rate_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, delayed flights, delay rate and mean arrival delay per origin."""
    return agg.delay_rate_by(cleaned(spark, tables_dir), "Origin")


def route_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, mean distance, mean elapsed time and delay rate per route."""
    return agg.route_traffic(cleaned(spark, tables_dir))


def delay_causes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival-delay minutes by cause per year."""
    return agg.delay_causes_by_year(cleaned(spark, tables_dir))


def cancellations_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw records: cleaning would drop every cancelled flight."""
    return agg.cancellations_by_year(read_flights(spark, tables_dir))


def delay_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay rate and mean departure delay per scheduled departure hour."""
    return agg.delay_by_hour(cleaned(spark, tables_dir))


def delay_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delay rate and mean arrival delay per day of the week."""
    return agg.delay_by_day_of_week(cleaned(spark, tables_dir))


def taxi_out_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and longest taxi-out time per origin."""
    return agg.taxi_out_by_origin(cleaned(spark, tables_dir))


def airport_congestion_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled movements and mean taxi times per airport and hour over the raw records."""
    return agg.airport_congestion_by_hour(read_flights(spark, tables_dir))


def top_origins(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k busiest origins with their share of all cleaned flights."""
    return agg.top_by_count(cleaned(spark, tables_dir), "Origin", k)


def carrier_summary_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights and delay rate per carrier, with the listed carrier name."""
    return ref.carrier_summary_named(cleaned(spark, tables_dir), read_carriers(spark, tables_dir))


def airport_traffic_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per airport, with listed name, city and state."""
    return ref.airport_traffic_named(cleaned(spark, tables_dir), read_airports(spark, tables_dir))


def code_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier and airport codes in flights that the reference lists lack."""
    return ref.code_reference_check(read_flights(spark, tables_dir), read_airports(spark, tables_dir),
                                    read_carriers(spark, tables_dir))


def approx_distinct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct routes, origins and carriers."""
    return agg.approx_distinct_routes(cleaned(spark, tables_dir))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile arrival delay per carrier."""
    return agg.approx_quantiles_by(cleaned(spark, tables_dir), "UniqueCarrier", "ArrDelay",
                                   {"p50": 0.5, "p90": 0.9})


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart data: Pearson correlations of the eighteen numeric columns, as (col_a, col_b, corr) rows."""
    return stats.correlation_matrix(cleaned(spark, tables_dir), CORRELATION_COLUMNS)


def sample_rows(spark: SparkSession, tables_dir: str, fraction: float = 0.25, seed: int = 43) -> DataFrame:
    """The quarter sample of model inputs the ROC model trains on."""
    return sampling.sample_rows(select_columns(cleaned(spark, tables_dir)), fraction, seed)


def train_test_split(spark: SparkSession, tables_dir: str, train: float = 0.8, seed: int = 7) -> DataFrame:
    """Every cleaned row once, labelled 'train' (probability ``train``) or 'test'."""
    return sampling.assign_split(cleaned(spark, tables_dir), {"train": train, "test": 1.0 - train}, seed)



ON_TIME_BY_CARRIER_YEAR_SQL = f"""
SELECT UniqueCarrier, Year, count(*) AS flights, count(*) FILTER (WHERE ArrDelay < 15) AS on_time,
       avg(CASE WHEN ArrDelay < 15 THEN 1.0 ELSE 0.0 END) AS on_time_rate, avg(ArrDelay::DOUBLE) AS mean_arr_delay
FROM {_C} GROUP BY UniqueCarrier, Year"""
BUSIEST_ROUTES_BY_YEAR_SQL = f"""
WITH c AS (SELECT Year, Origin, Dest, count(*) AS flights FROM {_C} GROUP BY Year, Origin, Dest)
SELECT Year, CAST(row_number() OVER (PARTITION BY Year ORDER BY flights DESC, Origin, Dest) AS INTEGER) AS rank,
       Origin, Dest, flights
FROM c QUALIFY rank <= 5"""
ROUTE_DELAY_OUTLIERS_SQL = f"""
WITH m AS (SELECT Origin, Dest, Year, Month, count(*) AS flights, sum(ArrDelay::DOUBLE) AS delay_sum
           FROM {_C} GROUP BY Origin, Dest, Year, Month),
s AS (SELECT *, delay_sum / flights AS mean_arr_delay,
             sum(delay_sum) OVER (PARTITION BY Origin, Dest, Year) / sum(flights) OVER (PARTITION BY Origin, Dest, Year)
               AS year_mean_arr_delay FROM m)
SELECT Origin, Dest, Year, Month, flights, mean_arr_delay, year_mean_arr_delay,
       mean_arr_delay - year_mean_arr_delay AS excess
FROM s WHERE flights >= 10 AND mean_arr_delay - year_mean_arr_delay > 15"""


def on_time_by_carrier_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time performance (arrival less than 15 minutes late) per carrier and year."""
    return agg.on_time_by(cleaned(spark, tables_dir), ["UniqueCarrier", "Year"])


def busiest_routes_by_year(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k routes with the most cleaned flights in each year."""
    return agg.top_per_group(cleaned(spark, tables_dir), "Year", ["Origin", "Dest"], k)


def route_delay_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-months whose mean arrival delay exceeds the route's own yearly mean by over 15 minutes."""
    return agg.monthly_outliers(cleaned(spark, tables_dir), ["Origin", "Dest"])


VALID_REGISTRATION_SQL = (
    "TailNum IS NOT NULL AND NOT regexp_matches(TailNum, '^0+$') AND NOT starts_with(upper(trim(TailNum)), 'UNKNOW') "
    "AND TailNum = upper(TailNum) AND NOT contains(TailNum, ' ') AND length(TailNum) <= 10"
)
AIRCRAFT_UTILISATION_SQL = f"""
SELECT TailNum, Year, Month, count(*) AS flights, sum(AirTime) / 60.0 AS airborne_hours,
       sum(Distance)::BIGINT AS miles
FROM flights
WHERE {USABLE_FLIGHT_PREDICATE_SQL} AND {VALID_REGISTRATION_SQL}
GROUP BY TailNum, Year, Month"""
DELAY_PROPAGATION_SQL = f"""
WITH c AS (SELECT Origin, CAST(floor(CRSDepTime / 100) AS INTEGER) AS hour, LateAircraftDelay,
                  greatest(CarrierDelay, WeatherDelay, NASDelay, SecurityDelay, LateAircraftDelay) > 0 AS has_cause,
                  CarrierDelay::BIGINT + WeatherDelay + NASDelay + SecurityDelay + LateAircraftDelay AS cause_minutes
           FROM {_C})
SELECT Origin, hour, count(*) AS flights, count(*) FILTER (WHERE has_cause) AS with_cause,
       sum(cause_minutes)::BIGINT AS cause_minutes, sum(LateAircraftDelay)::BIGINT AS late_aircraft_minutes,
       CASE WHEN sum(cause_minutes) > 0 THEN sum(LateAircraftDelay) / sum(cause_minutes) END AS late_aircraft_share
FROM c GROUP BY Origin, hour"""


def registered_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records that pass cleaning's row filter and carry a valid aircraft registration."""
    return usable(read_flights(spark, tables_dir)).filter(prof.valid_registration(F.col("TailNum")))


def aircraft_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights, airborne hours and miles per aircraft registration and month.

    Cleaning drops the registration column, so this report applies cleaning's
    row filter to the raw records and keeps only registrations that pass every
    quality check (no placeholders, lower case, spaces or over-long values).
    """
    return agg.utilisation_by(registered_flights(spark, tables_dir), ["TailNum", "Year", "Month"])


def delay_propagation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin airport and scheduled departure hour: delay-cause minutes and the share caused
    by a late incoming aircraft, which shows where delays are passed down the line."""
    return agg.late_aircraft_share_by(cleaned(spark, tables_dir), ["Origin", hour_of_hhmm("CRSDepTime").alias("hour")])


CARRIER_SHARE_BY_YEAR_SQL = f"""
WITH c AS (SELECT Year, UniqueCarrier, count(*) AS flights FROM {_C} GROUP BY Year, UniqueCarrier)
SELECT Year, UniqueCarrier, flights, flights / sum(flights) OVER (PARTITION BY Year) AS share FROM c"""
CANCELLATIONS_BY_ORIGIN_SQL = """
SELECT Origin, Year, count(*) AS scheduled, count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS diverted,
       avg(CASE WHEN Cancelled = 1 THEN 1.0 ELSE 0.0 END) AS cancel_rate,
       avg(CASE WHEN Diverted = 1 THEN 1.0 ELSE 0.0 END) AS divert_rate
FROM flights GROUP BY Origin, Year"""
SCHEDULE_PADDING_BY_ROUTE_SQL = f"""
SELECT Origin, Dest, count(*) AS flights, avg(CRSElapsedTime::DOUBLE) AS mean_scheduled_minutes,
       avg(ActualElapsedTime::DOUBLE) AS mean_actual_minutes,
       avg(CRSElapsedTime::DOUBLE - ActualElapsedTime::DOUBLE) AS mean_padding_minutes,
       avg(CASE WHEN ArrDelay < 0 THEN 1.0 ELSE 0.0 END) AS early_arrival_rate
FROM {_C} GROUP BY Origin, Dest"""


def carrier_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's cleaned flights in a year and its share of that year's cleaned flights."""
    return agg.share_within(cleaned(spark, tables_dir), "Year", ["UniqueCarrier"])


def cancellations_by_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled, cancelled and diverted flights with their rates per origin airport and year.

    Reads the raw records: cleaning drops every cancelled and diverted flight.
    """
    return agg.cancellation_rates_by(read_flights(spark, tables_dir), ["Origin", "Year"])


def schedule_padding_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled against actual elapsed time per route, and the share of early arrivals."""
    return agg.schedule_padding_by(cleaned(spark, tables_dir), ["Origin", "Dest"])


AIRCRAFT_ROTATIONS_SQL = f"""
WITH f AS (SELECT TailNum, Year, Month, DayofMonth, DepTime, ArrTime, Origin, Dest, ArrDelay, DepDelay FROM flights
           WHERE {USABLE_FLIGHT_PREDICATE_SQL} AND {VALID_REGISTRATION_SQL}),
s AS (SELECT *, row_number() OVER w > 1 AS turn, lag(Dest) OVER w AS prev_dest, lag(ArrTime) OVER w AS prev_arr,
             lag(ArrDelay) OVER w AS prev_arr_delay
      FROM f WINDOW w AS (PARTITION BY TailNum, Year, Month, DayofMonth
                          ORDER BY DepTime NULLS FIRST, ArrTime NULLS FIRST, Origin NULLS FIRST, Dest NULLS FIRST,
                                   ArrDelay NULLS FIRST, DepDelay NULLS FIRST)),
t AS (SELECT *, turn AND coalesce(prev_dest = Origin, false) AS connected,
             (DepTime - 40 * floor(DepTime / 100)) - (prev_arr - 40 * floor(prev_arr / 100)) AS ground,
             turn AND coalesce(prev_dest = Origin, false) AND coalesce(prev_arr_delay > 0, false) AS late_in
      FROM s)
SELECT Origin, count(*) AS flights, count(*) FILTER (WHERE turn) AS turns,
       count(*) FILTER (WHERE connected) AS connected_turns, count(*) FILTER (WHERE turn AND NOT connected) AS broken_turns,
       avg(ground::DOUBLE) FILTER (WHERE connected AND ground >= 0) AS mean_ground_minutes,
       count(*) FILTER (WHERE late_in) AS late_inbound_turns,
       count(*) FILTER (WHERE late_in AND DepDelay > 0) AS propagated_turns,
       CASE WHEN count(*) FILTER (WHERE late_in) > 0
            THEN count(*) FILTER (WHERE late_in AND DepDelay > 0) / count(*) FILTER (WHERE late_in) END
         AS propagation_rate
FROM t GROUP BY Origin"""


def aircraft_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-day turns of each aircraft per origin airport: connected and broken turns, mean ground
    minutes, and how often a late inbound aircraft left late again."""
    return sequences.rotation_summary(registered_flights(spark, tables_dir))


DELAY_RECOVERY_BY_DISTANCE_SQL = f"""
SELECT CAST(floor(Distance::DOUBLE / 250) * 250 AS INTEGER) AS distance_band, count(*) AS flights,
       avg(DepDelay::DOUBLE) AS mean_dep_delay, avg(ArrDelay::DOUBLE) AS mean_arr_delay,
       avg(DepDelay::DOUBLE - ArrDelay::DOUBLE) AS mean_recovered_minutes,
       count(*) FILTER (WHERE DepDelay > 0) AS late_departures,
       count(*) FILTER (WHERE DepDelay > 0 AND ArrDelay <= 0) AS recovered_departures
FROM {_C} GROUP BY 1"""


def delay_recovery_by_distance(spark: SparkSession, tables_dir: str, band_miles: int = 250) -> DataFrame:
    """Per distance band (``band_miles`` wide, labelled by its lower bound): mean departure and
    arrival delay, minutes made up in the air, and late departures that arrived on time."""
    band = (F.floor(F.col("Distance").cast("double") / band_miles) * band_miles).cast("int").alias("distance_band")
    return agg.delay_recovery_by(cleaned(spark, tables_dir), [band])


MISSED_CONNECTIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flights WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND CRSElapsedTime IS NOT NULL),
d AS (SELECT *, row_number() OVER () AS id, date_diff('day', DATE '1970-01-01', try_cast(format('{:04d}-{:02d}-{:02d}', Year, Month, DayofMonth) AS DATE)) * 1440 AS midnight
      FROM f),
l AS (SELECT *, midnight + CRSDepTime // 100 * 60 + CRSDepTime % 100 AS leaves, midnight + CRSArrTime // 100 * 60 + CRSArrTime % 100 AS early
      FROM d WHERE midnight IS NOT NULL),
s AS (SELECT *, early + 1440 * CAST(ceil((leaves + CRSElapsedTime - early - 720) / 1440.0) AS BIGINT) AS lands FROM l),
p AS (SELECT a.Dest AS airport, a.UniqueCarrier, a.Cancelled = 1 OR a.Diverted = 1 OR b.Cancelled = 1 AS off,
             b.leaves - a.lands - coalesce(a.ArrDelay, 0) + coalesce(b.DepDelay, 0) < 30 AS late
      FROM s a JOIN s b ON a.Dest = b.Origin AND a.UniqueCarrier = b.UniqueCarrier AND a.id <> b.id
                       AND b.leaves BETWEEN a.lands + 30 AND a.lands + 180)
SELECT airport, UniqueCarrier, count(*) AS connections, count(*) FILTER (WHERE off) AS cancelled,
       count(*) FILTER (WHERE NOT off AND late) AS missed
FROM p GROUP BY airport, UniqueCarrier"""


def missed_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible connections per airport and carrier, and those broken by cancellations or missed through delays."""
    return connections.missed_connections(read_flights(spark, tables_dir))


def airport_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports by their weight in the network of cleaned flights: where a disruption would reach furthest."""
    flights = cleaned(spark, tables_dir).where("Origin is not null and Dest is not null")
    routes = flights.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("flights"))
    return network.pagerank(routes, "Origin", "Dest", "flights").withColumnRenamed("node", "airport")


CARRIER_DELAY_VS_PEERS_SQL = f"""
WITH c AS (SELECT UniqueCarrier, Origin, Year, Month, count(*) AS n, sum(Delayed) AS late FROM {_C} WHERE Origin IS NOT NULL GROUP BY ALL),
p AS (SELECT a.UniqueCarrier, a.n, a.late, sum(b.late) / sum(b.n) AS expected
      FROM c a LEFT JOIN c b ON a.Origin = b.Origin AND a.Year = b.Year AND a.Month = b.Month AND a.UniqueCarrier <> b.UniqueCarrier
      GROUP BY a.UniqueCarrier, a.Origin, a.Year, a.Month, a.n, a.late)
SELECT UniqueCarrier, CAST(sum(n) AS BIGINT) AS flights, CAST(coalesce(sum(n) FILTER (WHERE expected IS NOT NULL), 0) AS BIGINT) AS compared,
       CAST(sum(late) FILTER (WHERE expected IS NOT NULL) / sum(n) FILTER (WHERE expected IS NOT NULL) AS DOUBLE) AS delay_rate,
       CAST(sum(n * expected) / sum(n) FILTER (WHERE expected IS NOT NULL) AS DOUBLE) AS expected_rate
FROM p GROUP BY UniqueCarrier"""


def carrier_delay_vs_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's delay rate beside that of the other carriers at the same airports in the same months."""
    flights = cleaned(spark, tables_dir).where("Origin is not null")
    return agg.rates_against_peers(flights, "UniqueCarrier", ["Origin", "Year", "Month"])
