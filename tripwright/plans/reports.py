"""The seven trip reports and the report-shaped queries built on them.

Each public function takes ``(spark, data_dir)``, reads the three inputs from
``data_dir`` and returns a lazy DataFrame. The ``*_SQL`` constants restate each
result in SQL over the raw tables, for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import reports as R
from tripwright.operators.filters import filter_distance_cap
from tripwright.plans.pipeline import clean_trips_in, working_set_in
from tripwright.plans.sql_base import CLEAN_TRIPS_CTE, WORKING_SET_CTE, with_ctes, working_set_cte


# --- insight 1 and its variants -------------------------------------------------

FARE_BY_DISTANCE_SQL = with_ctes(CLEAN_TRIPS_CTE, """
SELECT TRY_CAST(round(trip_distance) AS INTEGER) AS trip_distance,
       avg(fare_amount) AS average_total_fare,
       count(*) AS number_of_trips
FROM clean GROUP BY 1
""")


def fare_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 1: mean fare and trip count per whole-mile bin of the clean trips,
    before the distance cap and geocoding."""
    return R.fare_by_distance(clean_trips_in(spark, data_dir))


FARE_BY_DISTANCE_CAPPED_SQL = with_ctes(CLEAN_TRIPS_CTE, """
SELECT TRY_CAST(round(trip_distance) AS INTEGER) AS trip_distance,
       avg(fare_amount) AS average_total_fare,
       count(*) AS number_of_trips
FROM clean WHERE trip_distance <= 65 GROUP BY 1
""")


def fare_by_distance_capped(spark: SparkSession, data_dir: str, cap: float = 65) -> DataFrame:
    """Insight 1 recomputed on clean trips within the distance cap."""
    return R.fare_by_distance(filter_distance_cap(clean_trips_in(spark, data_dir), cap))


PRICE_PER_MILE_SQL = with_ctes(CLEAN_TRIPS_CTE, """
bins AS (
    SELECT TRY_CAST(round(trip_distance) AS INTEGER) AS trip_distance,
           avg(fare_amount) AS average_total_fare, count(*) AS number_of_trips
    FROM clean GROUP BY 1
)
""", """
SELECT trip_distance, average_total_fare, number_of_trips,
       CASE WHEN trip_distance <> 0 THEN average_total_fare / trip_distance END AS price_per_mile
FROM bins WHERE number_of_trips >= 3
""")


def price_per_mile(spark: SparkSession, data_dir: str, min_trips: int = 3) -> DataFrame:
    """Mean fare per mile of each insight-1 bin with at least ``min_trips`` trips."""
    return R.price_per_mile(fare_by_distance(spark, data_dir), min_trips)


SUGGEST_DISTANCE_CAP_SQL = with_ctes(CLEAN_TRIPS_CTE, """
bins AS (
    SELECT TRY_CAST(round(trip_distance) AS INTEGER) AS trip_distance,
           avg(fare_amount) AS average_total_fare, count(*) AS number_of_trips
    FROM clean GROUP BY 1
), priced AS (
    SELECT trip_distance,
           CASE WHEN trip_distance <> 0 THEN average_total_fare / trip_distance END AS price_per_mile
    FROM bins WHERE number_of_trips >= 3
)
""", """
SELECT CAST(min(CASE WHEN price_per_mile < 2.0 THEN trip_distance END) - 1 AS INTEGER) AS cap
FROM priced
""")


def suggest_distance_cap(spark: SparkSession, data_dir: str, min_price: float = 2.0) -> DataFrame:
    """The suggested distance cap: the mile before the first bin priced under
    ``min_price`` per mile."""
    return R.suggest_distance_cap(price_per_mile(spark, data_dir), min_price)


# --- insights 2 to 7 ----------------------------------------------------------

PICKUPS_BY_ZONE_SQL = with_ctes(WORKING_SET_CTE, """
SELECT pickup_zone AS zone, count(*) AS number_of_pickups FROM ws GROUP BY 1
""")


def pickups_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 2: pickups per pickup zone of the working set."""
    return R.pickups_by_zone(working_set_in(spark, data_dir))


PICKUPS_BY_BOROUGH_SQL = with_ctes(WORKING_SET_CTE, """
SELECT pickup_borough AS zone, count(*) AS number_of_pickups FROM ws GROUP BY 1
""")


def pickups_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 3: pickups per pickup borough (in a column named ``zone``)."""
    return R.pickups_by_borough(working_set_in(spark, data_dir))


DROPOFFS_BY_ZONE_SQL = with_ctes(WORKING_SET_CTE, """
SELECT dropoff_zone AS zone, avg(fare_amount) AS average_total_fare,
       avg(trip_distance) AS average_trip_distance
FROM ws GROUP BY 1
""")


def dropoffs_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 4: mean fare and mean distance per dropoff zone."""
    return R.dropoffs_by_zone(working_set_in(spark, data_dir))


DROPOFFS_BY_ZONE_COUNTED_SQL = with_ctes(WORKING_SET_CTE, """
SELECT dropoff_zone AS zone, count(*) AS number_of_dropoffs,
       avg(fare_amount) AS average_total_fare, avg(trip_distance) AS average_trip_distance
FROM ws GROUP BY 1
""")


def dropoffs_by_zone_counted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 4 with a dropoff count."""
    return R.dropoffs_by_zone_counted(working_set_in(spark, data_dir))


DROPOFFS_BY_BOROUGH_SQL = with_ctes(WORKING_SET_CTE, """
SELECT dropoff_borough AS borough, count(*) AS number_of_dropoffs,
       avg(fare_amount) AS average_total_fare, avg(trip_distance) AS average_trip_distance
FROM ws GROUP BY 1
""")


def dropoffs_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 5: dropoff count, mean fare and mean distance per dropoff borough."""
    return R.dropoffs_by_borough(working_set_in(spark, data_dir))


ROUTE_COUNTS_SQL = with_ctes(WORKING_SET_CTE, """
SELECT pickup_zone, dropoff_zone, count(*) AS number_of_dropoffs FROM ws GROUP BY 1, 2
""")


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per (pickup zone, dropoff zone) pair of the working set."""
    return R.route_counts(working_set_in(spark, data_dir))


RANK_DESTINATIONS_SQL = with_ctes(WORKING_SET_CTE, """
routes AS (
    SELECT pickup_zone, dropoff_zone, count(*) AS number_of_dropoffs FROM ws GROUP BY 1, 2
)
""", """
SELECT pickup_zone, dropoff_zone, number_of_dropoffs,
       CAST(row_number() OVER (PARTITION BY pickup_zone
                               ORDER BY number_of_dropoffs DESC, dropoff_zone) AS INTEGER) AS rank
FROM routes
""")


def rank_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropoff zone of each pickup zone, ranked by trips without ties."""
    return R.rank_destinations(route_counts(spark, data_dir))


TOP_DESTINATIONS_SQL = "SELECT * FROM (" + RANK_DESTINATIONS_SQL + ") ranked WHERE rank <= 5"


def top_destinations(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Insight 6: the five most frequent dropoff zones of each pickup zone."""
    return R.top_destinations(working_set_in(spark, data_dir), k)


DAY_SPAN_SQL = with_ctes(WORKING_SET_CTE, """
SELECT CAST(date_diff('day', min(CAST(tpep_pickup_datetime AS DATE)),
                             max(CAST(tpep_pickup_datetime AS DATE))) + 1 AS INTEGER) AS days
FROM ws
""")


def day_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days from the first to the last pickup date of the working set."""
    return R.day_span(working_set_in(spark, data_dir))


_SPAN_CTE = """
span AS (
    SELECT date_diff('day', min(CAST(tpep_pickup_datetime AS DATE)),
                            max(CAST(tpep_pickup_datetime AS DATE))) + 1 AS days
    FROM ws
)"""

TRIPS_PER_HOUR_SQL = with_ctes(WORKING_SET_CTE, _SPAN_CTE, """
SELECT strftime(tpep_pickup_datetime, '%H') AS hour_of_day,
       count(*) / any_value(span.days) AS average_trips
FROM ws, span GROUP BY 1
""")


def trips_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 7: trips per hour of day divided by the day span of the working set."""
    return R.trips_per_hour(working_set_in(spark, data_dir))


TRIPS_PER_HOUR_FIXED_DAYS_SQL = with_ctes(WORKING_SET_CTE, """
SELECT strftime(tpep_pickup_datetime, '%H') AS hour_of_day, count(*) / 31.0 AS average_trips
FROM ws GROUP BY 1
""")


def trips_per_hour_fixed_days(spark: SparkSession, data_dir: str, days: int = 31) -> DataFrame:
    """Insight 7 with a fixed number of days as divisor."""
    return R.trips_per_hour(working_set_in(spark, data_dir), days=days)


TRIPS_PER_HOUR_BY_BOROUGH_SQL = with_ctes(WORKING_SET_CTE, _SPAN_CTE, """
SELECT pickup_borough, strftime(tpep_pickup_datetime, '%H') AS hour_of_day,
       count(*) / any_value(span.days) AS average_trips
FROM ws, span GROUP BY 1, 2
""")


def trips_per_hour_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 7 split by pickup borough; the divisor is the span of the whole working set."""
    return R.trips_per_hour(working_set_in(spark, data_dir), by=["pickup_borough"])


TRIPS_PER_WEEKDAY_HOUR_SQL = with_ctes(WORKING_SET_CTE, """
bounds AS (
    SELECT min(CAST(tpep_pickup_datetime AS DATE)) AS lo,
           max(CAST(tpep_pickup_datetime AS DATE)) AS hi FROM ws
), days AS (
    SELECT isodow(d) AS weekday, count(*) AS n
    FROM bounds, (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS d FROM bounds) g
    GROUP BY 1
), counts AS (
    SELECT isodow(tpep_pickup_datetime) AS weekday,
           strftime(tpep_pickup_datetime, '%H') AS hour_of_day, count(*) AS trips
    FROM ws GROUP BY 1, 2
)
""", """
SELECT CAST(c.weekday AS INTEGER) AS weekday, c.hour_of_day, c.trips / d.n AS average_trips
FROM counts c JOIN days d USING (weekday)
""")


def trips_per_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trips per weekday and hour, divided by that weekday's dates in the span."""
    return R.trips_per_weekday_hour(working_set_in(spark, data_dir))


TRIPS_BY_DATE_HOUR_SQL = with_ctes(WORKING_SET_CTE, """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       strftime(tpep_pickup_datetime, '%H') AS hour_of_day, count(*) AS trips
FROM ws GROUP BY 1, 2
""")


def trips_by_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup date and hour of day in the working set."""
    return R.trips_by_date_hour(working_set_in(spark, data_dir))


DAILY_TRIP_COUNTS_SQL = with_ctes(WORKING_SET_CTE, """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       avg(fare_amount) AS average_total_fare
FROM ws GROUP BY 1
""")


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per pickup date of the working set."""
    return R.daily_trip_counts(working_set_in(spark, data_dir))


FARE_BY_DISTANCE_BY_BOROUGH_SQL = with_ctes(WORKING_SET_CTE, """
SELECT pickup_borough, TRY_CAST(round(trip_distance) AS INTEGER) AS trip_distance,
       avg(fare_amount) AS average_total_fare, count(*) AS number_of_trips
FROM ws GROUP BY 1, 2
""")


def fare_by_distance_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insight 1 per pickup borough over the working set."""
    return R.fare_by_distance_by(working_set_in(spark, data_dir), "pickup_borough")


DISTINCT_TAXIS_BY_ZONE_SQL = with_ctes(WORKING_SET_CTE, """
SELECT pickup_zone AS zone, count(DISTINCT taxi_id) AS taxis, count(*) AS trips FROM ws GROUP BY 1
""")


def distinct_taxis_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct taxis and trips per pickup zone of the working set."""
    return R.distinct_taxis_by_zone(working_set_in(spark, data_dir, ("taxi_id",)))


BUSIEST_HOUR_PER_ZONE_SQL = with_ctes(WORKING_SET_CTE, """
hourly AS (
    SELECT pickup_zone AS zone, strftime(tpep_pickup_datetime, '%H') AS hour_of_day,
           count(*) AS number_of_pickups
    FROM ws GROUP BY 1, 2
)
""", """
SELECT zone, hour_of_day, number_of_pickups FROM (
    SELECT *, row_number() OVER (PARTITION BY zone
                                 ORDER BY number_of_pickups DESC, hour_of_day) AS r
    FROM hourly) WHERE r = 1
""")


def busiest_hour_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of day with most pickups in each pickup zone."""
    return R.busiest_hour_per_zone(working_set_in(spark, data_dir))


BOROUGH_PICKUP_SHARE_SQL = with_ctes(WORKING_SET_CTE, """
SELECT pickup_borough AS borough, count(*) AS number_of_pickups,
       count(*) / sum(count(*)) OVER () AS share
FROM ws GROUP BY 1
""")


def borough_pickup_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per pickup borough and their share of all pickups."""
    return R.borough_pickup_share(working_set_in(spark, data_dir))


ZONE_NET_FLOW_SQL = with_ctes(WORKING_SET_CTE, """
p AS (SELECT pickup_zone AS zone, count(*) AS n FROM ws GROUP BY 1),
d AS (SELECT dropoff_zone AS zone, count(*) AS n FROM ws GROUP BY 1)
""", """
SELECT coalesce(p.zone, d.zone) AS zone, coalesce(p.n, 0) AS pickups, coalesce(d.n, 0) AS dropoffs,
       coalesce(p.n, 0) - coalesce(d.n, 0) AS net
FROM p FULL OUTER JOIN d ON p.zone = d.zone
""")


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups, dropoffs and their difference per zone of the working set."""
    return R.zone_net_flow(working_set_in(spark, data_dir))


BOROUGH_ROUTES_SQL = with_ctes(WORKING_SET_CTE, """
SELECT pickup_borough, dropoff_borough, count(*) AS trips,
       avg(fare_amount) AS average_total_fare, avg(trip_distance) AS average_trip_distance
FROM ws GROUP BY 1, 2
""")


def borough_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and mean distance per pickup and dropoff borough pair."""
    return R.borough_routes(working_set_in(spark, data_dir))


ROUTE_SHARE_SQL = with_ctes(WORKING_SET_CTE, """
routes AS (
    SELECT pickup_zone, dropoff_zone, count(*) AS number_of_dropoffs FROM ws GROUP BY 1, 2
)
""", """
SELECT pickup_zone, dropoff_zone, number_of_dropoffs,
       number_of_dropoffs / sum(number_of_dropoffs) OVER (PARTITION BY pickup_zone) AS share
FROM routes
""")


def route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each pickup zone's trips ending in each dropoff zone."""
    return R.route_share(route_counts(spark, data_dir))


TOP_PICKUP_ZONES_SQL = with_ctes(WORKING_SET_CTE, """
z AS (SELECT pickup_zone AS zone, count(*) AS number_of_pickups FROM ws GROUP BY 1)
""", """
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY number_of_pickups DESC, zone) AS INTEGER) AS rank,
           zone, number_of_pickups FROM z) WHERE rank <= 10
""")


def top_pickup_zones(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones, ranked without ties."""
    return R.top_pickup_zones(pickups_by_zone(spark, data_dir), k)


TAXI_ACTIVITY_SQL = with_ctes(CLEAN_TRIPS_CTE, """
SELECT taxi_id, count(*) AS trips, sum(fare_amount) AS total_fare,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM clean WHERE taxi_id IS NOT NULL GROUP BY 1
""")


def taxi_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, total fares and first and last pickup per taxi of the clean trips."""
    return R.taxi_activity(clean_trips_in(spark, data_dir))


TIPS_BY_PAYMENT_SQL = with_ctes(working_set_cte(("payment_type", "tip_amount")), """
SELECT pickup_borough, payment_type, count(*) AS trips, avg(fare_amount) AS average_fare,
       avg(tip_amount) AS average_tip,
       sum(tip_amount) FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL)
         / sum(fare_amount) FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_rate
FROM ws GROUP BY 1, 2
""")


def tips_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare, mean tip and tip rate per pickup borough and payment type."""
    return R.tips_by_payment(working_set_in(spark, data_dir, ("payment_type", "tip_amount")))


SPEED_BY_HOUR_SQL = with_ctes(working_set_cte(("tpep_dropoff_datetime",)), """
SELECT strftime(tpep_pickup_datetime, '%H') AS hour_of_day, count(*) FILTER (usable) AS trips, avg(s) FILTER (usable) / 60.0 AS average_minutes,
       sum(trip_distance) FILTER (usable) / (sum(s) FILTER (usable) / 3600.0) AS miles_per_hour, count(*) - count(*) FILTER (usable) AS left_out
FROM (SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s, s > 0 AND s <= 86400 AS usable FROM ws)
GROUP BY 1
""")


def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a usable meter time, their mean minutes and speed per pickup hour."""
    return R.speed_by_hour(working_set_in(spark, data_dir, ("tpep_dropoff_datetime",)))


ROUTE_DURATIONS_SQL = with_ctes(working_set_cte(("tpep_dropoff_datetime",)), """
SELECT pickup_zone, dropoff_zone, count(*) FILTER (usable) AS trips, avg(s) FILTER (usable) / 60.0 AS average_minutes,
       sum(trip_distance) FILTER (usable) / (sum(s) FILTER (usable) / 3600.0) AS miles_per_hour, count(*) - count(*) FILTER (usable) AS left_out
FROM (SELECT *, date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS s, s > 0 AND s <= 86400 AS usable FROM ws)
GROUP BY 1, 2
""")


def route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a usable meter time, their mean minutes and speed per route."""
    return R.route_durations(working_set_in(spark, data_dir, ("tpep_dropoff_datetime",)))
