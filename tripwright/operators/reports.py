"""Report aggregates over clean trips and the working set.

Every aggregate groups on a low-cardinality key (a distance bin, a zone, a
borough, an hour), so Spark runs it as a partial aggregation on each input
partition followed by a small final aggregation: a hot key such as the busiest
borough is summed locally before the shuffle and never lands in one task as raw
rows. Windows only run over these aggregated rows, whose number is bounded by
the size of the zone lookup and the hours of the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.columns import distance_bin, hour_of_day, pickup_date


def _count_rows() -> Column:
    return F.count(F.lit(1))


def fare_by_distance(
    trips: DataFrame, fare: str = "fare_amount", distance: str = "trip_distance"
) -> DataFrame:
    """Mean fare and trip count per whole-mile distance bin.

    ``average_total_fare`` averages the non-NULL fares; ``number_of_trips``
    counts every row of the bin. NaN and out-of-range distances form the NULL bin.
    """
    return trips.groupBy(distance_bin(distance).alias("trip_distance")).agg(
        F.avg(fare).alias("average_total_fare"),
        _count_rows().alias("number_of_trips"),
    )


def fare_by_distance_by(
    trips: DataFrame, by: str, fare: str = "fare_amount", distance: str = "trip_distance"
) -> DataFrame:
    """``fare_by_distance`` split by another column, such as the pickup borough."""
    return trips.groupBy(F.col(by), distance_bin(distance).alias("trip_distance")).agg(
        F.avg(fare).alias("average_total_fare"),
        _count_rows().alias("number_of_trips"),
    )


def count_by(trips: DataFrame, by: str, label: str, count_name: str) -> DataFrame:
    """Row count per value of ``by``, the value renamed ``label``."""
    return trips.groupBy(F.col(by).alias(label)).agg(_count_rows().alias(count_name))


def pickups_by_zone(working_set: DataFrame) -> DataFrame:
    """Number of pickups per pickup zone: ``zone, number_of_pickups``."""
    return count_by(working_set, "pickup_zone", "zone", "number_of_pickups")


def pickups_by_borough(working_set: DataFrame, label: str = "zone") -> DataFrame:
    """Number of pickups per pickup borough. The borough column is called
    ``zone`` by default, as the published report has it."""
    return count_by(working_set, "pickup_borough", label, "number_of_pickups")


def dropoff_stats(
    working_set: DataFrame,
    by: str = "dropoff_zone",
    label: str = "zone",
    with_count: bool = False,
    fare: str = "fare_amount",
    distance: str = "trip_distance",
) -> DataFrame:
    """Mean fare and mean distance per dropoff place, optionally with a count.

    With ``with_count`` the count comes second: ``label, number_of_dropoffs,
    average_total_fare, average_trip_distance``.
    """
    aggs = [F.avg(fare).alias("average_total_fare"), F.avg(distance).alias("average_trip_distance")]
    if with_count:
        aggs.insert(0, _count_rows().alias("number_of_dropoffs"))
    return working_set.groupBy(F.col(by).alias(label)).agg(*aggs)


def dropoffs_by_zone(working_set: DataFrame) -> DataFrame:
    """Mean fare and distance per dropoff zone, without a count."""
    return dropoff_stats(working_set, "dropoff_zone", "zone")


def dropoffs_by_zone_counted(working_set: DataFrame) -> DataFrame:
    """Count, mean fare and mean distance per dropoff zone."""
    return dropoff_stats(working_set, "dropoff_zone", "zone", with_count=True)


def dropoffs_by_borough(working_set: DataFrame) -> DataFrame:
    """Count, mean fare and mean distance per dropoff borough."""
    return dropoff_stats(working_set, "dropoff_borough", "borough", with_count=True)


def route_counts(
    working_set: DataFrame, origin: str = "pickup_zone", destination: str = "dropoff_zone"
) -> DataFrame:
    """Trips per (origin, destination) pair: ``number_of_dropoffs``."""
    return working_set.groupBy(origin, destination).agg(_count_rows().alias("number_of_dropoffs"))


def rank_destinations(
    routes: DataFrame, origin: str = "pickup_zone", destination: str = "dropoff_zone"
) -> DataFrame:
    """Number each origin's destinations 1, 2, 3...: most trips first, ties by
    destination name in code-point order; no two share a rank."""
    w = Window.partitionBy(origin).orderBy(F.desc("number_of_dropoffs"), F.asc(destination))
    return routes.withColumn("rank", F.row_number().over(w))


def top_destinations(working_set: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent dropoff zones of each pickup zone, ranked without ties.

    Catalyst plans the rank filter as a per-partition group limit ahead of the
    window, so only the leading rows of each origin are sorted.
    """
    return rank_destinations(route_counts(working_set)).where(F.col("rank") <= k)


def _span_days(first: Column, last: Column) -> Column:
    return (F.datediff(last, first) + 1).cast("int")


def day_span(working_set: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """One row: calendar days from the first to the last pickup date, both included.

    An empty input gives one row with NULL.
    """
    return working_set.agg(
        _span_days(F.min(pickup_date(ts)), F.max(pickup_date(ts))).alias("days")
    )


def _over_all_groups() -> Window:
    # A window without partition keys. It only ever runs over aggregated rows
    # whose number is bounded by the hours of the day times the labels of the
    # fixed-size zone lookup, never over trips.
    return Window.partitionBy()


def trips_per_hour(
    working_set: DataFrame,
    days: int | None = None,
    by: list[str] | None = None,
    ts: str = "tpep_pickup_datetime",
) -> DataFrame:
    """Average trips per hour of day: the hour's row count divided by a day count.

    By default the divisor is the calendar-day span of the whole input, found
    in the same pass as the counts (each hourly group carries its first and last
    date). ``days`` replaces it with a fixed number. ``by`` splits the averages,
    for example by pickup borough, while the span stays that of the whole input.
    Hours without trips have no row.
    """
    keys = list(by or []) + [hour_of_day(ts).alias("hour_of_day")]
    if days is not None:
        return working_set.groupBy(*keys).agg(
            (_count_rows() / F.lit(float(days))).alias("average_trips")
        )
    grouped = working_set.groupBy(*keys).agg(
        _count_rows().alias("_trips"),
        F.min(pickup_date(ts)).alias("_first"),
        F.max(pickup_date(ts)).alias("_last"),
    )
    span = _span_days(F.min("_first").over(_over_all_groups()), F.max("_last").over(_over_all_groups()))
    names = list(by or []) + ["hour_of_day"]
    return grouped.select(*names, (F.col("_trips") / span).alias("average_trips"))


def trips_per_weekday_hour(working_set: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Average trips per (weekday, hour): the count divided by how many dates of
    the span fall on that weekday. ``weekday`` is 1 for Monday to 7 for Sunday."""
    date = pickup_date(ts)
    grouped = working_set.groupBy(
        (F.weekday(date) + 1).alias("weekday"), hour_of_day(ts).alias("hour_of_day")
    ).agg(_count_rows().alias("_trips"), F.min(date).alias("_first"), F.max(date).alias("_last"))
    first = F.min("_first").over(_over_all_groups())
    last = F.max("_last").over(_over_all_groups())
    # The first date on or after the span start that falls on this weekday.
    offset = F.pmod(F.col("weekday") - (F.weekday(first) + 1), F.lit(7))
    first_match = F.date_add(first, offset.cast("int"))
    occurrences = F.when(
        first_match <= last, F.floor(F.datediff(last, first_match) / 7) + 1
    ).otherwise(F.lit(0))
    return grouped.select(
        "weekday", "hour_of_day", (F.col("_trips") / occurrences).alias("average_trips")
    )


def trips_by_date_hour(working_set: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Trips per (pickup date, hour of day)."""
    return working_set.groupBy(
        pickup_date(ts).alias("pickup_date"), hour_of_day(ts).alias("hour_of_day")
    ).agg(_count_rows().alias("trips"))


def daily_trip_counts(
    working_set: DataFrame, ts: str = "tpep_pickup_datetime", fare: str = "fare_amount"
) -> DataFrame:
    """Trips and mean fare per pickup date."""
    return working_set.groupBy(pickup_date(ts).alias("pickup_date")).agg(
        _count_rows().alias("trips"), F.avg(fare).alias("average_total_fare")
    )


def price_per_mile(bins: DataFrame, min_trips: int = 3) -> DataFrame:
    """Mean fare per mile of each distance bin with at least ``min_trips`` trips.

    NULL for bin 0, the NULL bin and bins without a mean fare.
    """
    return bins.where(F.col("number_of_trips") >= min_trips).select(
        "trip_distance",
        "average_total_fare",
        "number_of_trips",
        F.try_divide(F.col("average_total_fare"), F.col("trip_distance").cast("double")).alias(
            "price_per_mile"
        ),
    )


def suggest_distance_cap(priced_bins: DataFrame, min_price: float = 2.0) -> DataFrame:
    """One row ``cap``: the lowest bin priced under ``min_price`` per mile, minus one.

    NULL when no bin is that cheap.
    """
    cheap = F.when(
        F.col("trip_distance").isNotNull()
        & F.col("price_per_mile").isNotNull()
        & (F.col("price_per_mile") < min_price),
        F.col("trip_distance"),
    )
    return priced_bins.agg((F.min(cheap) - 1).cast("int").alias("cap"))


def busiest_hour_per_zone(working_set: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """The hour with most pickups in each pickup zone, the earliest on a tie."""
    hourly = working_set.groupBy(
        F.col("pickup_zone").alias("zone"), hour_of_day(ts).alias("hour_of_day")
    ).agg(_count_rows().alias("number_of_pickups"))
    w = Window.partitionBy("zone").orderBy(F.desc("number_of_pickups"), F.asc("hour_of_day"))
    return (
        hourly.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select("zone", "hour_of_day", "number_of_pickups")
    )


def share_of_total(counts: DataFrame, count_name: str, share_name: str = "share") -> DataFrame:
    """Add each row's share of the column total. Runs over aggregated rows only."""
    total = F.sum(count_name).over(_over_all_groups())
    return counts.withColumn(share_name, F.col(count_name) / total)


def borough_pickup_share(working_set: DataFrame) -> DataFrame:
    """Pickups per pickup borough and their share of all pickups."""
    return share_of_total(
        count_by(working_set, "pickup_borough", "borough", "number_of_pickups"), "number_of_pickups"
    )


def route_share(routes: DataFrame) -> DataFrame:
    """Share of each pickup zone's trips that end in each dropoff zone."""
    total = F.sum("number_of_dropoffs").over(Window.partitionBy("pickup_zone"))
    return routes.select(
        "pickup_zone",
        "dropoff_zone",
        "number_of_dropoffs",
        (F.col("number_of_dropoffs") / total).alias("share"),
    )


def zone_net_flow(working_set: DataFrame) -> DataFrame:
    """Pickups, dropoffs and pickups minus dropoffs per zone, in one pass.

    Each trip contributes one (zone, role) entry per end, so one aggregation
    counts both roles without a join.
    """
    ends = working_set.select(
        F.explode(
            F.array(
                F.struct(F.col("pickup_zone").alias("zone"), F.lit(1).alias("p"), F.lit(0).alias("d")),
                F.struct(F.col("dropoff_zone").alias("zone"), F.lit(0).alias("p"), F.lit(1).alias("d")),
            )
        ).alias("e")
    )
    flows = ends.groupBy(F.col("e.zone").alias("zone")).agg(
        F.sum("e.p").cast("long").alias("pickups"), F.sum("e.d").cast("long").alias("dropoffs")
    )
    return flows.withColumn("net", F.col("pickups") - F.col("dropoffs"))


def borough_routes(working_set: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per (pickup borough, dropoff borough)."""
    return working_set.groupBy("pickup_borough", "dropoff_borough").agg(
        _count_rows().alias("trips"),
        F.avg("fare_amount").alias("average_total_fare"),
        F.avg("trip_distance").alias("average_trip_distance"),
    )


def top_pickup_zones(pickups: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup zones: rank 1 has most pickups, ties by zone name.

    The top ``k`` are taken per partition and merged (no global sort); only
    those ``k`` rows are then numbered.
    """
    order = [F.desc("number_of_pickups"), F.asc("zone")]
    top = pickups.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "zone", "number_of_pickups")


def distinct_taxis_by_zone(working_set: DataFrame) -> DataFrame:
    """Distinct non-NULL taxis and all trips per pickup zone."""
    return working_set.groupBy(F.col("pickup_zone").alias("zone")).agg(
        F.countDistinct("taxi_id").alias("taxis"), _count_rows().alias("trips")
    )


def taxi_activity(clean: DataFrame) -> DataFrame:
    """Trips, total fare and first and last pickup per non-NULL taxi."""
    return (
        clean.where(F.col("taxi_id").isNotNull())
        .groupBy("taxi_id")
        .agg(
            _count_rows().alias("trips"),
            F.sum("fare_amount").alias("total_fare"),
            F.min("tpep_pickup_datetime").alias("first_pickup"),
            F.max("tpep_pickup_datetime").alias("last_pickup"),
        )
    )


def tips_by_payment(working_set: DataFrame) -> DataFrame:
    """Per (pickup borough, payment type): trips, mean fare, mean tip and the tip
    rate, tips over fares summed across trips with both amounts and a positive fare.

    Needs ``payment_type`` and ``tip_amount`` next to the working-set columns.
    """
    priced = F.col("fare_amount").isNotNull() & F.col("tip_amount").isNotNull() & (F.col("fare_amount") > 0)
    return working_set.groupBy("pickup_borough", "payment_type").agg(
        _count_rows().alias("trips"),
        F.avg("fare_amount").alias("average_fare"),
        F.avg("tip_amount").alias("average_tip"),
        F.try_divide(F.sum(F.when(priced, F.col("tip_amount"))), F.sum(F.when(priced, F.col("fare_amount")))).alias(
            "tip_rate"
        ),
    )


def _timed(working_set: DataFrame, max_hours: float) -> DataFrame:
    """All rows with their duration in seconds as ``_s``, NULL without a usable meter
    time (dropoff after pickup, at most ``max_hours`` later)."""
    seconds = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return working_set.withColumn("_s", F.when((seconds > 0) & (seconds <= max_hours * 3600), seconds))


def _duration_stats() -> list[Column]:
    return [
        F.count("_s").alias("trips"),
        (F.avg("_s") / 60.0).alias("average_minutes"),
        (F.sum(F.when(F.col("_s").isNotNull(), F.col("trip_distance"))) / (F.sum("_s") / 3600.0)).alias("miles_per_hour"),
        F.count_if(F.col("_s").isNull()).alias("left_out"),
    ]


def route_durations(working_set: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Per (pickup zone, dropoff zone): trips with a usable meter time, their mean
    duration in minutes and overall speed (total distance over total time), and the
    number of trips left out for want of a usable time.

    Needs ``tpep_dropoff_datetime`` next to the working-set columns.
    """
    return _timed(working_set, max_hours).groupBy("pickup_zone", "dropoff_zone").agg(*_duration_stats())


def speed_by_hour(working_set: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Per pickup hour of day: trips with a usable meter time (dropoff after
    pickup, at most ``max_hours`` later), their mean duration in minutes and the
    overall speed in miles per hour (total distance over total time), and the number
    of trips left out for want of a usable time.

    Needs ``tpep_dropoff_datetime`` next to the working-set columns.
    """
    return _timed(working_set, max_hours).groupBy(hour_of_day().alias("hour_of_day")).agg(*_duration_stats())
