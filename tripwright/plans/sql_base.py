"""Shared SQL building blocks for the reference SQL of the queries.

The reference SQL restates what a query returns in plain SQL over the three
raw tables, registered as views named ``trip_records``, ``erasure_requests``
and ``zone_cells``. It is written in a portable dialect (run with DuckDB in the
tests) and serves only as an independent check of the DataFrame jobs.
"""

# Valid erasure ids: trimmed of space, tab, CR and LF, an optional sign and
# ASCII digits, within int range.
ERASURE_IDS_CTE = """
erasure_text AS (
    SELECT request_id, requested_at, taxi_id AS raw_id,
           trim(taxi_id, ' ' || chr(9) || chr(13) || chr(10)) AS id_text
    FROM erasure_requests
),
erasure_parsed AS (
    SELECT request_id, requested_at, raw_id, id_text,
           CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]+')
                THEN TRY_CAST(id_text AS INTEGER) END AS taxi_id
    FROM erasure_text
),
erasure_ids AS (
    SELECT DISTINCT taxi_id FROM erasure_parsed WHERE taxi_id IS NOT NULL
)"""

# Clean trips: report period, positive distance (NaN passes), erased taxis removed.
CLEAN_TRIPS_CTE = ERASURE_IDS_CTE + """,
clean AS (
    SELECT t.* FROM trip_records t
    WHERE t.tpep_pickup_datetime BETWEEN TIMESTAMP '2015-01-15 00:00:00'
                                     AND TIMESTAMP '2015-02-15 00:00:00'
      AND t.trip_distance > 0
      AND NOT EXISTS (SELECT 1 FROM erasure_ids e WHERE e.taxi_id = t.taxi_id)
)"""


def working_set_cte(extra_columns: tuple[str, ...] = ("taxi_id", "vendor_id")) -> str:
    """The working set (capped at 65 miles, both ends labelled through the
    lookup) as common table expressions ending in ``ws``, with extra trip columns."""
    extra = "".join(f", c.{name}" for name in extra_columns)
    return CLEAN_TRIPS_CTE + f""",
lookup AS (
    SELECT lower(hex(h3_index)) AS cell, zone, borough FROM zone_cells
),
ws AS (
    SELECT p.zone AS pickup_zone, p.borough AS pickup_borough, d.zone AS dropoff_zone,
           c.fare_amount, c.trip_distance, d.borough AS dropoff_borough,
           c.tpep_pickup_datetime{extra}
    FROM clean c
    JOIN lookup p ON c.pickup_h3_index = p.cell
    JOIN lookup d ON c.dropoff_h3_index = d.cell
    WHERE c.trip_distance <= 65
      AND p.zone IS NOT NULL AND p.borough IS NOT NULL
      AND d.zone IS NOT NULL AND d.borough IS NOT NULL
)"""


WORKING_SET_CTE = working_set_cte()


def with_ctes(*parts: str) -> str:
    """``WITH`` the given common table expressions, then the query body (last part)."""
    *ctes, body = parts
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip()
