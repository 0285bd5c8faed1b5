"""Readers and writers for the trip, erasure and zone inputs."""

from tripwright.sources.erasure import (
    erasure_ids,
    parse_erasure_requests,
    read_erasure_requests,
    rejected_erasure_requests,
)
from tripwright.sources.files import TripInputs
from tripwright.sources.trips import TRIP_COLUMNS, check_trip_schema, read_trips
from tripwright.sources.zones import ZONE_SCHEMA, read_zone_cells, zone_lookup

__all__ = [
    "TRIP_COLUMNS",
    "TripInputs",
    "ZONE_SCHEMA",
    "check_trip_schema",
    "erasure_ids",
    "parse_erasure_requests",
    "read_erasure_requests",
    "read_trips",
    "read_zone_cells",
    "rejected_erasure_requests",
    "zone_lookup",
]
