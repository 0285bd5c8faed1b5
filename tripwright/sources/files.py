"""Where the three inputs of the trip jobs live."""

from __future__ import annotations

import os
from dataclasses import dataclass


@dataclass(frozen=True)
class TripInputs:
    """Paths of the trip records, the erasure requests and the zone lookup.

    Each path may be a file, a folder of part files or a glob that Spark can read.
    The requests and the lookup may also be CSV, with a path that ends in ``.csv``.
    """

    trips: str
    erasure_requests: str
    zone_cells: str

    @classmethod
    def in_folder(cls, folder: str) -> "TripInputs":
        """The standard layout: ``trip_records``, ``erasure_requests`` and
        ``zone_cells`` Parquet tables side by side in one folder."""
        return cls(
            trips=os.path.join(folder, "trip_records.parquet"),
            erasure_requests=os.path.join(folder, "erasure_requests.parquet"),
            zone_cells=os.path.join(folder, "zone_cells.parquet"),
        )
