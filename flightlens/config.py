"""Default parameters of the telemetry jobs.

Every job takes these as keyword arguments; the defaults describe the
collector as it is deployed (a poll of the coverage box every 10 seconds).
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class BoundingBox:
    """Coverage area in degrees; edges are inclusive."""

    min_lat: float = 38.0
    max_lat: float = 43.0
    min_lon: float = -78.0
    max_lon: float = -70.0


COVERAGE_BOX = BoundingBox()

FETCH_INTERVAL_S = 10
# The live detector runs a cycle this often (s).
DETECTION_INTERVAL_S = 10
# Acceleration (m/s²) above which a pair of observations is implausible.
ACCEL_THRESHOLD = 2.0
# Longest gap (s) over which two observations are still comparable.
MAX_GAP_S = 25.0
# Detection re-reads this much history (s) on every cycle.
LOOKBACK_S = 85
# An aircraft is active when heard within this many seconds.
ACTIVE_WINDOW_S = 30
# Anomalies stay on the map this long (s) after detection.
ANOMALY_TTL_S = 300
# Stored history is kept this long (s).
RETENTION_S = 24 * 3600
# Feed refresh cadence (s) of the map.
REFRESH_S = 10
# The alert pop-up forgets shown events once it remembers more than this.
ALERT_MEMORY = 500
