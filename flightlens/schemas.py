"""Column lists of the stored tables."""

POSITION_COLUMNS = ["seq", "icao24", "callsign", "velocity", "heading", "last_contact",
                    "longitude", "latitude"]

PAIR_COLUMNS = ["icao24", "callsign", "prev_velocity", "new_velocity", "prev_contact",
                "last_contact", "time_gap_seconds"]

EVIDENCE_COLUMNS = ["icao24", "callsign", "prev_velocity", "new_velocity", "delta_v",
                    "time_gap_seconds", "implied_accel", "threshold", "prev_contact",
                    "last_contact"]

ANOMALY_COLUMNS = EVIDENCE_COLUMNS + ["detected_at"]

ANOMALY_SCHEMA = ("icao24 string, callsign string, prev_velocity double, new_velocity double, "
                  "delta_v double, time_gap_seconds double, implied_accel double, threshold double, "
                  "prev_contact timestamp, last_contact timestamp, detected_at timestamp")

SNAPSHOT_POSITION_SCHEMA = ("snapshot_id long, slot int, icao24 string, callsign string, "
                            "velocity double, heading double, last_contact timestamp, "
                            "longitude double, latitude double")

ALERT_SCHEMA = "icao24 string, last_contact timestamp, summary string, alert string"

CHANGE_LOG_SCHEMA = "batch_id int, as_of timestamp, icao24 string, status string"

SECTOR_COLUMNS = ["sector_id", "code", "name", "rings", "min_lon", "min_lat", "max_lon",
                  "max_lat"]

KEY = ["icao24", "last_contact"]
