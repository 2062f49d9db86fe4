"""flightlens: aircraft-telemetry analytics on Spark DataFrames.

The package cleans and de-duplicates position reports, flags implausible
speed changes with their evidence, assigns positions to airspace sectors with
a point-in-polygon join and publishes the fleet view as tables and GeoJSON,
over full history or as Structured Streaming jobs.
"""

__version__ = "0.1.0"
