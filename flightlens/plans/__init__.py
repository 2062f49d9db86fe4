"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and
returns a DataFrame. The module-level instants are the jobs' default
parameters (the live day of the landed data is 2026-03-02, UTC)."""
