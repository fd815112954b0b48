"""GPU-cluster usage, waste and cost analytics on Spark.

The package turns a GPU scheduler trace (jobs, tasks, worker runs, sensor
readings, machine inventory and machine metrics), landed price quotes and a
stream of usage ticks into the answers a FinOps team needs: how much allocated
GPU time goes unused, what it costs per team, role and GPU type, what demand
looks like hour by hour, and whether owning hardware beats renting it.

Layout:

* ``sources``   - typed readers and writers for the trace and its landing area.
* ``functions`` - column expressions shared by many operators (time, ratios,
  workload classes).
* ``operators`` - DataFrame-to-DataFrame operators, grouped by subject.
* ``plans``     - jobs that bind operators to a folder of tables and, where the
  job publishes something, write it.
* ``streaming`` - Structured Streaming jobs over the usage-tick feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
