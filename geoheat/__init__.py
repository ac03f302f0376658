"""geoheat: spatial queries and space-time hot spots of taxi pickups on Spark.

Where to start:

* ``geoheat.plans``: end-to-end jobs over a folder of tables, e.g.
  ``hotcell_jobs.top_scored_cells(spark, tables_dir)`` or
  ``zone_jobs.hot_zone_analysis(spark, tables_dir, output_path)``.
* ``geoheat.operators``: the DataFrame operators the jobs are made of
  (``decode``, ``spatial``, ``grid``, ``hotspots``, ``clusters``,
  ``estimate``), usable on any DataFrame with the right columns.
* ``geoheat.functions``: column expressions for geometry text and
  distances, and ``register_sql`` for the st_* SQL functions.
* ``geoheat.sources``: table and text readers, CSV sinks, the shared folder.
* ``geoheat.streaming``: Structured Streaming jobs over landed trip files.
"""
