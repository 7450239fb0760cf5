"""The analyses: each public function takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder holding the change log (``change_records.parquet``) and
the table copies. Modules: ``activity`` (volumes, lags, per-key activity),
``fields`` (typed views, routing, field edits, encoding), ``inserts`` (insert
windows and late drops), ``quality`` (health checks), ``transactions``,
``replicas`` (tables rebuilt from the log), ``snapshots`` (capture from table
copies), ``sketches`` (estimates, forecast, anomalies) and ``streams`` (the
streaming jobs run over a stored log). ``sql/`` holds DuckDB SQL that states
the results of many of them independently, for tests.
"""
