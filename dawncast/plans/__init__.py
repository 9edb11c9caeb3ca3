"""Entry points. Each takes ``(spark, data_dir)`` and returns a DataFrame derived from the raw tables in ``data_dir``.

Entry points that write also take ``output_dir``, materialise their dependencies first, and return rows read back from
their output. Without ``output_dir`` they write to a new directory under ``spark.checkpoint.dir``.

To reuse earlier runs instead, ``from_stored`` reads an entry point's existing input from ``output_dir``, and
``feature_dir``, ``model_dir`` and ``log_dir`` point to stored features, models or a forecast log. A missing table in
any of these directories raises an error.
"""
