"""Prebuilt jobs that run on a directory of input tables.

Every job is a function ``job(spark, data_dir, out_dir=None)`` that returns a DataFrame. Its outputs
(stores, indexes, results, quarantined rows, checkpoints) are written under ``out_dir``, which
defaults to a new directory inside ``spark.checkpoint.dir``. Texts are embedded with the word
vectors in the ``token_vectors`` table unless the job is given a ``model``.

The ``*_sql`` modules contain equivalent DuckDB SQL queries, which the tests use as reference
implementations for the jobs.
"""
