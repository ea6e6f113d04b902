"""The jobs: each a function of ``(spark, data_dir)`` over the tables of a data folder."""
