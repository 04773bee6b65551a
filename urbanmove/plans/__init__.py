"""The jobs, one module per subject; each job is ``name(spark, data_dir) -> DataFrame``."""
