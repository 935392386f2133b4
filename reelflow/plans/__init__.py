"""Whole jobs. Each public job takes ``(spark, data_dir)``, reads the raw
tables under ``data_dir`` and returns its result DataFrame; jobs that land
tables write them under :func:`reelflow.session.output_root`."""
