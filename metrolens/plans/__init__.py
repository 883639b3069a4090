"""Jobs: each public function takes ``(spark, base_dir)`` — the folder of
landed Parquet tables — and returns the job's result DataFrame.  Functions
named ``write_*`` also persist results (and quarantine tables) to a folder."""
