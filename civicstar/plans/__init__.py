"""End-to-end jobs.  Functions named after a job take ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables named ``<table>.parquet``; jobs that
store results write them under the warehouse root (see ``civicstar.session``).
"""
