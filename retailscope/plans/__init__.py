"""Jobs: each wires operators to a directory of Parquet tables.

Every job has the signature ``job(spark, data_dir) -> DataFrame`` and reads
only the tables it names, so its work grows with them.
"""
