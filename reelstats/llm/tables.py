"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.session import work_dir


#: Rows that go to a Python worker at a time. Texts can be long, and Spark's default of 10,000
#: would have every worker hold tens of megabytes of them.
BATCH_ROWS = 1_000


def texts_of(documents: DataFrame) -> DataFrame:
    """doc_id (as long) and text of ``documents``, for operators that read texts in Python.

    Limits the session's Arrow batches to BATCH_ROWS rows, unless they are smaller already.
    """
    conf, name = documents.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text")


def plain_names(documents: DataFrame) -> DataFrame:
    """``documents`` with all columns but doc_id and text renamed, so that none clashes with an operator's own."""
    return documents.toDF(*(c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(documents.columns)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint root and read it back.

    The copy survives lost executors and cuts the lineage, so that several
    later steps can read a result that is made once.
    """
    path = work_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
