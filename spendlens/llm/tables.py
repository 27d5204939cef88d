"""Reading the corpus tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

# Characters that separate words: the space and the controls from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, for a column that is dropped again."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet``, on any file system Spark can read."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
