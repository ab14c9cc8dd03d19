"""CSV snapshot landing: headed CSV extracts named by symbol, dataset and time.

A snapshot is one headed CSV file ``<root>/<source>/<dataset>/<name>.csv``
with ``<name>`` = ``<symbol>_<dataset>_<yyyyMMdd_HHmmss>`` (UTC).  Writing
runs one partitioned Spark write for all symbols into a staging folder of
this run, one file per snapshot, and then gives each file its snapshot name
with a file-system rename (metadata only; no data passes the driver).

Reading recovers symbol, dataset and time from the file name by matching the
known dataset names (symbols may contain dots or underscores, so splitting on
underscores is ambiguous) and binds CSV columns by header name, never by
position.  Folders written by a plain partitioned write
(``<dataset>/source=<s>/snapshot=<name>/part-*.csv``) are read as well.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quantlake.functions.dates import utc_instant

TIME_FORMAT = "yyyyMMdd_HHmmss"
#: Files that get their snapshot name at the same time.
MOVES_AT_ONCE = 16

# Dataset names of landed extracts; history datasets also name a lookback
# period and a bar interval.
FIXED_DATASETS = ("daily_adjusted", "company_overview", "company_info", "income_statement",
                  "balance_sheet", "cash_flow", "historical_multiple")
HISTORY_PERIODS = ("1d", "5d", "1mo", "3mo", "6mo", "1y", "2y", "5y", "10y", "ytd", "max")
HISTORY_INTERVALS = ("1m", "2m", "5m", "15m", "30m", "60m", "90m", "1h", "1d", "5d", "1wk", "1mo",
                     "3mo")

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def dataset_pattern() -> str:
    """Regular expression splitting a snapshot name into symbol, dataset and time."""
    history = (f"historical_(?:{'|'.join(HISTORY_PERIODS)})_(?:{'|'.join(HISTORY_INTERVALS)})")
    names = "|".join([*FIXED_DATASETS, history])
    return rf"^(.+?)_({names})_([0-9]{{8}}_[0-9]{{6}})$"


def snapshot_name(symbol: Column, dataset: str, at: Column) -> Column:
    """The snapshot name ``<symbol>_<dataset>_<yyyyMMdd_HHmmss>``."""
    return F.concat_ws("_", symbol, F.lit(dataset), F.date_format(at, TIME_FORMAT))


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _snapshot_file(part: str, root: str, dataset: str) -> str:
    """Where the staged file ``.../source=<source>/snapshot=<name>/part-*`` belongs."""
    source, name = (unquote(folder.split("=", 1)[1]) for folder in part.split("/")[-3:-1])
    # A symbol may hold a slash, which no file name can.
    return f"{root}/{source}/{dataset}/" + name.replace("%", "%25").replace("/", "%2F") + ".csv"


def _name_file(fs, path, part: str, target: str) -> None:
    if fs.exists(path(target)) or not fs.rename(path(part), path(target)):
        raise FileExistsError(f"{target} can't be written; its rows stay in {part}")


def write_csv_snapshots(df: DataFrame, root: str, dataset: str, at: Column,
                        source: Column | None = None, columns: list[str] | None = None) -> str:
    """Write one headed CSV file per (source, symbol, snapshot time) of ``df``.

    ``at`` gives each row's snapshot time as a UTC wall-clock
    ``timestamp_ntz`` (formatting it does not depend on the session zone).  Returns ``root``; files land
    in ``<root>/<source>/<dataset>/``.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    columns = columns or [c for c in df.columns if c != "source"]
    staged = df.select(*columns,
                       (source if source is not None else F.lit("unknown")).alias("source"),
                       snapshot_name(F.col("symbol"), dataset, at).alias("snapshot"))
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    # Tasks put their files into the staging folder themselves, so that the driver doesn't move each one twice.
    (staged.repartition("source", "snapshot").write.mode("errorifexists")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2")
     .partitionBy("source", "snapshot").options(**_CSV_OPTIONS).csv(staging))
    jvm, base, fs = _fs(spark, staging)
    path = jvm.org.apache.hadoop.fs.Path
    parts = [st.getPath().toString() for st in fs.globStatus(path(f"{staging}/source=*/snapshot=*/part-*"))]
    targets = [_snapshot_file(part, root, dataset) for part in parts]
    for folder in {target.rsplit("/", 1)[0] for target in targets}:
        fs.mkdirs(path(folder))

    with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
        list(pool.map(lambda part, target: _name_file(fs, path, part, target), parts, targets))
    fs.delete(base, True)
    return root


def _uri_decode(c: Column) -> Column:
    """Decode a URI path segment (a literal '+' stays a plus sign)."""
    return F.url_decode(F.regexp_replace(c, r"\+", "%2B"))


def read_csv_snapshots(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of every snapshot under ``path`` with symbol, dataset, snapshot time and source.

    ``schema`` is the layout of the files (column names as in their header).
    """
    jvm, _, fs = _fs(spark, path)
    partitioned = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/source=*"))
    reader = spark.read.options(**_CSV_OPTIONS).option("enforceSchema", "false")
    if partitioned:
        rows = reader.schema(schema + ", source string, snapshot string").csv(path)
        name = F.col("snapshot")
    else:
        rows = (reader.schema(schema).option("recursiveFileLookup", "true")
                .option("pathGlobFilter", "*.csv").csv(path))
        name = _uri_decode(F.regexp_extract(F.col("_metadata.file_name"), r"^(.*)\.csv$", 1))
        name = F.replace(F.replace(name, F.lit("%2F"), F.lit("/")), F.lit("%25"), F.lit("%"))
        folders = F.split(F.col("_metadata.file_path"), "/")
        rows = rows.withColumn("source", _uri_decode(F.element_at(folders, -3)))
    pattern = dataset_pattern()
    data_cols = [c for c in rows.columns if c not in ("symbol", "source", "snapshot")]
    return (rows.withColumn("_name", name)
            .withColumn("symbol", F.regexp_extract("_name", pattern, 1))
            .withColumn("dataset", F.regexp_extract("_name", pattern, 2))
            .withColumn("snapshot_at",
                        utc_instant(F.to_timestamp_ntz(F.regexp_extract("_name", pattern, 3),
                                                       F.lit(TIME_FORMAT))))
            .select("symbol", "dataset", "snapshot_at", *data_cols, "source"))
