"""A keyed table split by a hash of its keys, of which a batch rewrites only what it touches.

Each part of the table is a folder of Parquet files, and a catalog view reads the current folder
of every part.  A batch reads the parts that its keys fall into, writes their successors into new
folders and then replaces the view in one catalog call.  So readers see a batch as a whole or not
at all, and a failed batch leaves the table as it was.  The view also names the last batch that it
holds, which makes replays harmless.  Folders that the view no longer names may be removed once no
reader uses them.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Parts of a table; choose it so that a part has about a gigabyte.
PARTS = 32


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def _part(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def current_folders(spark: SparkSession, table: str) -> dict[int, str]:
    """The folder of each part that has rows, relative to the table's folder."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'View Text'").first()
    named = re.search(r"/\{(.*)\}`", described["data_type"]).group(1)
    return {int(folder.rsplit("=", 1)[1]): folder for folder in named.split(",") if "=" in folder}


def _publish(spark: SparkSession, table: str, base: str, folders: dict[int, str], keys: Sequence[str], parts: int, batch: int) -> None:
    properties = {"base": base, "keys": ",".join(keys), "parts": parts, "batch": batch}
    listed = ", ".join(f"'{name}' = '{value}'" for name, value in properties.items())
    # The empty folder keeps the braces valid and the columns known while no part has rows.
    chosen = ",".join(["empty", *(folders[part] for part in sorted(folders))])
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ({listed}) AS SELECT * FROM parquet.`{base}/{{{chosen}}}`")


def _write_parts(rows: DataFrame, base: str, keys: Sequence[str], parts: int) -> dict[int, str]:
    """Writes the rows by part into a new folder and returns the folders of the parts."""
    spark, version = rows.sparkSession, uuid.uuid4().hex[:12]
    rows.withColumn("__part", _part(keys, parts)).repartition("__part").write.partitionBy("__part").parquet(f"{base}/{version}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/{version}")
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [status.getPath().getName() for status in listed if status.isDirectory()]
    return {int(name.rsplit("=", 1)[1]): f"{version}/{name}" for name in names}


def create_keyed_table(rows: DataFrame, table: str, base: str, keys: Sequence[str], parts: int = PARTS) -> None:
    """Creates the table with its first rows, in the new folder ``base``."""
    spark = rows.sparkSession
    rows.limit(0).coalesce(1).write.parquet(f"{base}/empty")
    _publish(spark, table, base, _write_parts(rows, base, keys, parts), keys, parts, -1)


def merge_batch(spark: SparkSession, table: str, batch: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[int]:
    """Applies a batch and returns the parts it rewrote; none if the table already holds it.

    ``merge(current, batch)`` gets the rows of the touched parts and must return all of them with
    the batch applied, no row with keys of another part.  Batches come in order of their ids.
    """
    known = _properties(spark, table)
    keys, parts, base = known["keys"].split(","), int(known["parts"]), known["base"]
    if batch_id <= int(known["batch"]):
        return []
    folders = current_folders(spark, table)
    touched = sorted(row[0] for row in batch.select(_part(keys, parts)).distinct().collect())
    current = spark.read.parquet(f"{base}/empty", *(f"{base}/{folders[part]}" for part in touched if part in folders))
    made = _write_parts(merge(current, batch), base, keys, parts) if touched else {}
    _publish(spark, table, base, folders | made, keys, parts, batch_id)
    return touched


def replace_rows(table: str, rows: DataFrame) -> list[int]:
    """Puts rows in the place of those with the same keys, keeps all others and returns the rewritten parts.

    Doing it again with the same rows leaves the table's rows as they are.  Keys of ``rows`` must be
    unique and not null.
    """
    spark = rows.sparkSession
    known = _properties(spark, table)
    rows = rows.persist()
    try:
        return merge_batch(spark, table, rows, int(known["batch"]) + 1,
                           lambda current, new: current.join(new, known["keys"].split(","), "left_anti").unionByName(new))
    finally:
        rows.unpersist()
