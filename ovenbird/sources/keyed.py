"""Keyed tables that can be updated in part and replaced without a moment's absence.

A keyed table's rows are dealt by a hash of their key into a fixed number of buckets, a
folder each.  A small list file names the folder that holds each bucket at present.  An
update writes new folders for the buckets it touches and then publishes a new list, so

- the files of all other buckets stay as they are,
- a reader sees the table as one list names it, before or after a change, never between,
- of two writers that started from the same list, the second one fails and changes nothing.

Folders that no list names any more are left for the owner to remove once no reader uses them.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenbird.operators.mutations import update_by_key
from ovenbird.sources.tables import list_names

BUCKETS = 64
LISTS = "_lists"


class ConcurrentChangeError(RuntimeError):
    """Another writer has changed the table since it was read."""


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _current(spark: SparkSession, root: str) -> tuple[int, dict]:
    """Number and content of the newest list; number 0 where there is no table yet."""
    numbers = [int(n[:-5]) for n in list_names(spark, f"{root}/{LISTS}") if n.endswith(".json")]
    if not numbers:
        return 0, {}
    path = f"{root}/{LISTS}/{max(numbers):012d}.json"
    return max(numbers), json.loads(spark.read.text(path, wholetext=True).first()[0])


def _publish(spark: SparkSession, root: str, number: int, content: dict) -> None:
    """Write list ``number`` under another name and rename it, which fails where it exists."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs_path = jvm.org.apache.hadoop.fs.Path
    draft = fs_path(f"{root}/{LISTS}/.draft-{uuid.uuid4().hex}")
    out = draft.getFileSystem(conf).create(draft)
    out.write(json.dumps(content).encode())
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(draft.toUri(), conf)
    try:
        context.rename(draft, fs_path(f"{root}/{LISTS}/{number:012d}.json"), options)
    except Py4JJavaError as error:
        raise ConcurrentChangeError(f"{root} was changed by another writer") from error


def _write(rows: DataFrame, root: str, key: str, buckets: int) -> str:
    folder = f"data/{uuid.uuid4().hex}"
    dealt = rows.withColumn("_bucket", _bucket(key, buckets)).repartition("_bucket")
    dealt.write.partitionBy("_bucket").parquet(f"{root}/{folder}")
    return folder


def _read(spark: SparkSession, root: str, content: dict, chosen: set[int] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(content["schema"])
    paths = [f"{root}/{folder}/_bucket={bucket}" for bucket, folder in content["folders"].items()
             if chosen is None or int(bucket) in chosen]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _written(spark: SparkSession, root: str, folder: str) -> dict[str, str]:
    return {name.partition("=")[2]: folder for name in list_names(spark, f"{root}/{folder}")
            if name.startswith("_bucket=")}


def replace_keyed(rows: DataFrame, root: str, key: str, buckets: int = BUCKETS) -> None:
    """Make ``rows`` the whole content of the keyed table at ``root``, which need not exist.

    ``rows`` may be read from that same table.
    """
    spark = rows.sparkSession
    number, _ = _current(spark, root)
    folder = _write(rows, root, key, buckets)
    _publish(spark, root, number + 1, {"key": key, "buckets": buckets, "schema": rows.schema.jsonValue(),
                                       "folders": _written(spark, root, folder)})


def read_keyed(spark: SparkSession, root: str) -> DataFrame:
    """The keyed table at ``root`` as its newest list names it; later changes don't affect it."""
    number, content = _current(spark, root)
    if not number:
        raise FileNotFoundError(f"no keyed table at {root}")
    return _read(spark, root, content)


def update_keyed(spark: SparkSession, root: str, updates: DataFrame, columns: list[str]) -> list[int]:
    """Set ``columns`` from ``updates`` where the key matches; returns the rewritten buckets.

    ``updates`` has at most one row per key; unknown keys are ignored, and buckets in which
    no key is known are not rewritten.  At most one number for each bucket is collected.
    """
    number, content = _current(spark, root)
    if not number:
        raise FileNotFoundError(f"no keyed table at {root}")
    key, buckets = content["key"], content["buckets"]
    named = {r[0] for r in updates.select(_bucket(key, buckets)).distinct().collect()}
    known = _read(spark, root, content, named).join(updates.select(key), key, "left_semi")
    touched = {r[0] for r in known.select(_bucket(key, buckets)).distinct().collect()}
    if touched:
        changed = update_by_key(_read(spark, root, content, touched), updates, key, columns)
        folder = _write(changed, root, key, buckets)
        folders = content["folders"] | _written(spark, root, folder)
        _publish(spark, root, number + 1, content | {"folders": folders})
    return sorted(touched)
