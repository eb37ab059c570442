"""Where jobs keep their outputs, and small file-system helpers.

Jobs write under one shared folder: the session's ``spark.checkpoint.dir``.
A cluster must set it to shared storage; a local session that doesn't uses a
folder inside the SQL warehouse directory. Each run takes a fresh sub-folder, so a
job never overwrites data it did not make.

File operations go through Hadoop's ``FileSystem``, so the same code works on
local disks, HDFS and object stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "gamepulse"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stored tables and exports."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/{WORK_SUBDIR}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _hadoop_conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def _path(spark: SparkSession, path: str):
    p = _jvm(spark).org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(_hadoop_conf(spark))


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _path(spark, path)
    fs.mkdirs(p)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def join_files(spark: SparkSession, head: bytes, sources: list[str], target: str) -> None:
    """Write ``head`` and then the content of ``sources`` to the file ``target``.

    The bytes go to a new file beside the target, which then takes its name, so
    a stop never leaves a cut-off target. On a local disk the raw file system is
    used, and no ``.crc`` file appears.
    """
    jvm, conf = _jvm(spark), _hadoop_conf(spark)
    path, fs = _path(spark, target)
    local = jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(fs)
    fs = fs.getRawFileSystem() if local else fs
    made = jvm.org.apache.hadoop.fs.Path(path.getParent(), f".{path.getName()}.{uuid.uuid4().hex}")
    out = fs.create(made, False)
    try:
        out.write(head)
        for source in sources:
            p, source_fs = _path(spark, source)
            data = source_fs.open(p)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(data, out, conf, False)
            finally:
                data.close()
    finally:
        out.close()
    if local:
        if not fs.rename(made, path):
            raise OSError(f"could not put {target} in place")
        return
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), conf).rename(made, path, options)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created (staging output), never anything else."""
    p, fs = _path(spark, path)
    fs.delete(p, True)
