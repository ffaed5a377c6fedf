"""Small files and folder listings through Spark's own file systems."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    fs, jpath = _fs(spark, path)
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath)) if fs.exists(jpath) else []


def list_folders(spark: SparkSession, root: str, depth: int) -> list[str]:
    """Folders exactly ``depth`` levels below ``root``, as paths relative to it."""
    fs, jpath = _fs(spark, root)
    if depth == 0 or not fs.exists(jpath):
        return [""] if depth == 0 else []
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root.rstrip("/") + "/*" * depth)
    return ["/".join(st.getPath().toString().rstrip("/").split("/")[-depth:])
            for st in fs.globStatus(pattern) or [] if st.isDirectory()]


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file; fails if it exists. It may be seen before it is whole."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that appears whole or not at all; fails if it exists."""
    folder, name = path.rsplit("/", 1)
    pending = f"{folder}/.{name}.pending"
    fs, jpending = _fs(spark, pending)
    stream = fs.create(jpending, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    gateway, jvm = spark.sparkContext._gateway, spark.sparkContext._jvm
    options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(jpending.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(jpending, jvm.org.apache.hadoop.fs.Path(path), options)


def set_time(spark: SparkSession, path: str, millis: int) -> None:
    """Give a file the time of change by which streams order it."""
    fs, jpath = _fs(spark, path)
    fs.setTimes(jpath, millis, -1)
