"""Session-level helpers: the shared work folder and Hadoop file-system access.

Jobs that must write intermediate results (snapshots, warehouse clones,
stream checkpoints, cut lineage) write under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``. It is read from the session and never
replaced; a job fails with a clear message when it is not set.
"""

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs that write intermediate data need "
            "a folder shared by all executors"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tickvault-{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def write_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty object at ``path`` (a completion marker such as ``_SUCCESS``)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Creates a small file; returns whether it did, which it does not if the file exists already.

    The text is written under another name first, so no one reads half of it. A rename never replaces a file in a
    distributed file system; on a local disk it would, so there the file gets a second name instead.
    """
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    draft = _fs(spark, f"{p.getParent().toString()}/.{uuid.uuid4().hex}")[1]
    out = fs.create(draft, False)
    out.write(text.encode())
    out.close()
    if fs.getUri().getScheme() == "file":
        try:
            os.link(draft.toUri().getPath(), p.toUri().getPath())
            created = True
        except FileExistsError:
            created = False
    else:
        created = not fs.exists(p) and bool(fs.rename(draft, p))
    if fs.exists(draft):
        fs.delete(draft, False)
    return created


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def first_lines(spark: SparkSession, addresses: list[str], threads: int = 16) -> list[tuple[str, str | None]]:
    """``(path, first line that is not blank)`` of text files, given by their encoded addresses.

    Only the beginning of each file is read; compressed files are opened by their suffix.
    """
    jvm = spark.sparkContext._jvm
    address_of, path_of = jvm.java.net.URI, jvm.org.apache.hadoop.fs.Path  # looked up once, as that takes long
    lines_of, text_of = jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def read(address: str) -> tuple[str, str | None]:
        path = path_of(address_of(address))
        source, codec = path.getFileSystem(conf).open(path), codecs.getCodec(path)
        reader = lines_of(text_of(source if codec is None else codec.createInputStream(source), "UTF-8"))
        try:
            while (line := reader.readLine()) is not None and not line.strip():
                pass
            return path.toString(), line
        finally:
            reader.close()

    with ThreadPoolExecutor(threads) as pool:
        return list(pool.map(read, addresses))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """The names of the visible files and folders in a folder, in order; none if it does not exist."""
    fs, p = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(name for name in names if name[0] not in "._")


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Moves a file or folder to a new place, whose parent folder is made when missing."""
    fs, p = _fs(spark, path)
    target = _fs(spark, to)[1]
    fs.mkdirs(target.getParent())
    if not fs.rename(p, target):
        raise OSError(f"cannot move {path} to {to}")


def set_modified(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, p = _fs(spark, path)
    fs.setTimes(p, int(epoch_millis), -1)


def set_all_modified(spark: SparkSession, times: dict[str, int], threads: int = 16) -> None:
    """Sets the modification times (epoch ms) of many files, several at once."""
    path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # looked up once, as that takes long
    conf = spark.sparkContext._jsc.hadoopConfiguration()

    def put(item: tuple[str, int]) -> None:
        path = path_of(item[0])
        path.getFileSystem(conf).setTimes(path, int(item[1]), -1)

    with ThreadPoolExecutor(threads) as pool:
        list(pool.map(put, times.items()))


def matching_paths(spark: SparkSession, pattern: str) -> list[tuple[str, bool]]:
    """``(path, is a folder)`` of everything that a path pattern matches."""
    fs, p = _fs(spark, pattern)
    return [(st.getPath().toString(), bool(st.isDirectory())) for st in fs.globStatus(p) or []]


def list_objects(spark: SparkSession, root: str) -> list[tuple[str, int, int]]:
    """Every file under ``root`` at any depth, as ``(path, size, modified epoch ms)``.

    Unlike Spark's file sources this keeps zero-byte and ``_``-prefixed
    objects, so completion markers are visible. Listing is a metadata call on
    the driver; it returns one entry per object, never file contents.
    """
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return out
