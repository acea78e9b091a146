"""Session settings and shared work folders."""

from __future__ import annotations


import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tastemap") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only when none is configured.

    On a cluster the folder comes from ``spark.checkpoint.dir`` (a shared file
    system).  Only a local-mode session without that setting gets a fresh folder
    on the local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _parent_of_checkpoint(current)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tastemap jobs")
    folder = tempfile.mkdtemp(prefix="tastemap-ckpt-")
    sc.setCheckpointDir(folder)
    return folder


def _parent_of_checkpoint(path: str) -> str:
    # SparkContext appends a random sub-folder to the configured checkpoint dir.
    return path.rstrip("/").rsplit("/", 1)[0]


#: Session setting naming the shared folder for tables the jobs write (optional).
WORK_ROOT_CONF = "spark.tastemap.workRoot"


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for tables a job writes: ``spark.tastemap.workRoot`` if set, else
    ``tastemap-work`` under the shared checkpoint location."""
    root = spark.conf.get(WORK_ROOT_CONF, None)
    if not root:
        root = ensure_checkpoint_dir(spark).rstrip("/") + "/tastemap-work"
    return "/".join([root.rstrip("/"), *parts])


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work location."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def is_local_path(path: str) -> bool:
    return path.startswith("/") or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(conf).exists(hpath)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below a folder; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hpath)
    return [f.getPath().getName() for f in found if f.isDirectory()]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file (used as a completion marker)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a small file written by :func:`write_marker`."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(conf).open(hpath)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Short digest of a dataset's file listing (names, sizes, times)."""
    import hashlib

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    digest = hashlib.sha1(path.encode())
    it = fs.listFiles(hpath, True)
    entries = []
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    for e in sorted(entries):
        digest.update(e.encode())
    return digest.hexdigest()[:16]




_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Stages that run Python on executors (``mapInPandas``, ``applyInPandas``)
    unpickle functions defined in this package.  The package is zipped, written
    to the shared work folder and added with ``addPyFile``, so workers need no
    separate installation.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = work_dir(spark, "pyfiles", f"{key}-{uuid.uuid4().hex[:8]}", "tastemap.zip")
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(target)
    out = hpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(hpath, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)
