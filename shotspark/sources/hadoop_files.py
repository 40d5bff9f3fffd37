"""Access raw files on any Hadoop-compatible file system from tasks, using Spark's credentials.

Python workers can't call the Hadoop FileSystem API, so three small Java UDFs do it instead. They are
compiled on first use with Spark's bundled Janino compiler, so the package needs no build step.
"""

from dataclasses import dataclass
from importlib.resources import files
from io import BytesIO
from typing import Any
from weakref import WeakKeyDictionary
from zipfile import ZipFile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import call_udf, inline, timestamp_millis
from pyspark.sql.types import ArrayType, DataType

from shotspark.functions.values import pushdown_barrier
from shotspark.schemas import BIGINT, BINARY, BOOLEAN, STRING, struct
from shotspark.storage import join_path, create_scratch_folder, write_text_file

_ENTRY_SCHEMA = struct(
    location=STRING, modified_at=BIGINT, bytes=BIGINT, is_folder=BOOLEAN
)

_class_loaders: WeakKeyDictionary[SparkSession, Any] = WeakKeyDictionary()


@dataclass(frozen=True)
class HadoopFiles:
    """Access to the files under ``root``. Each ``location`` is a fully qualified Hadoop path."""

    root: str

    def entries(self, folders: DataFrame) -> DataFrame:
        """List the immediate children of each ``location``."""
        children = _call_java_udf(
            folders, "Entries", ArrayType(_ENTRY_SCHEMA), "location"
        )
        modified_at = timestamp_millis("modified_at")
        return folders.select(inline(children)).withColumn("modified_at", modified_at)

    def with_content(self, splits: DataFrame) -> DataFrame:
        """Add each split's bytes as a ``content`` column."""
        content = _call_java_udf(
            splits, "Content", BINARY, "location", "header_bytes", "offset", "end"
        )
        return splits.withColumn("content", pushdown_barrier(content))

    def write(self, contents: DataFrame) -> DataFrame:
        """Return one row per file; evaluating a row writes its ``content`` to its ``location``."""
        return contents.select(
            _call_java_udf(contents, "Store", STRING, "location", "content")
        )


def _call_java_udf(
    df: DataFrame, name: str, return_type: DataType, *columns: str
) -> Column:
    """Register and call a Java UDF with the session's current Hadoop configuration."""
    java_session = df.sparkSession._jsparkSession
    jvm = df.sparkSession._jvm
    constructor_args = df.sparkSession.sparkContext._gateway.new_array(jvm.Object, 1)
    hadoop_conf = java_session.sessionState().newHadoopConf()
    constructor_args[0] = jvm.org.apache.spark.util.SerializableConfiguration(
        hadoop_conf
    )
    udf_class = _get_class_loader(df.sparkSession).loadClass(
        f"shotspark.HadoopFiles${name}"
    )
    java_udf = udf_class.getConstructors()[0].newInstance(constructor_args)
    udf_name = f"shotspark_{name}"
    java_session.udf().register(
        udf_name, java_udf, java_session.parseDataType(return_type.json())
    )
    return call_udf(udf_name, *columns)


def _get_class_loader(spark: SparkSession) -> Any:
    """Return the UDF class loader, compiling on first use and shipping a JAR via shared storage."""
    if spark not in _class_loaders:
        compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
        compiler.cook(files(__package__).joinpath("HadoopFiles.java").read_text())
        with ZipFile(archive := BytesIO(), "w") as jar:
            for class_name, bytecode in compiler.getBytecodes().items():
                jar.writestr(class_name.replace(".", "/") + ".class", bytes(bytecode))
        jar_path = join_path(
            create_scratch_folder(spark, "functions", lasting=True),
            "shotspark-files.jar",
        )
        write_text_file(spark, jar_path, archive.getvalue())
        spark.sql(f'ADD JAR "{jar_path}"')
        _class_loaders[spark] = compiler.getClassLoader()
    return _class_loaders[spark]
