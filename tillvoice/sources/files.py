"""Hadoop file system operations that the DataFrame API lacks. None of them deletes data."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


class Folder:
    """A location on the cluster's file system or object store."""

    def __init__(
        self, spark: SparkSession, location: str, parent: "Folder | None" = None
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._to_path = (
            parent._to_path
            if parent
            else getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        )
        self._path = self._to_path(self.location)
        self._files = (
            parent._files
            if parent
            else self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.location}/{name}", self)

    def uri(self) -> str:
        """Return the fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this location."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this location."""
        return self._files.getContentSummary(self._path).getLength()

    def folder_names(self) -> list[str]:
        """Return the names of the immediate subdirectories."""
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._path)
            if status.isDirectory()
        ]

    def count_matches(self) -> int:
        """Count the paths that match this location as a glob pattern."""
        return len(self._files.globStatus(self._path) or [])

    def read_bytes(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Atomically write a new file at this location. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._to_path(f"{self.location}.draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise (FileExistsError if self.exists() else OSError)(
                f"cannot create {self.location}"
            )


def require_source(spark: SparkSession, location: str) -> None:
    """Raise ``FileNotFoundError`` if a path or glob matches nothing, so that a job fails before writing output."""
    if not Folder(spark, location).count_matches():
        raise FileNotFoundError(f"no input at {location}")


def uri_to_path(uri: Column | str = "_metadata.file_path") -> Column:
    """Decode a file URI into a path that Spark readers accept. Defaults to the URI of the file being scanned."""
    without_empty_host = F.regexp_replace(uri, r"\A(\w+):///", "$1:/")
    return F.url_decode(F.replace(without_empty_host, F.lit("+"), F.lit("%2B")))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of ``df``, including empty files. The listing stays in the JVM."""
    spark = df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def escape_partition_value(value: Column) -> Column:
    """Escape a partition value the way Spark does in partition directory names."""

    def escape_character(character: Column) -> Column:
        encoded = F.format_string("%%%02X", F.ascii(character))
        return F.when(character.rlike(_PARTITION_ESCAPE_PATTERN), encoded).otherwise(
            character
        )

    escaped = F.array_join(
        F.transform(F.regexp_extract_all(value, F.lit("(?s)."), 0), escape_character),
        "",
    )
    return F.when(value.rlike(_PARTITION_ESCAPE_PATTERN), escaped).otherwise(value)
