"""Tokenization on Unicode default word boundaries (UAX #29), inside the JVM.

Spark bundles ICU with its Chinese, Japanese, Thai, Lao, Khmer and Burmese dictionaries, but no SQL
function exposes its word iterator: ``sentences`` follows Java's older rules. This module exposes
it through a small Java UDF. The UDF is compiled on first use with Janino, Spark's codegen
compiler, so neither this package nor the cluster needs a build step.
"""

import io
import uuid
import zipfile
from importlib import resources

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cellartext.functions.text import Splitter
from cellartext.session import get_checkpoint_dir
from cellartext.sources.files import StoragePath

_SQL_NAME = "unicode_words"
_CLASS = "cellartext.UnicodeWords"
_RESULT_TYPE = "array<struct<start: int, word: string>>"


def unicode_words(spark: SparkSession, text: Column | str) -> Column:
    """Return the lowercase segments that contain a letter or digit, as ``start`` and ``word``.

    "It's 6,000 full-bodied" yields it's, 6,000, full and bodied. Combining marks stay with their
    letters, and scripts written without spaces are segmented by dictionary. ``start`` is the
    1-based code point offset in the lowercased text. The result is locale-independent.
    """
    register_unicode_words(spark)
    return F.call_function(_SQL_NAME, text)


def make_unicode_splitter(spark: SparkSession) -> Splitter:
    """Create a tokenizer for the counting operators: :func:`unicode_words` without offsets."""
    register_unicode_words(spark)
    return lambda text: F.call_function(_SQL_NAME, text)["word"]


def register_unicode_words(spark: SparkSession) -> None:
    """Register the ``unicode_words(text)`` SQL function unless the session already has it."""
    if spark.catalog.functionExists(_SQL_NAME):
        return
    jar_path = f"{get_checkpoint_dir(spark)}/unicode-words-{uuid.uuid4().hex}.jar"
    StoragePath(spark, jar_path).write_bytes(_build_jar(spark))
    spark.sql(f"ADD JAR '{jar_path}'")
    jvm_session = spark._jsparkSession
    jvm_types = spark._jvm.org.apache.spark.sql.types
    java_udf = (
        jvm_session.sharedState().jarClassLoader().loadClass(_CLASS).newInstance()
    )
    jvm_session.udf().register(
        _SQL_NAME, java_udf, jvm_types.DataType.fromDDL(_RESULT_TYPE)
    )


def _build_jar(spark: SparkSession) -> bytes:
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        resources.files(__package__).joinpath("UnicodeWords.java").read_text()
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        jar.writestr(
            f"{_CLASS.replace('.', '/')}.class", compiler.getBytecodes()[_CLASS]
        )
    return buffer.getvalue()
