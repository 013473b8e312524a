"""Test helpers for building inputs and comparing results."""

import re
import uuid
from contextlib import contextmanager
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellartext.operators.matrix import TermMatrix
from cellartext.operators.storing import materialize
from cellartext.sources.schemas import INPUT_SCHEMAS, to_ddl
from cellartext.sources.tables import Outputs
from cellartext.sources.versions import VersionedFolder

with_edge_case_data = pytest.mark.parametrize("data_dir", ["odd_dir"], indirect=True)
with_both_datasets = pytest.mark.parametrize(
    "data_dir", ["shared_dir", "odd_dir"], indirect=True
)


def frame(spark, rows, schema):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct_type = StructType.fromDDL(
        schema if isinstance(schema, str) else to_ddl(schema)
    )
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_term_matrix(spark, vectors):
    """Convert a dense array to a TermMatrix, using row indices as document IDs."""
    dense = np.asarray(vectors, dtype=float)
    cells = [(row, term, dense[row, term]) for row, term in zip(*dense.nonzero())]
    cells += [(row, None, None) for row in range(len(dense)) if not dense[row].any()]
    vocabulary = frame(
        spark,
        [(f"w{term}", term) for term in range(dense.shape[1])],
        "word string, term bigint",
    )
    return TermMatrix(
        frame(spark, cells, "document bigint, term bigint, value double"),
        materialize(vocabulary),
        len(cells),
    )


def collect_sorted_rows(df):
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def to_pandas_by_document(df):
    return to_pandas(df).set_index("document").sort_index()


def make_synthetic_topic_counts(n_documents, document_length, seed=0):
    """Sample word counts for each document ``d`` from topic ``d % 3``.

    Each topic has ten exclusive words, plus ten words shared by all topics.
    """
    rng = np.random.default_rng(seed)
    topic_words = np.kron(np.eye(3), np.ones(10))
    common_words = np.ones((3, 10))
    word_probs = np.hstack([topic_words, common_words]) * (1 + np.arange(40) % 10)
    word_probs /= word_probs.sum(axis=1, keepdims=True)
    return np.array(
        [
            rng.multinomial(document_length, word_probs[d % 3])
            for d in range(n_documents)
        ]
    )


def evaluate_expression(spark, expression, texts):
    """Evaluate a column expression on each text and return the values in input order."""
    df = frame(spark, list(enumerate(texts)), "id int, text string")
    return [row[1] for row in sorted(df.select("id", expression(df.text)).collect())]


def read_output_table(spark, output_dir, name):
    """Read a job's output table as a pandas DataFrame."""
    return to_pandas(Outputs(spark, str(output_dir)).table(name).read())


def fail_before_commit(table, label=None):
    """Return a patch that fails table writes after the data files but before the commit marker."""
    original_publish = VersionedFolder.publish

    def patched_publish(folder, write, version_label=None, origin=None):
        def write_then_fail(path):
            write(path)
            raise OSError("made-up failure")

        should_fail = folder.path.endswith(f"/{table}") and label in (
            None,
            version_label,
        )
        return original_publish(
            folder, write_then_fail if should_fail else write, version_label, origin
        )

    return mock.patch.object(VersionedFolder, "publish", patched_publish)


def override_partitioning(spark, n_partitions, batch_rows):
    """Temporarily set the shuffle partition count and Arrow batch size, with AQE coalescing off."""
    overrides = {
        "spark.sql.shuffle.partitions": n_partitions,
        "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    return _override_spark_conf(spark, overrides)


def override_split_size(spark, n_bytes):
    """Temporarily set the input file split size to ``n_bytes``."""
    overrides = {
        "spark.sql.files.maxPartitionBytes": n_bytes,
        "spark.sql.files.openCostInBytes": 0,
    }
    return _override_spark_conf(spark, overrides)


@contextmanager
def _override_spark_conf(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def recorded_plans(spark):
    """Yield a list that is filled on exit with the final physical plan of each executed query."""
    sc = spark.sparkContext._jsc.sc()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        sc.listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 300), 300
        )
        return {
            e.executionId(): e for e in map(executions.apply, range(executions.size()))
        }

    plans = []
    baseline_id = max(get_recent_executions(), default=-1)
    yield plans
    for execution_id, execution in get_recent_executions().items():
        if execution_id > baseline_id:
            tree, *nodes = execution.physicalPlanDescription().split("\n\n(")
            final_node_ids = re.findall(
                r"\((\d+)\)", tree.split("== Initial Plan ==")[0]
            )
            plans.append(
                "".join(
                    f"\n({node}"
                    for node in nodes
                    if node.partition(")")[0] in final_node_ids
                )
            )


def connect_tables(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in INPUT_SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(df, connection, query):
    """Assert that the DataFrame and the SQL result have the same column names, types and rows.

    Row order is ignored, and doubles are compared with a tolerance for rounding.
    """
    actual = df.toArrow()
    expected = pa.table(connection.cursor().sql(query))
    assert [(f.name, str(f.type).split(",")[0]) for f in actual.schema] == [
        (f.name, str(f.type).split(",")[0]) for f in expected.schema
    ]
    assert_same_rows(
        actual.to_pandas(),
        expected.cast(
            pa.schema(f.with_nullable(True) for f in actual.schema)
        ).to_pandas(),
    )


def assert_same_rows(actual, expected):
    assert list(actual.columns) == list(expected.columns)
    sort_columns = sorted(
        actual.columns, key=lambda name: actual[name].dtype.kind == "f"
    )
    actual, expected = (
        pdf.sort_values(sort_columns, ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=1e-9
    )


@contextmanager
def recorded_stages(spark):
    """Yield a list that is filled on exit with the metrics of each executed stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    stages.extend(
        map(status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids))
    )


def total_io_bytes(stages):
    """Return the sum of shuffle write, disk spill and output bytes across the stages."""
    return sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )


def get_shuffled_columns(plans):
    """Return the names of all columns shuffled in the given plans."""
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", "".join(plans))
    return set(re.findall(r"(\w+)#", "".join(exchange_inputs)))
