"""Helpers for comparing Spark results with DuckDB and with plain Python."""

import re
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import takewhile

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenshelf.sources.tables import SCHEMAS


def at(hours):
    """Return the timestamp `hours` hours after 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(hours=hours)


def create_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples. `schema` is a DDL string or an input table name."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_df(
        spark, enumerate(values), f"place int, value {data_type}"
    ).repartition(2)
    rows = df.select("place", function(df["value"])).collect()
    return [result for _, result in sorted(rows, key=lambda row: row.place)]


@contextmanager
def settings(spark, values):
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    assert _describe_schema(actual.schema) == _describe_schema(expected.schema)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_keys, actual_floats = _sort_rows(actual, float_cols)
    expected_keys, expected_floats = _sort_rows(expected, float_cols)
    for actual_key, expected_key in zip(actual_keys, expected_keys):
        assert actual_key == expected_key
    np.testing.assert_allclose(actual_floats, expected_floats, rtol=1e-9, atol=1e-12)


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_plan_nodes(df):
    """Execute a DataFrame and return the nodes of its final physical plan, with their metrics."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return nodes


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the plan of every query run in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        newest_first = status_store.executionsList().reverseIterator()
        while newest_first.hasNext():
            yield newest_first.next()

    baseline_id = next((execution.executionId() for execution in iter_executions()), -1)
    yield plans
    recent = takewhile(
        lambda execution: execution.executionId() > baseline_id, iter_executions()
    )
    plans += [execution.physicalPlanDescription() for execution in recent]


def get_exchanged_columns(plans):
    """Return the names of all columns shuffled or broadcast in the given plans."""
    inputs = re.findall(r"\(\d+\) (?:Broadcast)?Exchange\nInput .*", "\n".join(plans))
    return set(re.findall(r"(\w+)#", " ".join(inputs)))


def count_scanned_rows(df, column):
    """Execute a DataFrame and count the rows read by Parquet scans that output `column`."""
    scans = (
        node
        for node in get_plan_nodes(df)
        if node.nodeName().startswith("Scan parquet")
    )
    matching_scans = (
        scan for scan in scans if f"{column}#" in scan.output().toString()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)


def _describe_schema(schema):
    def describe_type(arrow_type):
        if pa.types.is_list(arrow_type):
            return f"list of {arrow_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)

    return [(field.name, describe_type(field.type)) for field in schema]


def _sort_rows(table, float_cols):
    def get_sort_values(name):
        column = table[name]
        if name in float_cols:
            return column.is_null().to_pylist()
        return (
            column.cast("int64") if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    keys = [repr(row) for row in zip(*map(get_sort_values, table.column_names))]
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return [keys[i] for i in order], [
        table[name].to_numpy()[order] for name in float_cols
    ]
