"""Every job with a SQL statement returns exactly what DuckDB computes from it."""

import pytest

from loglens.plans import jobs
from loglens.streaming import jobs as streams
from loglens.plans.reference_sql import available, reference_sql

from helpers import assert_same_rows, duck, duck_rows, spark_rows

ORDERED = {"busiest_hours_top5", "busiest_days_top10", "top_error_nodes"}


def _job(name):
    return getattr(jobs, name, None) or getattr(streams, name)


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    df = _job(name)(spark, data_dir)
    date_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "date"]
    cols, want = duck_rows(duck(data_dir), reference_sql(name), date_cols)
    assert cols == df.columns
    assert_same_rows(spark_rows(df), want, ordered=name in ORDERED)
