"""Spark jobs against their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os

import duckdb
import pytest

from textclf.plans import article_jobs, report_jobs
from textclf.sql import ORACLE_SQL

JOBS = {
    "articles_upsert": article_jobs.articles_upsert,
    "labelled_table": article_jobs.labelled_table,
    "word_list": article_jobs.word_list,
    "kfold_assign": article_jobs.kfold_assign,
    "index_labels": article_jobs.index_labels,
    "predictions_read": report_jobs.predictions_read,
    "accuracy": report_jobs.accuracy,
    "f1_averages": report_jobs.f1_averages,
    "class_report": report_jobs.class_report,
    "class_dictionary": report_jobs.class_dictionary,
    "decode_labels": report_jobs.decode_labels,
    "topic_confusions": report_jobs.topic_confusions,
    "classifier_summary": report_jobs.classifier_summary,
    "fold_metrics": report_jobs.fold_metrics,
    "fold_metrics_head": report_jobs.fold_metrics_head,
    "kfold_by_column": article_jobs.kfold_by_column,
    "minmax_scale": article_jobs.minmax_scale,
}


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ["articles", "word_lists", "predictions", "embeddings"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    df = JOBS[name](spark, tables_dir)
    columns = df.columns
    got = sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)
    rel = _duck(tables_dir).sql(ORACLE_SQL[name])
    index = {c: i for i, c in enumerate(rel.columns)}
    want = sorted((tuple(_norm(row[index[c]]) for c in columns) for row in rel.fetchall()), key=repr)
    assert got == want
