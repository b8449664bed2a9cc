"""Published tables: a rerun replaces every table together; an uncommitted run stays invisible."""

import pytest
from pyspark.sql import functions as F

from kitchenledger.plans import cleaning, datasets, quality
from kitchenledger.plans.datasets import load_diner_tables
from kitchenledger.session import dataset_path
from kitchenledger.sources.sinks import latest_run, publish_tables, read_published
from kitchenledger.streaming import jobs as streaming
from tests.compare import data_dir


def test_rerun_replaces_and_partial_run_is_invisible(spark, tmp_path):
    root = str(tmp_path / "ds")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(3,)], "x int")
    run1 = publish_tables(spark, root, {"a": first, "b": first})
    assert read_published(spark, root, "a").count() == 2
    run2 = publish_tables(spark, root, {"a": second, "b": second})
    assert latest_run(spark, root) == run2 != run1
    assert read_published(spark, root, "b").count() == 1
    # A run that wrote its tables but stopped before committing is never read.
    second.write.parquet(f"{root}/_runs/99999999999999999999-stopped/a")
    assert latest_run(spark, root) == run2


def test_load_keeps_every_row_and_reruns_replace(spark, tmp_path):
    root = str(tmp_path / "diner")
    src = data_dir("odd")
    counts = dict(tuple(r) for r in load_diner_tables(spark, src, root).collect())
    again = dict(tuple(r) for r in load_diner_tables(spark, src, root).collect())
    assert counts == again
    raw = spark.read.parquet(f"{src}/diner_purchases.parquet")
    assert counts["diner_purchases"] == raw.count()
    written = read_published(spark, root, "diner_purchases")
    assert written.exceptAll(raw).count() == 0 and raw.exceptAll(written).count() == 0


def test_sorted_answers_keep_order(spark, tmp_path):
    from kitchenledger.plans.runs import loyalty_answers_run
    from kitchenledger.sources.tables import RawTables

    t = RawTables(spark, data_dir("sf0.01"))
    root = str(tmp_path / "answers")
    loyalty_answers_run(spark, t.diner_purchases, t.menu, t.members, root).collect()
    visits = [r.number_of_visit for r in read_published(spark, root, "customer_visit_days").collect()]
    assert visits == sorted(visits, reverse=True)


def test_sorted_answers_are_written_in_ranges_and_read_in_order(spark, tmp_path):
    root = str(tmp_path / "ranges")
    rows = spark.range(200_000, numPartitions=8).select(F.xxhash64("id").alias("x"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        run = publish_tables(spark, root, {"a": rows.orderBy("x")}, ordered=["a"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "ranges" / "_runs" / run / "a").glob("part-*.parquet"))) > 1
    back = [r.x for r in read_published(spark, root, "a").collect()]
    assert len(back) == 200_000 and back == sorted(back)


WRITING_JOBS = {
    "order-lines": cleaning.clean_order_lines_job,
    "trips": cleaning.clean_trips_job,
    "delivery-clean": cleaning.clean_delivery_tables_job,
    "diner-dataset": datasets.load_diner_tables_job,
    "delivery-dataset": datasets.load_delivery_tables_job,
    "delivery-report": quality.validate_delivery_inputs_job,
    "diner-report": quality.validate_diner_inputs_job,
}


@pytest.mark.parametrize("name", WRITING_JOBS)
def test_jobs_replace_their_tables(spark, name):
    source = data_dir("odd")
    first = sorted(map(str, WRITING_JOBS[name](spark, source).collect()))
    root = dataset_path(spark, name, source)
    before = latest_run(spark, root)
    assert sorted(map(str, WRITING_JOBS[name](spark, source).collect())) == first
    assert latest_run(spark, root) > before


def test_streaming_jobs_resume(spark):
    source = data_dir("odd")
    for job in (streaming.stream_dispatch_dedup_job, streaming.stream_runner_success_job):
        first = sorted(map(str, job(spark, source).collect()))
        assert first and sorted(map(str, job(spark, source).collect())) == first


def test_load_fails_on_unreadable_types(spark, tmp_path):
    from kitchenledger.plans.datasets import load_diner_tables

    src = tmp_path / "bad"
    # Made-up rows whose product ids are text, which the declared bigint type cannot read.
    spark.createDataFrame([("C1", "x")], "customer_id string, product_id string").write.parquet(
        str(src / "diner_purchases.parquet")
    )
    spark.createDataFrame([(1, "dish", 3)], "product_id bigint, product_name string, price int").write.parquet(
        str(src / "menu.parquet")
    )
    spark.createDataFrame([("C1", None)], "customer_id string, join_date date").write.parquet(
        str(src / "members.parquet")
    )
    with pytest.raises(Exception):
        load_diner_tables(spark, str(src), str(tmp_path / "out")).collect()
