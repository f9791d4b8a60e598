"""Streams over part files that arrive in two waves, with a restart between."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loomkit.models.trees import save_model
from loomkit.operators import elements
from loomkit.plans.titles import fit_title_text_model, score_candidates
from loomkit.sources import readings as rd
from loomkit.sources.tables import SCHEMAS, read_table, read_table_stream, table_path
from loomkit.streaming import jobs
from loomkit.streaming.runner import run_available
from tests.tables import element, page, write_tables


def append(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(
        table_path(folder, name)
    )


def element_waves():
    first = [element(1, p, "H1" if p == 0 else "DIV", 121 if p == 0 else 227, 15, 15, 15,
                     25 * (p + 1), 300, 40, 20, "title" if p == 0 else "unknown", 60 + p)
             for p in range(5)]
    second = [first[0], first[3],  # repeated deliveries
              element(1, 9, "A", 65, 80, -10, 80, 10, 60, 20, 8, "unknown", 1),  # hours late
              element(2, 0, "H1", 121, 15, 15, 15, 25, 300, 40, 20, "title", 200),
              element(7, 0, "P", 80, 1, 1, 1, 1, 1, 1, 1, None, 201)]  # unknown page
    third = [element(2, 1, "P", 80, 15, 15, 15, 400, 300, 40, 0, "unknown", 202), second[3]]
    return [first, second, third]


def test_element_stream_resumes_without_repeats(spark, scratch):
    src = f"{scratch}/src"
    pages = [page(1, "a.example", "testing"), page(2, "b.example", "training")]
    write_tables(spark, src, {"crawled_pages": pages})
    pages_df = read_table(spark, src, "crawled_pages")
    waves = element_waves()
    for wave in waves[:2]:
        append(spark, src, "page_elements", wave)
    table, ck = f"{scratch}/elements", f"{scratch}/ck"

    def run():
        stream = read_table_stream(spark, src, "page_elements", max_files_per_trigger=1)
        return jobs.load_elements_stream(stream, pages_df, table, ck)

    assert run().count() == 8
    append(spark, src, "page_elements", waves[2])
    got = run()
    want = elements.labelled_elements(read_table(spark, src, "page_elements"), pages_df)
    assert got.count() == 9
    assert got.select("page_id", "position").distinct().count() == 9
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_hourly_counts_and_scores_survive_restart(spark, scratch):
    src = f"{scratch}/src"
    pages = [page(1, "a.example", "testing"), page(2, "b.example", "training")]
    write_tables(spark, src, {"crawled_pages": pages})
    pages_df = read_table(spark, src, "crawled_pages")
    waves = element_waves()
    model_path = f"{scratch}/model"
    training = [element(3, p, "H1" if p % 3 == 0 else "DIV", 121 if p % 3 == 0 else 227, 1, 1, 15,
                        25 * p, 1, 1, 5, "title" if p % 3 == 0 else "unknown") for p in range(12)]
    train_pages = spark.createDataFrame([page(3, "c.example", "training")], SCHEMAS["crawled_pages"])
    labelled = elements.labelled_elements(
        spark.createDataFrame(training, SCHEMAS["page_elements"]), train_pages
    )
    model = fit_title_text_model(labelled)
    save_model(model, model_path)
    for wave in waves[:2]:
        append(spark, src, "page_elements", wave)

    def run():
        hours = jobs.hourly_element_counts(
            read_table_stream(spark, src, "page_elements", max_files_per_trigger=1),
            pages_df, f"{scratch}/hours", f"{scratch}/ck_hours",
        )
        scores = jobs.score_elements_stream(
            read_table_stream(spark, src, "page_elements", max_files_per_trigger=1),
            pages_df, model_path, f"{scratch}/scores", f"{scratch}/ck_scores",
        )
        return hours, scores

    run()
    append(spark, src, "page_elements", waves[2])
    hours, scores = run()
    batch = elements.labelled_elements(read_table(spark, src, "page_elements"), pages_df)
    want_hours = batch.groupBy(jobs.utc_hour(F.col("captured_at")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("elements"),
        F.count_if(elements.is_candidate() & (F.col("dataset") == "testing")).alias("candidates"),
    )
    assert sorted(hours.collect()) == sorted(want_hours.collect())
    want_scores = score_candidates(model, batch).select(*jobs.SCORED_COLUMNS)
    assert sorted(scores.collect()) == sorted(want_scores.collect())


def test_hvac_stream_counts_each_line_once(spark, scratch):
    src = f"{scratch}/src"
    lines = [
        [("hvac/a.csv", 1, "3/1/2026,0:09:06,66,100,16,16,3"),
         ("hvac/a.csv", 2, "Date,Time,TargetTemp,ActualTemp,System,SystemAge,BuildingID"),
         ("hvac/a.csv", 3, "3/1/2026,0:10:06,66,60,16,16,3")],
        [("hvac/b.csv", 1, "3/1/2026,0:09:06,66,100,16,16,1"),
         ("hvac/b.csv", 2, "bad line")],
        [("hvac/c.csv", 1, "3/1/2026,0:09:06,70,71,1,1,1"),
         ("hvac/c.csv", 2, "3/1/2026,0:09:06,70,71,1,1,1")],
    ]
    for wave in lines[:2]:
        append(spark, src, "hvac_lines", wave)

    def run():
        stream = read_table_stream(spark, src, "hvac_lines", max_files_per_trigger=1)
        return jobs.hvac_label_counts(stream, f"{scratch}/out", f"{scratch}/ck")

    run()
    append(spark, src, "hvac_lines", lines[2])
    got = {r["building_id"]: (r["readings"], r["hot"]) for r in run().collect()}
    batch = rd.labelled_readings(read_table(spark, src, "hvac_lines"))
    want = {
        r["building_id"]: (r["n"], r["h"])
        for r in batch.groupBy("building_id").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("h")
        ).collect()
    }
    assert got == want == {"3": (2, 1), "1": (3, 3)}
    quarantined = spark.read.parquet(f"{scratch}/out/quarantine")
    assert quarantined.count() == 1


def test_stream_reader_takes_a_file_or_a_folder(spark, scratch):
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from loomkit.session import local_path

    single = local_path(f"{scratch}/single")
    os.makedirs(single)
    pq.write_table(
        pa.table({"probe_id": pa.array([1, 2], pa.int64()), "system_info": ["2 3", None]}),
        table_path(single, "system_probes"),
    )
    folder = f"{scratch}/folder"
    append(spark, folder, "system_probes", [(3, "4 5")])
    append(spark, folder, "system_probes", [(4, "6 7")])
    for name, tables in (("single_file", single), ("part_files", folder)):
        stream = read_table_stream(spark, tables, "system_probes")
        query = (
            stream.writeStream.format("memory").queryName(name)
            .option("checkpointLocation", f"{scratch}/ck_{name}")
            .trigger(availableNow=True).start()
        )
        query.awaitTermination()
        assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 2


def test_batches_of_a_stream_with_state_are_planned_adaptively(spark, scratch):
    write_tables(spark, f"{scratch}/src", {"page_elements": element_waves()[0]})
    pages = spark.createDataFrame([page(1, "a.example", "testing")], SCHEMAS["crawled_pages"])
    plans = []

    def keep_plan(batch, batch_id):
        enriched = jobs.enrich(batch, pages)
        assert len(enriched.collect()) == 5
        plans.append(enriched._jdf.queryExecution().executedPlan().toString())

    stream = jobs.unique_elements(read_table_stream(spark, f"{scratch}/src", "page_elements"))
    run_available(stream, f"{scratch}/ck", keep_plan)
    assert plans and all("AdaptiveSparkPlan" in p for p in plans)


def test_stored_batches_that_lack_a_column_raise(spark, scratch):
    schema = "page_id bigint, position int"
    wanted = spark.createDataFrame([], schema).schema
    assert jobs.read_batches(spark, f"{scratch}/none", wanted).count() == 0
    spark.range(5).withColumnRenamed("id", "page_id").write.parquet(f"{scratch}/broken")
    with pytest.raises(AnalysisException):
        jobs.read_batches(spark, f"{scratch}/broken", wanted)
