"""Every job on empty tables, and on tables whose rows are null but for their ids."""

from __future__ import annotations

import pytest

from repopulse.llm import jobs
from repopulse.session import new_run_dir

TABLES = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
          "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
          "pages": "page_id long, url string, html string",
          "conversations": "conv_id long, turn long, role string, text string"}
JOBS = (jobs.toxicity_job, jobs.near_duplicates_job, jobs.warc_round_trip_job, jobs.url_verdicts_job,
        jobs.token_files_job, jobs.quality_job, jobs.secrets_job, jobs.contamination_job, jobs.packing_job,
        jobs.main_text_job)


@pytest.mark.parametrize("ids", [(), (1, 2)])
def test_jobs_on_tables_without_content(spark, ids):
    folder = new_run_dir(spark, "test")
    for name, schema in TABLES.items():
        rows = [(i, *[None] * schema.count(",")) for i in ids]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    for job in JOBS:
        assert job(spark, folder).count() == len(ids), job.__name__
    assert jobs.conversation_digests(jobs.table(spark, folder, "conversations")).count() == len(ids)
