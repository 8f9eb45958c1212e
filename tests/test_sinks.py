"""Writers are safe to rerun: the same batch twice stores each record once."""

from __future__ import annotations

import tempfile
from barsmith.operators.bars import daily_bars
from barsmith.sinks.records import publish_records, published_records, unpublishable_responses
from barsmith.sources.tables import read_table
from tests.conftest import tables_dir


def test_published_and_unpublishable_cover_every_response(spark):
    responses = read_table(spark, tables_dir("sf0.01"), "api_responses")
    published = published_records(responses)
    assert published.count() + unpublishable_responses(responses).count() == responses.count()
    assert published.where("data LIKE '%\\n%' OR data LIKE '%\\t%'").count() == 0
    import json
    for row in published.join(responses, "response_id").select("data", "body").collect():
        assert json.loads(row.data) == json.loads(row.body)


def test_publishing_twice_adds_nothing(spark):
    responses = read_table(spark, tables_dir("sf0.001"), "api_responses")
    published = published_records(responses)
    early = published.where("response_id % 2 = 0")
    for fmt in ["parquet", "json"]:
        target = f"{tempfile.mkdtemp(prefix='published-')}/stream"
        assert publish_records(early, target, fmt) == early.count()
        assert publish_records(published, target, fmt) == published.count() - early.count()
        assert publish_records(published, target, fmt) == 0
        stored = spark.read.schema(published.schema).format(fmt).load(target)
        assert sorted(stored.select("response_id", "data").collect()) == sorted(published.select("response_id", "data").collect())
