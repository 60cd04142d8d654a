"""The field report over made-up API responses, and fetching files that are missing at first."""

import os

from lakecurate.plans.api_fields import declared_paths, document_field_report
from lakecurate.plans.resumable_fetch import fetch_resumably
from lakecurate.schemas import CUSTOMER_DOCUMENT


def test_undeclared_fields_are_listed_with_their_types(spark):
    bodies = ['[{"customer_id": "A", "contact": {"fax": null}, "tags": [1, [2.5], {}]}, {"customer_id": 7}, 8]',
              '\n{"customer_id": "A", "Customer_id": true}', '[{"lost": 1}', '[{"lost": NaN}]', None, '"text"']
    responses = spark.createDataFrame([(200, b) for b in bodies] + [(500, '{"error": 1}')], "status int, body string")
    got = {(r.path, r.json_type): (r.occurrences, r.documents, r.declared) for r in document_field_report(responses).collect()}
    assert got == {
        ("customer_id", "string"): (2, 2, True), ("customer_id", "number"): (1, 1, True), ("Customer_id", "boolean"): (1, 1, False),
        ("contact", "object"): (1, 1, True), ("contact.fax", "null"): (1, 1, False), ("tags", "array"): (1, 1, False),
        ("tags[]", "number"): (1, 1, False), ("tags[]", "array"): (1, 1, False), ("tags[]", "object"): (1, 1, False), ("tags[][]", "number"): (1, 1, False)}
    assert "transactions[].amount" in declared_paths(CUSTOMER_DOCUMENT)


def test_pages_that_appear_later_are_fetched_by_a_later_run(spark, scratch_dir):
    def page(name, text=None):
        path = f"{scratch_dir}/{name}"
        if text is not None:
            with open(path, "w") as f:
                f.write(text)
        return f"file://{path}"

    urls = spark.createDataFrame([(page("a", "[]"),), (page("b"),), (page("a"),), (None,)], "url string")
    first = fetch_resumably(spark, urls, f"{scratch_dir}/answers", most_requests=2, pause=0)
    assert sorted((os.path.basename(r.url), r.outcome, r.requests) for r in first.collect()) == [("a", "fetched", 1), ("b", "failed", 2)]
    page("b", '{"customer_id": "B"}')
    page("a", "changed")
    later = fetch_resumably(spark, urls, f"{scratch_dir}/answers", most_requests=4, pause=0)
    assert sorted((os.path.basename(r.url), r.requests, r.body) for r in later.collect()) == [("a", 1, "[]"), ("b", 3, '{"customer_id": "B"}')]
