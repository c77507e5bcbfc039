"""References that match nothing: small rows made up for the test, and a plain-Python count on stored tables."""

from __future__ import annotations

from collections import Counter

from martkit.plans import references, sheets, testing


def test_values_match_exactly_or_nearly(spark):
    rows = [("a1", "Acme"), ("a1", "acme "), (" A1", "acme "), (None, ""), ("zz", "Straße\n")]
    problems = spark.createDataFrame([(a,) for a, _ in rows], "company_id string")
    incidents = spark.createDataFrame([(b,) for _, b in rows], "company string")
    values = references.referring_values(problems, "problem").union(references.referring_values(incidents, "incident_extract"))
    keys = [("account", "a1"), ("account", "a1"), ("account", None), ("account name", "Acme"), ("account name", "ACME"), ("account name", "STRASSE"), ("project", "zz")]
    found = references.unmatched(values, spark.createDataFrame(keys, "key string, value string")).collect()
    assert sorted(tuple(r) for r in found if r.near_match) == [("incident_extract.company", "acme ", 2, "ACME"), ("problem.company_id", " A1", 1, "a1")]
    assert sorted(tuple(r) for r in found if not r.near_match) == [
        ("incident_extract.company", "", 1, None), ("incident_extract.company", "Straße\n", 1, None), ("problem.company_id", "zz", 1, None),
    ]


def test_stored_tables_against_plain_python(spark, tiny_dir):
    def column(table, name):
        rows = table if not isinstance(table, str) else spark.read.parquet(f"{tiny_dir}/{table}.parquet")
        return [str(r[0]) for r in rows.select(name).collect() if r[0] is not None]

    mapping = sheets.account_mapping_load(spark, tiny_dir)
    found_projects = testing.project_probe_status(spark, tiny_dir).where("status = 'found'")
    project, account, names = column("project", "project_id"), column("customer_account", "system_id"), column("customer_account", "account_name")
    checks = {
        "project.opportunity_id": (column("project", "opportunity_id"), column("opportunity", "OpportunityID")),
        "project.region_id": (column("project", "region_id"), column("region_hierarchy", "region_id")),
        "project.practice_id": (column("project", "practice_id"), column("practice", "practice_id")),
        "project.parent_project_id": (column("project", "parent_project_id"), project),
        "project_order.Project_ID": (column("project_order", "Project_ID"), project),
        "account_mapping.psa_project_id": (column(mapping, "psa_project_id"), project),
        "problem.company_id": (column("problem", "company_id"), account),
        "account_mapping.snow_account_id": (column(mapping, "snow_account_id"), account),
        "project.opportunity_account_name": (column("project", "opportunity_account_name"), names),
        "incident_extract.company": (column("incident_extract", "company"), names),
        "account_mapping.test_project_id": (column(mapping, "test_project_id"), column(found_projects, "project_id")),
    }
    want = set()
    for reference, (values, keys) in checks.items():
        near = {}
        for key in sorted(set(keys), reverse=True):
            near[key.lower().strip()] = key
        want |= {(reference, v, n, near.get(v.lower().strip())) for v, n in Counter(values).items() if v not in set(keys)}
    rows = [tuple(r) for r in references.unmatched_references(spark, tiny_dir).collect()]
    assert len(rows) == len(want) > 0 and set(rows) == want
