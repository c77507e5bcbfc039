"""Small reports on hand-built rows."""

from __future__ import annotations

from martkit.plans import testing
from martkit.sources.tables import row_counts

PAGES = "response_id long, project_id long, endpoint string, parent_id long, page_no int, page_size int, attempt int, http_status int, body string, fetched_at timestamp"


def test_row_counts_keep_names_and_order(spark):
    rows = spark.range(7)
    counts = row_counts({"z": rows, "empty": rows.limit(0), "a": rows.where("id > 4")}).collect()
    assert [tuple(r) for r in counts] == [("z", 7), ("empty", 0), ("a", 2)]


def test_availability_counts_every_listed_project(spark, tmp_path):
    # made-up probe answers: two found, two missing, one error, one never answered
    answers = {
        30: (200, '{"isSuccess": true}'), 4: (200, "{}"), 5: (404, "gone"), 6: (200, '{"isSuccess": false, "message": "Project NOT found"}'), 7: (500, "x"), 8: None,
    }
    pages = [(k, k, "project", None, None, None, 1, *answer, None) for k, answer in answers.items() if answer]
    spark.createDataFrame(pages, PAGES).write.parquet(f"{tmp_path}/api_page.parquet")
    header = ["A", "B", "C", "Test Project ID"]
    cells = [("m.xlsx", "Sheet1", 0, header, None)] + [("m.xlsx", "Sheet1", n, ["p", "n", "a", str(k)], None) for n, k in enumerate([*answers, 4], 1)]
    schema = "file_path string, sheet_name string, row_no int, cells array<string>, modified_at timestamp"
    spark.createDataFrame(cells, schema).write.parquet(f"{tmp_path}/workbook_row.parquet")
    found = {r[0]: tuple(r)[1:] for r in testing.project_availability_summary(spark, str(tmp_path)).collect()}
    assert found == {"found": (2, [4, 30]), "missing": (2, [5, 6]), "error": (2, [7, 8])}
