import re
from pathlib import Path

import pytest

from ludomart.cli import main
from ludomart.jobs import all_jobs
from ludomart.plans.intake import QUARANTINED_RECORDS
from ludomart.schema import BRONZE_SALES, FACT_SALES, SILVER_SALES
from ludomart.sources import feed
from ludomart.streaming.feed_quality import HOURLY_QUALITY
from ludomart.streaming.leaders import DECADE_LEADERS
from tests.catalogues import to_csv_text, updates
from tests.support import to_row_tuples

# A synthetic listing whose platform and publisher exist in the built-in lookup tables.
RECORD = {
    "title": "Quest",
    "console": "PS2",
    "publisher": "EA Sports",
    "total_sales": "1.5",
    "release_date": "02-03-2004",
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "game sales.csv").write_text(to_csv_text([RECORD]))
    return str(tmp_path / "inbox")


def test_single_file_load_query_and_merge_end_to_end(
    spark, warehouse, inbox, tmp_path, capsys
):
    main(["run", f"{inbox}/game sales.csv", warehouse.root, "--source-name", "Almanac"])
    assert to_row_tuples(warehouse.read(BRONZE_SALES), ["source_name"]) == [
        ("Almanac",)
    ]
    main(["sql", warehouse.root, "SELECT platform, publisher_group FROM sales_flat"])
    assert "PlayStation 2|Electronic Arts (grupo)" in capsys.readouterr().out

    feed.publish_updates(
        updates(spark, {**RECORD, "total_sales": "4"}), str(tmp_path / "feed")
    )
    main(["merge", str(tmp_path / "feed"), warehouse.root])
    main(
        [
            "job",
            "top_platforms_by_decade",
            warehouse.root,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    expected = [("2000", "PlayStation 2", 4.0, 100.0)]
    assert to_row_tuples(spark.read.parquet(str(tmp_path / "out"))) == expected
    assert to_row_tuples(warehouse.read("answer.top_platforms_by_decade")) == expected


@pytest.mark.parametrize("intake", ["by-name", "new"])
def test_folder_load_is_idempotent(warehouse, inbox, intake):
    for _ in range(2):
        main(["run", inbox, warehouse.root, "--intake", intake, "--layers", "bronze"])
    assert {table.split(".")[0] for table in warehouse.versions()} == {"bronze"}
    assert to_row_tuples(warehouse.read(BRONZE_SALES), ["title"]) == [("Quest",)]


def test_incremental_load_updates_answer_tables_without_rewriting_facts(
    warehouse, inbox, capsys
):
    main(
        [
            "run",
            inbox,
            warehouse.root,
            "--intake",
            "new",
            "--wide-ids",
            "--buckets",
            "64",
        ]
    )
    initial_version = warehouse.versions()[FACT_SALES]
    Path(inbox, "later.csv").write_text(to_csv_text([{**RECORD, "title": "Quest 2"}]))
    main(["run", inbox, warehouse.root, "--intake", "new"])
    assert set(warehouse.versions()[FACT_SALES].folders) > set(initial_version.folders)
    assert to_row_tuples(
        warehouse.read("answer.regional_sales_by_decade"), ["total_sales"]
    ) == [(3.0,)]

    main(["tables", warehouse.root])
    assert re.search(r"fact_sales *\|parquet .*\|2 ", capsys.readouterr().out)


def test_compact_preserves_rows_and_leaves_old_folders_unused(warehouse, inbox, capsys):
    load_args = ["run", inbox, warehouse.root, "--intake", "new", "--layers", "bronze"]
    main(load_args)
    Path(inbox, "later.csv").write_text(to_csv_text([{"title": "Quest 2"}]))
    main(load_args)
    old_folders = warehouse.versions()[BRONZE_SALES].folders
    main(["compact", warehouse.root, BRONZE_SALES])
    main(load_args)
    assert warehouse.read(BRONZE_SALES).count() == 2

    capsys.readouterr()
    main(["unused", warehouse.root])
    expected = sorted(f"{warehouse.root}/{folder}" for folder in old_folders)
    assert capsys.readouterr().out.splitlines() == expected


def test_resumed_run_reuses_streamed_bronze_table(warehouse, inbox):
    main(["watch", "bronze", inbox, warehouse.root])
    streamed_version = warehouse.versions()[BRONZE_SALES]
    main(["run", inbox, warehouse.root, "--resume"])
    assert warehouse.versions()[BRONZE_SALES] == streamed_version
    assert warehouse.read("answer.regional_sales_by_decade").count() == 1


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        ("silver", SILVER_SALES),
        ("leaders", DECADE_LEADERS),
        ("quality", HOURLY_QUALITY),
    ],
)
def test_watch_streams_feed_into_target_table(
    spark, warehouse, tmp_path, stream, table
):
    feed.publish_updates(updates(spark, RECORD), str(tmp_path / "feed"))
    main(["watch", stream, str(tmp_path / "feed"), warehouse.root])
    assert warehouse.read(table).count() == 1


def test_verified_run_quarantines_file_missing_from_catalogue(
    warehouse, inbox, awkward
):
    main(["run", inbox, warehouse.root, "--intake", "verified", "--catalogue", awkward])
    assert to_row_tuples(warehouse.read(QUARANTINED_RECORDS), ["reason"]) == [
        ("unlisted",)
    ]
    assert warehouse.read(FACT_SALES).isEmpty()


def test_survey_accepts_single_file(spark, inbox, capsys):
    main(["survey", f"{inbox}/game sales.csv"])
    assert re.search(r"img,title.*\| *true\| *\| *1\|", capsys.readouterr().out)


def test_withdraw_removes_file_records_from_answer_tables(warehouse, inbox):
    Path(inbox, "7.csv").write_text(to_csv_text([{**RECORD, "total_sales": "9"}]))
    main(["run", inbox, warehouse.root])
    main(["withdraw", warehouse.root, "7"])
    assert to_row_tuples(
        warehouse.read("answer.regional_sales_by_decade"), ["total_sales"]
    ) == [(1.5,)]


def test_rejects_invalid_option_combinations():
    with pytest.raises(SystemExit, match="needs the checksums"):
        main(["run", "in", "out", "--intake", "verified"])
    with pytest.raises(SystemExit, match="stores no tables"):
        main(["job", "sales_cube", "in", "--location", "out"])


def test_jobs_command_lists_each_job_with_one_line_summary(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_readme_describes_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in all_jobs().items():
        assert f"- `{name}`: {job.__doc__.splitlines()[0]}" in readme
