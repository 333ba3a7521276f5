import pytest

from ludomart.plans import bronze, intake
from ludomart.schema import BRONZE_SALES
from ludomart.sources import landing
from tests.catalogues import to_csv_text
from tests.support import assert_rows_equal, to_row_tuples


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_quarantined_records_include_rejection_reason(warehouse, catalogue):
    intake.load_verified(
        warehouse,
        landing.write_landing_files(catalogue.export_files),
        catalogue.source_files,
    )
    reason_by_line = dict(
        to_row_tuples(warehouse.read(intake.QUARANTINED_RECORDS), ["line", "reason"])
    )
    assert reason_by_line["too,short"] == "too_few"
    file_level_reasons = {"unlisted", "no_checksum", "mismatch", "bad_header"}
    all_reasons = {
        row.reason for row in warehouse.read(intake.QUARANTINED_RECORDS).collect()
    }
    assert all_reasons == file_level_reasons | {"too_few", "too_many", "bad_quotes"}


def test_load_is_idempotent_after_interruption_or_rerun(warehouse, inbox, monkeypatch):
    def load():
        intake.load_new_files(warehouse, str(inbox), {"source_name": "Almanac"})

    def interrupt_publish(*args, **kwargs):
        raise InterruptedError

    (inbox / "5.csv").write_text(to_csv_text([{"title": "A"}]))
    load()
    (inbox / "1.csv").write_text(to_csv_text([{"title": "A"}]))
    (inbox / "6.csv").write_text(to_csv_text([{"title": "B"}, {"title": "B"}]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(warehouse, "publish", interrupt_publish)
        load()
    load()
    load()

    bronze_df = warehouse.read(BRONZE_SALES).select("file_id", "title", "source_name")
    assert_rows_equal(
        bronze_df, [(5, "A", "Almanac"), (6, "B", "Almanac"), (6, "B", "Almanac")]
    )
    last_load_df = warehouse.read(intake.LOAD_LOG).filter("load_no = 3")
    assert_rows_equal(
        to_row_tuples(last_load_df, ["file_id", "action", "loaded_as"]),
        [(1, "duplicate", 5), (5, "already_loaded", 5), (6, "already_loaded", 6)],
    )


def test_incremental_load_rejects_table_without_load_log(warehouse, inbox):
    (inbox / "1.csv").write_text(to_csv_text([{"title": "A"}]))
    bronze.build(warehouse, str(inbox), {})
    with pytest.raises(RuntimeError, match="loaded in another way"):
        intake.load_new_files(warehouse, str(inbox), {})


def test_columns_are_mapped_by_header_name(warehouse, inbox):
    (inbox / "1.csv").write_text("," * 20 + "TITLE, Platform\n" + "," * 20 + "Quest,A1")
    (inbox / "2.csv").write_text("console,platform,title\nB,Beta")
    (inbox / "3.csv").write_text("Spiel,console,rank\nQuest,B,1")
    (inbox / "4.csv").write_text("Quest,B\nQuest 2,B")
    intake.load_by_header(
        warehouse, str(inbox), {}, {"title": ["Spiel"], "console": ["platform"]}
    )
    bronze_df = warehouse.read(BRONZE_SALES).select(
        "file_id", "title", "console", "img"
    )
    assert_rows_equal(
        bronze_df,
        [(1, "Quest", "A1", None), (2, None, "B", None), (3, "Quest", "B", None)],
    )
    assert_rows_equal(
        warehouse.read(intake.QUARANTINED_RECORDS),
        [(4, "Quest 2,B", "no_title_column")],
    )
    unmapped_columns = [
        (2, 2, "platform"),
        (3, 3, "rank"),
        (4, 1, "quest"),
        (4, 2, "b"),
    ]
    unnamed_columns = [(1, position, None) for position in range(1, 21)]
    assert_rows_equal(
        warehouse.read(intake.UNMAPPED_COLUMNS), unnamed_columns + unmapped_columns
    )
