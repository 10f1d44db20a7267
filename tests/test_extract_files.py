"""Taking in extract files as they arrive, stopped and restarted."""

from __future__ import annotations

import uuid

import pytest

from starmart.sinks.warehouse import qualified
from starmart.streaming import extract_files
from starmart.streaming.extract_files import FILE_LOG, REJECTED_LINES, read_extract_stream, start_extract_intake


def test_files_are_taken_in_once(spark, tmp_path, monkeypatch):
    database = f"intake_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/{database}'")
    landing = tmp_path / "landing"

    def arrive(name: str, text: str) -> None:
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_bytes(text.encode())

    def run() -> None:
        stream = read_extract_stream(spark, str(landing), max_files_per_trigger=2)
        start_extract_intake(stream, database, f"{tmp_path}/checkpoint").awaitTermination()

    arrive("source_erp/LOC_A101_1.csv", ' CNTRY ,cid\r\n"DE, north",AW-1\r\nN/A,AW-2\r\n\r\nDE,AW-1\r\nDE,AW-1\r\n')
    arrive("source_erp/LOC_A101_2.csv", "cid\nAW-3\n")
    arrive("source_erp/LOC_A101_3 + é%.csv", "cid,cntry\nAW-4,DE,extra\nAW-5,DE\n")
    run()
    arrive("source_crm/prd_info_1.csv", "prd_id,prd_start_dt,prd_key\n7.0,2020-01-01,A\nx\n")
    arrive("source_crm/other_1.csv", "a\n1\n")
    arrive("source_erp/PX_CAT_G1V2_1.csv", "ID,CAT,SUBCAT,MAINTENANCE\n")

    # A stop after a source's rows were written, before the log names the file.
    union_all = extract_files.union_all
    monkeypatch.setattr(extract_files, "union_all", lambda parts: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        run()
    monkeypatch.setattr(extract_files, "union_all", union_all)
    run()
    run()

    log = {r.file_name: (r.source, r.status, r.rows, r.nulls) for r in spark.table(qualified(database, FILE_LOG)).collect()}
    assert spark.table(qualified(database, FILE_LOG)).count() == 6 and log == {
        "source_erp/LOC_A101_1.csv": ("erp_loc_a101", "loaded", 4, 1),
        "source_erp/LOC_A101_2.csv": ("erp_loc_a101", "loaded", 1, 1),
        "source_erp/LOC_A101_3 + é%.csv": ("erp_loc_a101", "rejected", 0, 0),
        "source_crm/prd_info_1.csv": ("crm_prd_info", "loaded", 2, 11),
        "source_crm/other_1.csv": (None, "rejected", 0, 0),
        "source_erp/PX_CAT_G1V2_1.csv": ("erp_px_cat_g1v2", "loaded", 0, 0),
    }
    places = sorted((r.cid, r.cntry or "") for r in spark.table(qualified(database, "erp_loc_a101")).collect())
    assert places == [("AW-1", "DE"), ("AW-1", "DE"), ("AW-1", "DE, north"), ("AW-2", ""), ("AW-3", "")]
    assert spark.table(qualified(database, "crm_prd_info")).count() == 2
    assert spark.table(qualified(database, REJECTED_LINES)).count() == 5
