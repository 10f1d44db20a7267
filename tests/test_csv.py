"""CSV extracts: header normalization, null tokens, quoting, short and long rows."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.schemas import SOURCE_FILES, SOURCE_NAMES, SOURCE_SCHEMAS
from starmart.sources.csv_files import SourceReadError, count_source_rows, extract_sources
from starmart.sources.csv_lines import header_names, parse_csv_lines, whole_number

SALES = SOURCE_SCHEMAS["crm_sales_details"]


def lines_table(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_headers_are_stripped_lowercased_and_kept_in_order(spark):
    df = lines_table(spark, {"a.csv": [' CST_ID ,"Cst_Key",\tx\r', "1,2,3"]})
    got = [(r.position, r.raw_name, r.name) for r in header_names(df).orderBy("position").collect()]
    assert got == [(1, " CST_ID ", "cst_id"), (2, "Cst_Key", "cst_key"), (3, "\tx", "x")]


def test_fields_bind_by_header_name_with_null_tokens_and_short_rows(spark):
    # A made-up extract file with deliberately dirty lines: reordered padded
    # headers, quoting, null tokens, an empty line, a short line, junk numbers.
    header = "SLS_PRICE , sls_quantity,Sls_Ord_Num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales"
    files = {
        "source_crm/sales_details_1.csv": [
            header,
            '12.5,2,"SO""1",P-1,7,20250101.0,NA,20250103,25\r',
            "",
            "N/A,null,SO2,\"P,2\",abc,2025010.5,20250102",
            "1.00005,3,SO3,None,,,,,NaN",
        ]
    }
    rows, rejected = parse_csv_lines(lines_table(spark, files), SALES)
    got = {r.line_no: r for r in rows.collect()}
    assert rejected.count() == 0
    assert sorted(got) == [2, 4, 5]
    r2 = got[2]
    assert (r2.sls_ord_num, r2.sls_prd_key, r2.sls_cust_id, r2.sls_order_dt, r2.sls_ship_dt) == ('SO"1', "P-1", 7, 20250101, None)
    assert (r2.sls_sales, r2.sls_quantity, r2.sls_price) == (Decimal("25.0000"), 2, Decimal("12.5000"))
    r4 = got[4]
    assert (r4.sls_price, r4.sls_quantity, r4.sls_prd_key, r4.sls_cust_id, r4.sls_order_dt) == (None, None, "P,2", None, None)
    assert (r4.sls_due_dt, r4.sls_sales) == (None, None)
    r5 = got[5]
    assert (r5.sls_price, r5.sls_prd_key, r5.sls_sales) == (Decimal("1.0001"), None, None)


def test_whole_numbers_are_read_alike_with_and_without_a_decimal_point(spark):
    texts = ["7", " 7 ", "+7", "7.0", "7e0", "7.5", "x", "", "2147483648", "2147483648.0", None]
    rows = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "n int, text string")
    found = rows.select("n", whole_number(F.col("text"), "int"), whole_number(F.col("text"))).orderBy("n").collect()
    assert [r[1] for r in found] == [7] * 5 + [None] * 6
    assert [r[2] for r in found] == [7] * 5 + [None] * 3 + [2147483648] * 2 + [None]


def test_file_with_an_overlong_line_is_rejected_whole(spark):
    # Made-up files; the second holds a line with one field too many.
    header = ",".join(n.split()[0] for n in SALES.split(", "))
    files = {
        "source_crm/sales_details_ok.csv": [header, "B301,P,1,20250101,20250101,20250101,1,1,1"],
        "source_crm/sales_details_bad.csv": [header, "SO2,P,1,20250101,20250101,20250101,1,1,1", "SO3,P,1,1,1,1,1,1,1,"],
    }
    rows, rejected = parse_csv_lines(lines_table(spark, files), SALES)
    assert [r.sls_ord_num for r in rows.collect()] == ["B301"]
    assert [(r.file_name, r.lines) for r in rejected.collect()] == [("source_crm/sales_details_bad.csv", 2)]


def write_sources(spark, base, tables):
    for name in SOURCE_NAMES:
        (
            tables[name]
            .write.option("header", "true")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(f"{base}/{SOURCE_FILES[name]}")
        )


def test_extract_sources_reads_files_by_declared_schema(spark, tmp_path):
    from tests.builders import customers, products, sales, table

    tables = {
        "crm_cust_info": customers(spark, {}, {"cst_id": 2, "cst_firstname": " Bo "}),
        "crm_prd_info": products(spark, {}),
        "crm_sales_details": sales(spark, {}, {}, {"sls_sales": None}),
        "erp_cust_az12": table(spark, "erp_cust_az12", [("NASAW1", "1980-01-01", "F")]),
        "erp_loc_a101": table(spark, "erp_loc_a101", [("AW-1", "DE")]),
        "erp_px_cat_g1v2": table(spark, "erp_px_cat_g1v2", [("KI_TC", "Kitchen", "Tea", "Yes")]),
    }
    # Upper-case, padded headers in another order, as one source system writes them.
    tables["erp_px_cat_g1v2"] = tables["erp_px_cat_g1v2"].select(
        tables["erp_px_cat_g1v2"]["maintenance"].alias(" MAINTENANCE"),
        tables["erp_px_cat_g1v2"]["id"].alias("ID "),
        tables["erp_px_cat_g1v2"]["cat"].alias("CAT"),
        tables["erp_px_cat_g1v2"]["subcat"].alias("SUBCAT"),
    )
    base = str(tmp_path / "extracts")
    write_sources(spark, base, tables)
    opened = extract_sources(spark, base)
    counts = {r.source: r.rows for r in count_source_rows(opened).collect()}
    assert counts == {
        "crm_cust_info": 2,
        "crm_prd_info": 1,
        "crm_sales_details": 3,
        "erp_cust_az12": 1,
        "erp_loc_a101": 1,
        "erp_px_cat_g1v2": 1,
    }
    cats = opened["erp_px_cat_g1v2"].collect()
    assert [tuple(r) for r in cats] == [("KI_TC", "Kitchen", "Tea", "Yes")]
    names = sorted(r.cst_firstname for r in opened["crm_cust_info"].collect())
    assert names == [" Bo ", "Ann"]


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    from starmart.sources.csv_files import read_csv_source

    # Made-up files of one source, with differing column orders, one of them empty.
    (tmp_path / "a b.csv").write_text("CID,CNTRY\nK-1,US\n")
    (tmp_path / "b.csv").write_text("cntry,extra,cid\nDE,x,K-2\n")
    (tmp_path / "c.csv").write_text("")
    rows = read_csv_source(spark, str(tmp_path), SOURCE_SCHEMAS["erp_loc_a101"], "locations")
    assert sorted(map(tuple, rows.collect())) == [("K-1", "US"), ("K-2", "DE")]


def test_quoted_line_breaks_are_kept(spark, tmp_path):
    from starmart.sources.csv_files import read_csv_source

    # Made-up rows: a full and a short one with a line break inside quotes.
    path = tmp_path / "categories.csv"
    path.write_text('ID,CAT,SUBCAT,MAINTENANCE\nK_A,"Tea\nware",B,Yes\nK_B,"C, \nD"\nK_C,A,B,No\n')
    source = read_csv_source(spark, str(path), SOURCE_SCHEMAS["erp_px_cat_g1v2"], "categories")
    assert count_source_rows({"categories": source}).first().rows == 3
    assert [tuple(r) for r in source.orderBy("id").collect()] == [
        ("K_A", "Tea\nware", "B", "Yes"),
        ("K_B", "C, \nD", None, None),
        ("K_C", "A", "B", "No"),
    ]


def test_extract_sources_names_the_first_missing_file(spark, tmp_path):
    with pytest.raises(SourceReadError, match="crm_cust_info"):
        extract_sources(spark, str(tmp_path / "nothing-here"))


def test_csv_file_with_crlf_quotes_tokens_and_short_rows(spark, tmp_path):
    from starmart.sources.csv_files import read_csv_source

    # A made-up extract file with Windows line ends, quoted commas and quotes,
    # null tokens and a short row.
    path = tmp_path / "prd_info.csv"
    path.write_bytes(
        b" PRD_ID ,prd_key,PRD_NM,prd_cost,prd_line,prd_start_dt,prd_end_dt\r\n"
        b'1,KI-TC-KT-4410,"Kettle, ""Large""",12.34567,R ,2011-07-01,\r\n'
        b"2,KI-TC-KT-4420,NA,NULL,None,n/a\r\n"
        b"3.0,KI-TC-X,Pump,abc,M,2012-01-01,2007-12-28\r\n"
    )
    rows = {
        r.prd_id: r
        for r in read_csv_source(spark, str(path), SOURCE_SCHEMAS["crm_prd_info"], "crm_prd_info").collect()
    }
    assert sorted(rows) == [1, 2, 3]
    assert (rows[1].prd_nm, rows[1].prd_cost, rows[1].prd_line, rows[1].prd_end_dt) == (
        'Kettle, "Large"',
        Decimal("12.3457"),
        "R ",
        None,
    )
    assert (rows[2].prd_nm, rows[2].prd_cost, rows[2].prd_line, rows[2].prd_start_dt, rows[2].prd_end_dt) == (None,) * 5
    assert (rows[3].prd_cost, rows[3].prd_end_dt) == (None, "2007-12-28")


def test_fields_keep_all_text_but_their_quotes(spark):
    from starmart.sources.csv_lines import split_fields

    # Made-up lines, one with a field far longer than any real one.
    long = "x," * 500_000
    cases = {
        '"ab" ,c,"d"e,f': ["ab ", "c", "de", "f"],
        'a,"",b,': ["a", "", "b", ""],
        '"""q""","a""b",""""': ['"q"', 'a"b', '"'],
        f'1,"{long}",2': ["1", long, "2"],
        "": [""],
    }
    lines = spark.createDataFrame([(line,) for line in cases], "line string")
    got = {r.line: r.fields for r in lines.select("line", split_fields(lines["line"]).alias("fields")).collect()}
    assert got == cases


@pytest.mark.parametrize("line", [b"AC_A,A,B,Yes,", b"AC_A,A,B,Yes,,x", b'AC_A,"A\nB",C,Yes,', b'AC_A,A,B,"Yes'])
def test_files_with_overlong_or_broken_lines_are_refused(spark, tmp_path, line):
    from starmart.sources.csv_files import read_csv_source

    # Made-up files, the second with one deliberately faulty line between good ones.
    (tmp_path / "good.csv").write_bytes(b"ID,CAT,SUBCAT,MAINTENANCE\nAC_D,A,B\n")
    (tmp_path / "faulty.csv").write_bytes(b"ID,CAT,SUBCAT,MAINTENANCE\nAC_B,A,B\n" + line + b"\nAC_C,A,B,No\n")
    with pytest.raises(SourceReadError, match="categories: .*faulty.csv"):
        read_csv_source(spark, str(tmp_path), SOURCE_SCHEMAS["erp_px_cat_g1v2"], "categories")


@pytest.mark.parametrize("line", [b'AC_A,"A\nB",C,Yes', b'AC_A,A,B,"Yes\n"'])
def test_records_with_a_line_break_in_quotes_count_once(spark, tmp_path, line):
    from starmart.sources.csv_files import read_csv_source

    # Made-up files, one with a line break inside quotes between plain rows.
    (tmp_path / "plain.csv").write_bytes(b"ID,CAT,SUBCAT,MAINTENANCE\nAC_D,A,B\n")
    (tmp_path / "broken.csv").write_bytes(b"ID,CAT,SUBCAT,MAINTENANCE\nAC_B,A,B\n" + line + b"\nAC_C,A,B,No\n")
    rows = read_csv_source(spark, str(tmp_path), SOURCE_SCHEMAS["erp_px_cat_g1v2"], "categories")
    assert {r.id for r in rows.collect()} == {"AC_A", "AC_B", "AC_C", "AC_D"} and rows.count() == 4


def test_many_files_need_no_more_jobs_than_one(spark, tmp_path):
    from starmart.sources.csv_files import read_csv_source

    def jobs_for(files: int) -> int:
        folder = tmp_path / str(files)
        folder.mkdir()
        for n in range(files):
            (folder / f"{n}.csv").write_text(f"CID,CNTRY\nK-{n},US\n")
        group = f"files-{files}"
        spark.sparkContext.setJobGroup(group, group)
        assert read_csv_source(spark, str(folder), SOURCE_SCHEMAS["erp_loc_a101"], "locations").count() == files
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs_for(30) <= jobs_for(1) + 1
