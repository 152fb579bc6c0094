"""Registry exports: odd CSV files, the newest one's rows, and changes between them."""

from leadloom.sources import exports as ex

# Made-up exports: other column orders, a byte-order mark, line breaks and doubled quotes in values.
OLD = ('Organization Name,Organization Name URL,Number of Employees,Last Funding Type\r\n'
       'Acme,acme,11-50,Seed\r\nBeta,https://www.fundreg.example/organization/beta?x=1,51-100,\r\n')
NEW = ('﻿"number of employees ","Organization Name URL","Organization Name","Description","Headquarters Location",'
       '"Founded Date","Operating Status"\n'
       '"51-100","https://www.fundreg.example/organization/acme","Acme","Says ""hi"",\nthen goes","Leeds, Yorkshire, UK","2014.0","Active"\n'
       '"1-10","acme","Acme again","","","",""\n"","beta","Beta","","","","Closed"\n')


def _exports(spark):
    return spark.createDataFrame([(2, "e_2026-02.csv", NEW), (1, "e_2026-01.csv", OLD), (3, "e_2025.csv", ""), (4, "e_2024.csv", None)],
                                 "export_id long, file_name string, content string")


def test_newest_export_in_registry_columns(spark):
    every = ex.registry_rows(ex.export_records(_exports(spark)))
    assert sorted((r.export_id, r.newest, r.company_name) for r in every.collect()) == [
        (1, False, "Acme"), (1, False, "Beta"), (2, True, "Acme"), (2, True, "Acme again"), (2, True, "Beta")]
    rows = every.where("newest").orderBy("seq").collect()
    assert [r.company_name for r in rows] == ["Acme", "Acme again", "Beta"]
    a = rows[0]
    assert (a.source, a.registry_url, a.employee_range, a.description, a.hq_city, a.hq_region, a.hq_country, a.founded_year,
            a.operating_status, a.website) == (
        "registry", "https://www.fundreg.example/organization/acme", "51-100", 'Says "hi",\nthen goes', "Leeds", "Yorkshire",
        "UK", "2014", "Active", None)
    assert rows[2].registry_url == "https://www.fundreg.example/organization/beta"


def test_changes_between_exports(spark):
    got = {tuple(r) for r in ex.registry_changes(ex.export_records(_exports(spark))).collect()}
    assert got == {("acme", "Number of Employees", 2, "11-50", "51-100")}


def test_long_cells(spark):
    content = "Organization Name,Description\nAcme," + "x" * 200_000 + '\nBeta,"never closed\n' + "y" * 200_000
    exports = spark.createDataFrame([(1, "e.csv", content)], "export_id long, file_name string, content string")
    rows = ex.registry_rows(ex.export_records(exports)).orderBy("seq").collect()
    assert [(r.company_name, len(r.description)) for r in rows] == [("Acme", 200_000), ("Beta", 200_013)]


def test_columns_found_by_other_names_and_by_values(spark):
    """One export names its columns otherwise; another gives its links no telling names at all."""
    page = "https://www.fundreg.example/organization/"
    exports = spark.createDataFrame([
        (1, "a.csv", f"Company Name,Organization URL,Full Description,Description\nAcme,{page}acme,long,\n"),
        (2, "b.csv", "Organization Name,Profile,Page,Notes\n" + "".join(f"C{i},{page}c{i},https://linkd.example/company/c{i}, see {page}x\n" if i < 2
                                                                     else f"C{i},{page}c{i},,\n" for i in range(4))),
        (3, "c.csv", "Organization Name,Notes\nDelta,nothing\n")], "export_id long, file_name string, content string")
    got = {r.company_name: (r.registry_url, r.linkedin_url, r.description) for r in ex.registry_rows(ex.export_records(exports)).collect()}
    assert got == {"Acme": (page + "acme", None, None), "C0": (page + "c0", "https://linkd.example/company/c0", None),
                   "C1": (page + "c1", "https://linkd.example/company/c1", None), "C2": (page + "c2", None, None),
                   "C3": (page + "c3", None, None), "Delta": (None, None, None)}


def test_history_of_listed_companies(spark):
    import datetime as dt

    line = lambda *slugs: "Organization Name URL\n" + "".join(f"{s}\n" for s in slugs)
    contents = [("d.csv", line("acme")), ("a.csv", line("Acme", "acme", "beta")), ("b.csv", line()), ("c.csv", line("beta", " ACME "))]
    exports = spark.createDataFrame([(i, name, dt.datetime(2026, 1, 9 - i), text) for i, (name, text) in enumerate(contents)],
                                    "export_id long, file_name string, exported_at timestamp, content string")
    got = {tuple(r) for r in ex.export_history(ex.export_records(exports), exports).collect()}
    assert got == {("acme", 1, 0, dt.datetime(2026, 1, 9), 3, 0), ("beta", 1, 3, dt.datetime(2026, 1, 6), 2, 1)}
