import datetime as dt
import os

from edlake import schemas
from edlake.sources.csv import read_intake_csv


def test_csv_exports_bind_by_header_name(spark, scratch):
    # Made-up exports: one in the usual order, one reordered with an extra
    # note column holding a comma and doubled quotes, one header-only.
    header = ",".join(schemas.REQUIRED_HEADERS)
    reordered = ['"Patient Waittime"', "Patient Id"] + list(schemas.REQUIRED_HEADERS[1:-1]) + ["Intake Note"]
    os.makedirs(f"{scratch}/ed01")
    with open(f"{scratch}/ed01/a.csv", "w") as f:
        f.write(header + "\n")
        f.write("p01,1/6/2024,09:15:00,,Female,30,A,Cardiology,Admission,8,20\n")
    with open(f"{scratch}/ed01/b.csv", "w") as f:
        f.write(",".join(reordered) + "\n")
        f.write('45,p02,1/6/2024,23:30:00,,Male,50,B,Renal,No,,"said ""ouch"", then sat"\n')
    with open(f"{scratch}/ed01/c.csv", "w") as f:
        f.write(header + "\n")
    manifest = spark.createDataFrame(
        [("ed01/a.csv", "ed01", dt.datetime(2024, 1, 7), header),
         ("ed01/b.csv", "ed01", dt.datetime(2024, 1, 8), ",".join(reordered)),
         ("ed01/c.csv", "ed01", dt.datetime(2024, 1, 9), header)],
        schemas.INTAKE_FILES,
    )
    rows = {r["patient_id"]: r for r in read_intake_csv(spark, manifest, scratch).collect()}
    assert set(rows) == {"p01", "p02"}
    assert rows["p01"]["patient_waittime"] == "20" and rows["p01"]["source_file"] == "ed01/a.csv"
    assert rows["p01"]["intake_note"] is None and rows["p01"]["merged"] is None
    b = rows["p02"]
    assert b["patient_waittime"] == "45" and b["department_referral"] == "Renal"
    assert b["intake_note"] == 'said "ouch", then sat' and b["source_file"] == "ed01/b.csv"
