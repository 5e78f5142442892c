"""Readers of the delivered file formats."""

import datetime as dt

import pytest
from tenantpulse.sources.training_csv import read_training_csv


def test_training_csv_by_header_name(spark, tmp_path):
    path = tmp_path / "train.csv"
    path.write_text("Industry,Company,Revenue,Employees,#job30,#job90,MonthlyCharge,"
                    "TotalCharge,Churn,Notes\n"
                    "retail,comp_1,5000,1250,3,40,300,900,1,x\n"
                    ",comp_2,,10,9,90,1000,4000,,\n"
                    '"a,b",comp_3,1, 2,3,4,5,6,0,\n')
    rows = {r.company: r for r in read_training_csv(spark, str(path)).collect()}
    assert tuple(rows["comp_1"])[:10] == ("comp_1", "retail", 5000, 1250, 3, 40, 300, 900, 1, None)
    assert (rows["comp_2"].industry, rows["comp_2"].revenue, rows["comp_2"].reason) == (None, None, "bad_revenue")
    assert (rows["comp_3"].industry, rows["comp_3"].reason) == ("a,b", "bad_employees")
    assert rows["comp_3"].fields.employees == " 2"
    other = tmp_path / "other.csv"
    other.write_text("Company,Churn\ncomp_1,1\n")
    with pytest.raises(ValueError, match="Industry"):
        read_training_csv(spark, str(other))
