"""Payroll on a report date.

Inputs are ``salaries`` (emp_no, salary, to_date and optionally from_date),
``employees`` (emp_no, gender), ``dept_emp`` (emp_no, dept_no and optionally
from_date, to_date) and ``departments`` (dept_no, dept_name).

The salary in force on a date is, per employee, the salary record with the
earliest end date after it (ties all kept).  By default start dates are not
checked and an employee counts in every department they were ever in; with
``strict=True`` both salary and department records must cover the date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions.dates import as_date, month_end
from sparkfolio.operators.joins import as_of, broadcast_if_small
from sparkfolio.session import source_tag, work_dir
from sparkfolio.sources.catalog import replace_table
from sparkfolio.sources.tables import read_table


def _covers(df: DataFrame, date) -> DataFrame:
    cond = F.col("to_date") > date
    if "from_date" in df.columns:
        cond = cond & (F.col("from_date") <= date)
    return df.where(cond)


def salaries_on(salaries: DataFrame, date: _dt.date | str, strict: bool = False) -> DataFrame:
    """Per employee, the salary rows in force on ``date``: emp_no, salary,
    to_date."""
    d = as_date(date)
    hist = _covers(salaries, d) if strict else salaries
    return as_of(hist, ["emp_no"], "to_date", d).select("emp_no", "salary", "to_date")


def _staffed(salaries: DataFrame, employees: DataFrame, dept_emp: DataFrame,
             departments: DataFrame, date, strict: bool) -> DataFrame:
    d = as_date(date)
    chosen = salaries_on(salaries, date, strict)
    depts = _covers(dept_emp, d) if strict else dept_emp
    return (chosen.join(employees.select("emp_no", "gender"), "emp_no")
                  .join(depts.select("emp_no", "dept_no"), "emp_no")
                  .join(broadcast_if_small(departments.select("dept_no", "dept_name")), "dept_no"))


def department_average(salaries: DataFrame, employees: DataFrame, dept_emp: DataFrame,
                       departments: DataFrame, date: _dt.date | str,
                       strict: bool = False) -> DataFrame:
    """Mean salary in force on ``date`` per department name."""
    rows = _staffed(salaries, employees, dept_emp, departments, date, strict)
    return rows.groupBy("dept_name").agg(
        (F.sum("salary") / F.count("salary")).cast("double").alias("avg_salary"))


def payment_report(salaries: DataFrame, employees: DataFrame, dept_emp: DataFrame,
                   departments: DataFrame, date: _dt.date | str,
                   generated_at: _dt.datetime | None = None, strict: bool = False) -> DataFrame:
    """Per gender and department: mean salary, headcount, the mean as a
    percentage of the department mean, the month end of ``date`` and the
    report time.

    One aggregate by (gender, department) carries sums and counts; the
    department means are derived from it by a second, much smaller
    aggregate and joined back.
    """
    rows = _staffed(salaries, employees, dept_emp, departments, date, strict)
    groups = rows.groupBy("gender", "dept_name").agg(
        F.sum("salary").alias("_sum"), F.count("salary").alias("_n"),
        F.count(F.lit(1)).alias("amount"))
    dept = groups.groupBy("dept_name").agg(
        (F.sum("_sum") / F.sum("_n")).alias("_dept_avg"))
    stamp = F.lit(generated_at).cast("timestamp") if generated_at else F.current_timestamp()
    avg = (F.col("_sum") / F.col("_n")).cast("double")
    return (groups.join(dept, "dept_name")
                  .select("gender", "dept_name", avg.alias("avg_salary"), "amount",
                          (F.lit(100.0) * avg / F.nullif("_dept_avg", F.lit(0))).alias("diff"),
                          month_end(as_date(date)).alias("report_date"),
                          stamp.alias("report_generation_date")))


def run_strict_payment_report(spark: SparkSession, folder: str, date: str = "2000-10-11") -> DataFrame:
    """The payroll report over salaries and memberships in force on ``date``,
    stored as the table payment_report."""
    tables = [read_table(spark, folder, name) for name in ("salaries", "employees", "dept_emp", "departments")]
    return replace_table(payment_report(*tables, date, strict=True), "payment_report",
                         work_dir(spark, "payment_report", source_tag(folder)))
