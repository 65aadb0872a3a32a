"""Loan book analyses.

A loan belongs to an account; ``disp`` rows give clients rights on accounts,
and the row of type ``OWNER`` names the account holder.  Status A (finished,
paid) and C (running, current) count as repaid, B and D as unpaid; a missing
or other status is neither.  A loan matched to several owner rows counts once
per owner.  Both the account (branch) and the client (home) have a district,
and the analyses say which one they use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.functions.dates import add_years, as_date
from sparkfolio.functions.numeric import percent_half_up, round_half_up_ratio
from sparkfolio.operators.category_model import outcome_probability
from sparkfolio.session import source_tag, work_dir
from sparkfolio.sources.catalog import replace_table
from sparkfolio.sources.tables import read_table

REPAID = ("A", "C")
UNPAID = ("B", "D")


def _repaid(c: str = "status"):
    return F.col(c).isin(*REPAID)


def owner_loans(loan: DataFrame, disp: DataFrame) -> DataFrame:
    """Each loan with the client id of every ``OWNER`` disp row of its account
    (exact, case-sensitive type); loans without an owner are dropped."""
    owners = disp.where(F.col("type") == "OWNER").select("account_id", "client_id")
    return loan.join(owners, "account_id")


def owner_loans_with_client(loan: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """``owner_loans`` with the owner's gender, birth date and home district."""
    c = client.select("client_id", "gender", "birth_date",
                      F.col("district_id").alias("client_district_id"))
    return owner_loans(loan, disp).join(c, "client_id")


def loan_rollup(loan: DataFrame) -> DataFrame:
    """Loan count, mean and total amount by year, quarter and month of the
    grant date, with subtotals per quarter and year and a grand total.
    ``level`` names the row kind; rolled-up columns are NULL."""
    d = F.col("date")
    keyed = loan.select(F.year(d).alias("year"), F.quarter(d).alias("quarter"),
                        F.month(d).alias("month"), "amount")
    agg = keyed.rollup("year", "quarter", "month").agg(
        F.count(F.lit(1)).alias("loans"), F.avg("amount").alias("avg_amount"),
        F.sum("amount").cast("bigint").alias("sum_amount"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "month").when(F.col("_g") == 1, "quarter")
              .when(F.col("_g") == 3, "year").otherwise("total"))
    return agg.select("year", "quarter", "month", level.alias("level"), "loans",
                      "avg_amount", "sum_amount")


def account_ranking(loan: DataFrame) -> DataFrame:
    """Each repaid loan with its account's count and mean amount of repaid
    loans, by count and amount descending, then mean ascending.  The account
    figures are aggregated and joined back rather than windowed."""
    repaid = loan.where(_repaid()).select("loan_id", "account_id", "amount")
    per_account = repaid.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("account_loans"), F.avg("amount").alias("account_avg_amount"))
    return (repaid.join(per_account, "account_id")
                  .select("loan_id", "account_id", "amount", "account_loans", "account_avg_amount")
                  .orderBy(F.col("account_loans").desc(), F.col("amount").desc(),
                           F.col("account_avg_amount").asc(), F.col("loan_id").asc()))


def _by_gender(loan: DataFrame, disp: DataFrame, client: DataFrame, statuses) -> DataFrame:
    matched = owner_loans_with_client(loan.where(F.col("status").isin(*statuses)), disp, client)
    return matched.groupBy("gender").agg(F.count(F.lit(1)).alias("loans"))


def repaid_by_gender(loan: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """Repaid loans per owner's gender (NULL gender is its own group)."""
    return _by_gender(loan, disp, client, REPAID)


def unpaid_by_gender(loan: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """Unpaid loans per owner's gender."""
    return _by_gender(loan, disp, client, UNPAID)


def repaid_control_total(loan: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """The repaid count through the owner join against a plain count of
    repaid loans; a difference means loans without an owner or with several."""
    joined = repaid_by_gender(loan, disp, client).agg(
        F.coalesce(F.sum("loans"), F.lit(0)).cast("bigint").alias("joined_loans"))
    plain = loan.where(_repaid()).agg(F.count(F.lit(1)).alias("plain_loans"))
    return (joined.select("joined_loans", plain.scalar().alias("plain_loans"))
                  .withColumn("difference", F.col("plain_loans") - F.col("joined_loans")))


def repayment_rate(loan: DataFrame, disp: DataFrame, client: DataFrame) -> DataFrame:
    """Per owner's gender: repaid and unpaid loans and the whole-number
    percentage repaid (halves away from zero)."""
    decided = loan.where(F.col("status").isin(*REPAID, *UNPAID))
    matched = owner_loans_with_client(decided, disp, client)
    agg = matched.groupBy("gender").agg(
        F.count_if(_repaid()).alias("repaid"), F.count_if(~_repaid()).alias("unpaid"))
    return agg.withColumn("repaid_pct",
                          percent_half_up("repaid", F.col("repaid") + F.col("unpaid")))


def borrower_age(loan: DataFrame, disp: DataFrame, client: DataFrame,
                 as_of: _dt.date | str | None = None) -> DataFrame:
    """Per owner's gender: matched loans and the age in the year of ``as_of``
    (default today) of the mean birth year, one weight per loan.  The mean
    year is rounded half away from zero exactly, from the integer sum."""
    year_now = F.year(as_date(as_of)) if as_of is not None else F.year(F.current_date())
    matched = owner_loans_with_client(loan, disp, client)
    agg = matched.groupBy("gender").agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.year("birth_date")).alias("_sum"), F.count("birth_date").alias("_n"))
    return agg.select("gender", "loans",
                      (year_now - round_half_up_ratio("_sum", "_n")).cast("bigint").alias("avg_age"))


def owners_by_district(client: DataFrame, disp: DataFrame, account: DataFrame,
                       district: DataFrame) -> DataFrame:
    """Distinct account owners per name of their home district, most first."""
    owners = (disp.where(F.col("type") == "OWNER")
                  .join(account.select("account_id"), "account_id", "left_semi")
                  .select("client_id").distinct())
    homes = client.join(owners, "client_id", "left_semi").select("client_id", "district_id")
    named = homes.join(district.select("district_id", "a2"), "district_id")
    return (named.groupBy("a2").agg(F.countDistinct("client_id").alias("owners"))
                 .orderBy(F.col("owners").desc(), F.col("a2").asc()))


def _branch_repaid(loan: DataFrame, disp: DataFrame, account: DataFrame,
                   district: DataFrame) -> DataFrame:
    matched = owner_loans(loan.where(_repaid()), disp)
    branch = account.select("account_id", "district_id").join(
        district.select("district_id"), "district_id", "left_semi")
    return matched.join(branch, "account_id")


def repaid_count_by_district(loan: DataFrame, disp: DataFrame, account: DataFrame,
                             district: DataFrame) -> DataFrame:
    """Repaid owner loans per branch district of the account, most first."""
    return (_branch_repaid(loan, disp, account, district).groupBy("district_id")
            .agg(F.count(F.lit(1)).alias("loans"))
            .orderBy(F.col("loans").desc(), F.col("district_id").asc()))


def repaid_amount_by_district(loan: DataFrame, disp: DataFrame, account: DataFrame,
                              district: DataFrame) -> DataFrame:
    """Total repaid owner-loan amount per branch district, largest first."""
    return (_branch_repaid(loan, disp, account, district).groupBy("district_id")
            .agg(F.sum("amount").cast("bigint").alias("amount"))
            .orderBy(F.col("amount").desc(), F.col("district_id").asc()))


def district_share(loan: DataFrame, disp: DataFrame, client: DataFrame,
                   district: DataFrame) -> DataFrame:
    """Per owner's home district: repaid loans, distinct customers, amount,
    and the district's percentage of all matched repaid amount.

    One ``groupBy`` computes the district figures; the grand total is a
    scalar subquery evaluated once, so no window spans the whole table.
    """
    matched = (owner_loans_with_client(loan.where(_repaid()), disp, client)
               .join(district.select(F.col("district_id").alias("client_district_id")),
                     "client_district_id"))
    per = matched.groupBy("client_district_id").agg(
        F.count(F.lit(1)).alias("customer_amount"),
        F.countDistinct("client_id").alias("distinct_customers"),
        F.sum("amount").cast("bigint").alias("loans_given_amount"),
        F.count(F.lit(1)).alias("loans_given_count"))
    total = matched.agg(F.sum("amount").cast("double")).scalar()
    return (per.select(F.col("client_district_id").alias("district_id"), "customer_amount",
                       "distinct_customers", "loans_given_amount", "loans_given_count",
                       (F.lit(100.0) * F.col("loans_given_amount").cast("double") / total)
                       .alias("amount_share"))
               .orderBy(F.col("loans_given_count").desc(), F.col("district_id").asc()))


def repayment_calendar(loan: DataFrame) -> DataFrame:
    """Instalments due per calendar month over all loans: their number, their sum and
    the part of it on unpaid loans.

    A loan of ``duration`` months falls due from the month after it was granted on.
    Loans that start in the same month and run equally long fall due together, so they
    are summed before their months are laid out: the rows handled grow with the loans,
    not with their instalments."""
    start = F.year("date").cast("bigint") * 12 + F.month("date")  # months since year 0, one on
    unpaid = F.when(F.col("status").isin("B", "D"), F.col("payments")).otherwise(0)
    together = loan.where("duration > 0").groupBy(start.alias("start"), F.col("duration").cast("bigint").alias("duration")).agg(
        F.count(F.lit(1)).alias("instalments"), F.sum("payments").alias("amount_due"), F.sum(unpaid).alias("unpaid_due"))
    due = together.withColumn("month", F.explode(F.expr("sequence(start, start + duration - 1)")))
    return due.groupBy("month").agg(*[F.sum(name).alias(name) for name in ("instalments", "amount_due", "unpaid_due")]).select(
        F.expr("month div 12").alias("year"), (F.col("month") % 12 + 1).alias("month"), "instalments", "amount_due", "unpaid_due")


def predict_unpaid_loans(loan: DataFrame, account: DataFrame) -> DataFrame:
    """The probability that each running loan is in debt, learned from which finished
    loans ended unpaid.  Its duration and the account's district and frequency of
    statements count; of several records of an account the first by value is taken."""
    accounts = account.groupBy("account_id").agg(F.min(F.struct("district_id", "frequency")).alias("account"))
    loans = loan.select("loan_id", "account_id", "duration", "status").join(accounts, "account_id", "left")
    told = {"duration": F.col("duration"), "district": F.col("account.district_id"), "frequency": F.col("account.frequency")}
    return outcome_probability(loans.where(F.col("status").isin("A", "B")), loans.where(F.col("status").isin("C", "D")), told,
                               F.when(F.col("status") == "B", 1).otherwise(0), "loan_id", "unpaid_probability")


def screen_clients(loan: DataFrame, disp: DataFrame, client: DataFrame,
                   born_after: int = 1990, min_balance: int = 1000, min_loans: int = 5) -> DataFrame:
    """Clients born after ``born_after`` with more than ``min_loans`` loans and
    an outstanding balance (amount - payments) above ``min_balance``, over
    every account they hold any disp row on."""
    young = client.where(F.year("birth_date") > F.lit(born_after)).select("client_id")
    rights = disp.join(young, "client_id", "left_semi").select("client_id", "account_id")
    matched = loan.select("account_id", "amount", "payments").join(rights, "account_id")
    agg = matched.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.sum(F.col("amount") - F.col("payments")).cast("bigint").alias("balance"))
    return agg.where((F.col("loan_count") > min_loans) & (F.col("balance") > min_balance))


def expired_cards(card: DataFrame, disp: DataFrame, client: DataFrame, district: DataFrame,
                  as_of: _dt.date | str = "1998-04-19", years: int = 3) -> DataFrame:
    """Cards whose validity (``issued`` + ``years`` calendar years, 29 February
    becoming 28 February) ended strictly before ``as_of``, with the holder
    (any disp role) and the region of the holder's home district."""
    expiry = add_years("issued", years)
    expired = card.select("card_id", "disp_id", expiry.alias("date_of_expired")).where(
        F.col("date_of_expired") < as_date(as_of))
    holder = disp.select("disp_id", "client_id")
    home = client.select("client_id", "district_id")
    region = district.select("district_id", F.col("a3").alias("address"))
    return (expired.join(holder, "disp_id").join(home, "client_id").join(region, "district_id")
                   .select("client_id", "card_id", "date_of_expired", "address"))


# --------------------------------------------------------------------------
# Jobs over a folder of tables
# --------------------------------------------------------------------------

def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def run_loan_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return loan_rollup(*_t(spark, folder, "loan"))


def run_account_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return account_ranking(*_t(spark, folder, "loan"))


def run_repaid_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return repaid_by_gender(*_t(spark, folder, "loan", "disp", "client"))


def run_unpaid_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return unpaid_by_gender(*_t(spark, folder, "loan", "disp", "client"))


def run_repaid_control_total(spark: SparkSession, folder: str) -> DataFrame:
    return repaid_control_total(*_t(spark, folder, "loan", "disp", "client"))


def run_repayment_rate(spark: SparkSession, folder: str) -> DataFrame:
    return repayment_rate(*_t(spark, folder, "loan", "disp", "client"))


def run_borrower_age(spark: SparkSession, folder: str) -> DataFrame:
    return borrower_age(*_t(spark, folder, "loan", "disp", "client"))


def run_owners_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return owners_by_district(*_t(spark, folder, "client", "disp", "account", "district"))


def run_repaid_count_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return repaid_count_by_district(*_t(spark, folder, "loan", "disp", "account", "district"))


def run_repaid_amount_by_district(spark: SparkSession, folder: str) -> DataFrame:
    return repaid_amount_by_district(*_t(spark, folder, "loan", "disp", "account", "district"))


def run_district_share(spark: SparkSession, folder: str) -> DataFrame:
    return district_share(*_t(spark, folder, "loan", "disp", "client", "district"))


def run_repayment_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return repayment_calendar(read_table(spark, folder, "loan"))


def run_predict_unpaid_loans(spark: SparkSession, folder: str) -> DataFrame:
    return predict_unpaid_loans(read_table(spark, folder, "loan"), read_table(spark, folder, "account"))


def run_screen_clients(spark: SparkSession, folder: str) -> DataFrame:
    return screen_clients(*_t(spark, folder, "loan", "disp", "client"))


def run_expired_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Expired cards on 1998-04-19, stored as the table cards_at_expiration."""
    cards = expired_cards(*_t(spark, folder, "card", "disp", "client", "district"))
    return replace_table(cards, "cards_at_expiration",
                         work_dir(spark, "cards_at_expiration", source_tag(folder)))
