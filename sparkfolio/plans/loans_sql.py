"""Reference SQL (DuckDB dialect) for the loan book analyses."""

from __future__ import annotations

_OWNER_LOANS = """ol AS (
  SELECT l.*, c.client_id, c.gender, c.birth_date, c.district_id AS client_district_id
  FROM loan l JOIN disp d ON d.account_id = l.account_id AND d.type = 'OWNER'
              JOIN client c ON c.client_id = d.client_id)"""

_OWNER_LOANS_NO_CLIENT = """olb AS (
  SELECT l.*, d.client_id FROM loan l
  JOIN disp d ON d.account_id = l.account_id AND d.type = 'OWNER')"""

# Loan count, mean and total by year, quarter and month with subtotals.
LOAN_ROLLUP_SQL = """SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month,
       CASE grouping(year(date), quarter(date), month(date))
         WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       CAST(count(*) AS BIGINT) AS loans, avg(amount) AS avg_amount,
       CAST(sum(amount) AS BIGINT) AS sum_amount
FROM loan GROUP BY ROLLUP (year(date), quarter(date), month(date))"""

# Repaid loans with their account's repaid count and mean amount.
ACCOUNT_RANKING_SQL = """WITH r AS (SELECT loan_id, account_id, amount FROM loan WHERE status IN ('A', 'C'))
SELECT loan_id, account_id, amount,
       CAST(count(*) OVER (PARTITION BY account_id) AS BIGINT) AS account_loans,
       avg(amount) OVER (PARTITION BY account_id) AS account_avg_amount
FROM r"""

# Repaid loans per owner's gender.
REPAID_BY_GENDER_SQL = f"""WITH {_OWNER_LOANS}
SELECT gender, CAST(count(*) AS BIGINT) AS loans FROM ol WHERE status IN ('A', 'C') GROUP BY gender"""

# Unpaid loans per owner's gender.
UNPAID_BY_GENDER_SQL = f"""WITH {_OWNER_LOANS}
SELECT gender, CAST(count(*) AS BIGINT) AS loans FROM ol WHERE status IN ('B', 'D') GROUP BY gender"""

# Joined against plain repaid counts.
REPAID_CONTROL_TOTAL_SQL = f"""WITH {_OWNER_LOANS},
j AS (SELECT CAST(count(*) AS BIGINT) AS joined_loans FROM ol WHERE status IN ('A', 'C')),
p AS (SELECT CAST(count(*) AS BIGINT) AS plain_loans FROM loan WHERE status IN ('A', 'C'))
SELECT joined_loans, plain_loans, plain_loans - joined_loans AS difference FROM j, p"""

# Percentage repaid per owner's gender.
REPAYMENT_RATE_SQL = f"""WITH {_OWNER_LOANS},
g AS (SELECT gender, CAST(count(*) FILTER (WHERE status IN ('A', 'C')) AS BIGINT) AS repaid,
             CAST(count(*) FILTER (WHERE status IN ('B', 'D')) AS BIGINT) AS unpaid
      FROM ol WHERE status IN ('A', 'B', 'C', 'D') GROUP BY gender)
SELECT gender, repaid, unpaid,
       CAST((200 * repaid + repaid + unpaid) // (2 * (repaid + unpaid)) AS BIGINT) AS repaid_pct FROM g"""

# Age of the mean birth year per owner's gender, as of the current year.
BORROWER_AGE_SQL = f"""WITH {_OWNER_LOANS}
SELECT gender, CAST(count(*) AS BIGINT) AS loans,
       CAST(year(current_date) - (2 * sum(year(birth_date)) + count(birth_date))
            // (2 * count(birth_date)) AS BIGINT) AS avg_age
FROM ol GROUP BY gender"""

# Distinct owners per name of their home district.
OWNERS_BY_DISTRICT_SQL = """SELECT dt.a2, CAST(count(DISTINCT c.client_id) AS BIGINT) AS owners
FROM client c JOIN district dt ON dt.district_id = c.district_id
WHERE c.client_id IN (SELECT d.client_id FROM disp d JOIN account a ON a.account_id = d.account_id
                      WHERE d.type = 'OWNER')
GROUP BY dt.a2"""

_BRANCH = f"""{_OWNER_LOANS_NO_CLIENT},
br AS (SELECT olb.*, a.district_id FROM olb JOIN account a ON a.account_id = olb.account_id
       WHERE olb.status IN ('A', 'C') AND a.district_id IN (SELECT district_id FROM district))"""

# Repaid owner loans per branch district.
REPAID_COUNT_BY_DISTRICT_SQL = f"""WITH {_BRANCH}
SELECT district_id, CAST(count(*) AS BIGINT) AS loans FROM br GROUP BY district_id"""

# Repaid owner-loan amount per branch district.
REPAID_AMOUNT_BY_DISTRICT_SQL = f"""WITH {_BRANCH}
SELECT district_id, CAST(sum(amount) AS BIGINT) AS amount FROM br GROUP BY district_id"""

# Repaid loans, customers, amount and share per owner's home district.
DISTRICT_SHARE_SQL = f"""WITH {_OWNER_LOANS},
m AS (SELECT ol.* FROM ol JOIN district dt ON dt.district_id = ol.client_district_id
      WHERE ol.status IN ('A', 'C')),
tot AS (SELECT CAST(sum(amount) AS DOUBLE) AS t FROM m)
SELECT client_district_id AS district_id, CAST(count(*) AS BIGINT) AS customer_amount,
       CAST(count(DISTINCT client_id) AS BIGINT) AS distinct_customers,
       CAST(sum(amount) AS BIGINT) AS loans_given_amount, CAST(count(*) AS BIGINT) AS loans_given_count,
       100.0 * CAST(sum(amount) AS DOUBLE) / (SELECT t FROM tot) AS amount_share
FROM m GROUP BY client_district_id"""

# Young clients with many loans and a large balance.
SCREEN_CLIENTS_SQL = """SELECT d.client_id, CAST(count(*) AS BIGINT) AS loan_count,
       CAST(sum(l.amount - l.payments) AS BIGINT) AS balance
FROM loan l JOIN disp d ON d.account_id = l.account_id JOIN client c ON c.client_id = d.client_id
WHERE year(c.birth_date) > 1990
GROUP BY d.client_id HAVING count(*) > 5 AND sum(l.amount - l.payments) > 1000"""

# Cards expired before 1998-04-19 with holder and region.
EXPIRED_CARDS_SQL = """SELECT c.client_id, k.card_id, CAST(k.issued + INTERVAL 3 YEAR AS DATE) AS date_of_expired,
       dt.a3 AS address
FROM card k JOIN disp d ON d.disp_id = k.disp_id JOIN client c ON c.client_id = d.client_id
JOIN district dt ON dt.district_id = c.district_id
WHERE CAST(k.issued + INTERVAL 3 YEAR AS DATE) < DATE '1998-04-19'"""

# Instalments due per calendar month.
REPAYMENT_CALENDAR_SQL = """WITH due AS (
  SELECT date_trunc('month', date) + to_months(CAST(k AS INTEGER)) AS m, payments, status
  FROM (SELECT *, unnest(range(1, duration + 1)) AS k FROM loan WHERE duration > 0))
SELECT year(m) AS year, month(m) AS month, count(*) AS instalments, CAST(sum(payments) AS BIGINT) AS amount_due,
       CAST(sum(CASE WHEN status IN ('B', 'D') THEN payments ELSE 0 END) AS BIGINT) AS unpaid_due
FROM due GROUP BY m"""
