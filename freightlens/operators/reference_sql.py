"""Reference SQL of the reports, for DuckDB over the raw tables registered as views.

Each constant states, in plain SQL, what one report returns; the tests run it
next to the Spark job and compare the rows. The SQL takes another route than
the operators where it can: correlated subqueries and recursion instead of
windows, unions instead of full joins, ``DISTINCT *`` instead of keyed
deduplication.
"""

from __future__ import annotations

from ..sources.tables import PRIMARY_KEYS, SCHEMAS
from .quality import FOREIGN_KEYS, declared_lengths
from .repair import REPAIR_REFERENCE_CODES

# French month names without accents, January to December, as a DuckDB list.
_MONTHS = ("['JANVIER','FEVRIER','MARS','AVRIL','MAI','JUIN','JUILLET','AOUT','SEPTEMBRE',"
           "'OCTOBRE','NOVEMBRE','DECEMBRE']")
START = "DATE '2021-09-01'"


def _period_cols(p: str = "period") -> str:
    return (f"{p} AS period, CAST(year({p}) AS INTEGER) AS year, "
            f"CAST(month({p}) AS INTEGER) AS month, list_extract({_MONTHS}, month({p})) AS month_name")


def _status(shipped: str, received: str) -> str:
    return (f"CASE WHEN {shipped} IS NULL THEN 'INCONNU' WHEN {received} IS NULL THEN 'EN COURS' "
            f"ELSE 'RECU' END")


def _text(received: str, placeholder: str) -> str:
    return f"coalesce(strftime({received}, '%Y-%m-%d'), '{placeholder}')"


CLIENT_BALANCE_CREDIT = """
WITH p AS (SELECT DISTINCT * FROM parcels),
     y AS (SELECT DISTINCT * FROM payments),
     pt AS (SELECT client_id, count(parcel_id) AS n, sum(weight_kg) AS w,
                   sum(weight_kg * price_per_kg) AS f FROM p GROUP BY client_id),
     yt AS (SELECT client_id, sum(amount) AS paid FROM y GROUP BY client_id)
SELECT c.client_id, c.client_name, CAST(pt.n AS BIGINT) AS parcel_count,
       CAST(pt.w AS DECIMAL(38,3)) AS total_weight,
       CAST(coalesce(pt.f, 0) AS DECIMAL(38,5)) AS amount_due,
       CAST(coalesce(yt.paid, 0) AS DECIMAL(38,2)) AS amount_paid,
       CAST(coalesce(yt.paid, 0) - coalesce(pt.f, 0) AS DECIMAL(38,5)) AS balance
FROM client_accounts c
LEFT JOIN pt ON pt.client_id = c.client_id
LEFT JOIN yt ON yt.client_id = c.client_id
"""

CLIENT_BALANCE_DUE = """
WITH p AS (SELECT DISTINCT * FROM parcels),
     y AS (SELECT DISTINCT * FROM payments),
     pt AS (SELECT client_id, count(parcel_id) AS n, round(sum(weight_kg), 2) AS w,
                   round(sum(weight_kg * price_per_kg), 2) AS f FROM p GROUP BY client_id),
     yt AS (SELECT client_id, round(sum(amount), 2) AS paid FROM y GROUP BY client_id)
SELECT c.client_id, c.client_name, CAST(coalesce(pt.n, 0) AS BIGINT) AS parcel_count,
       CAST(coalesce(pt.w, 0) AS DECIMAL(38,2)) AS total_weight,
       CAST(coalesce(pt.f, 0) AS DECIMAL(38,2)) AS amount_due,
       CAST(coalesce(yt.paid, 0) AS DECIMAL(38,2)) AS amount_paid,
       CAST(coalesce(pt.f, 0) - coalesce(yt.paid, 0) AS DECIMAL(38,2)) AS balance
FROM client_accounts c
LEFT JOIN pt ON pt.client_id = c.client_id
LEFT JOIN yt ON yt.client_id = c.client_id
"""

CLIENT_AMOUNT_DUE = """
WITH p AS (SELECT DISTINCT * FROM parcels)
SELECT c.client_id, c.client_name, CAST(count(p.parcel_id) AS BIGINT) AS parcel_count,
       CAST(round(sum(p.weight_kg), 2) AS DECIMAL(38,2)) AS total_weight,
       CAST(round(sum(p.weight_kg * p.price_per_kg), 2) AS DECIMAL(38,2)) AS amount_due
FROM client_accounts c LEFT JOIN p ON p.client_id = c.client_id
GROUP BY c.client_id, c.client_name
"""

CLIENT_AMOUNT_PAID = """
WITH y AS (SELECT DISTINCT * FROM payments)
SELECT c.client_id, c.client_name, CAST(round(sum(y.amount), 2) AS DECIMAL(38,2)) AS amount_paid
FROM client_accounts c LEFT JOIN y ON y.client_id = c.client_id
GROUP BY c.client_id, c.client_name
"""

CLIENT_PAYMENT_HISTORY = """
SELECT c.client_id, c.client_name, c.phone, c.notes, y.payment_id, y.payment_date, y.amount, y.reason
FROM client_accounts c LEFT JOIN (SELECT DISTINCT * FROM payments) y ON y.client_id = c.client_id
"""

CLIENT_PARCEL_LINES = """
SELECT c.client_id, c.client_name, p.parcel_id, p.shipment_id, p.weight_kg, p.price_per_kg,
       p.details, CAST(p.weight_kg * p.price_per_kg AS DECIMAL(38,5)) AS charge
FROM client_accounts c LEFT JOIN (SELECT DISTINCT * FROM parcels) p ON p.client_id = c.client_id
"""

TOP_CLIENTS_BY_FREIGHT = """
WITH a AS (
  SELECT c.client_id, c.client_name, sum(p.weight_kg * p.price_per_kg) AS amount_due
  FROM client_accounts c JOIN (SELECT DISTINCT * FROM parcels) p ON p.client_id = c.client_id
  GROUP BY c.client_id, c.client_name)
SELECT client_id, client_name, CAST(amount_due AS DECIMAL(38,5)) AS amount_due,
       CAST((SELECT count(*) FROM a b WHERE b.amount_due > a.amount_due) + 1 AS INTEGER) AS rank
FROM a
WHERE amount_due > 0
  AND (SELECT count(*) FROM a b WHERE b.amount_due > a.amount_due AND b.amount_due > 0) < 10
"""

CLIENT_MONTHLY_STATEMENT = """
WITH p AS (SELECT DISTINCT * FROM parcels),
     y AS (SELECT DISTINCT * FROM payments),
     ch AS (SELECT p.client_id, CAST(date_trunc('month', s.ship_date) AS DATE) AS period,
                   sum(p.weight_kg * p.price_per_kg) AS charged
            FROM p JOIN shipments s ON p.shipment_id = s.shipment_id
            WHERE s.ship_date IS NOT NULL GROUP BY 1, 2),
     pd AS (SELECT client_id, CAST(date_trunc('month', payment_date) AS DATE) AS period,
                   sum(amount) AS paid
            FROM y WHERE payment_date IS NOT NULL GROUP BY 1, 2),
     keys AS (SELECT client_id, period FROM ch UNION SELECT client_id, period FROM pd),
     m AS (SELECT k.client_id, k.period, coalesce(ch.charged, 0) AS charged,
                  coalesce(pd.paid, 0) AS paid
           FROM keys k
           LEFT JOIN ch ON ch.client_id = k.client_id AND ch.period = k.period
           LEFT JOIN pd ON pd.client_id = k.client_id AND pd.period = k.period
           WHERE k.client_id IN (SELECT client_id FROM client_accounts))
SELECT m.client_id, m.period, CAST(m.charged AS DECIMAL(38,5)) AS charged,
       CAST(m.paid AS DECIMAL(38,2)) AS paid,
       CAST((SELECT sum(b.charged - b.paid) FROM m b
             WHERE b.client_id = m.client_id AND b.period <= m.period) AS DECIMAL(38,5))
         AS balance_to_date
FROM m
"""

_CONTAINER_PARTS = """
     r AS (SELECT container_id, min(reception_date) AS rd FROM receptions
           WHERE container_id IS NOT NULL GROUP BY container_id),
     k AS (SELECT container_id, count(package_id) AS n, sum(feet) AS feet,
                  sum(feet * price_per_foot) AS recv FROM container_packages GROUP BY container_id),
     y AS (SELECT container_id, sum(amount) AS amt FROM container_payments GROUP BY container_id),
     e AS (SELECT container_id, sum(amount) AS amt FROM expenses GROUP BY container_id)
"""

CONTAINER_MARGINS = f"""
WITH {_CONTAINER_PARTS}
SELECT c.container_id, c.container_number, {_status('d.dispatch_date', 'r.rd')} AS status,
       c.capacity_feet, CAST(coalesce(k.feet, 0) AS DECIMAL(38,3)) AS feet_loaded,
       CAST(coalesce(k.n, 0) AS BIGINT) AS package_count,
       CAST(coalesce(k.recv, 0) AS DECIMAL(38,5)) AS receivable,
       CAST(coalesce(y.amt, 0) AS DECIMAL(38,2)) AS received,
       CAST(coalesce(e.amt, 0) AS DECIMAL(38,2)) AS expenses,
       CAST(coalesce(k.recv, 0) - coalesce(y.amt, 0) AS DECIMAL(38,5)) AS outstanding,
       CAST(coalesce(k.recv, 0) - coalesce(e.amt, 0) AS DECIMAL(38,5)) AS gross_margin
FROM containers c
LEFT JOIN dispatches d ON d.dispatch_id = c.dispatch_id
LEFT JOIN r ON r.container_id = c.container_id
LEFT JOIN k ON k.container_id = c.container_id
LEFT JOIN y ON y.container_id = c.container_id
LEFT JOIN e ON e.container_id = c.container_id
"""

CONTAINER_LOAD = f"""
WITH {_CONTAINER_PARTS}
SELECT c.container_id, c.container_number, d.dispatch_date,
       {_status('d.dispatch_date', 'r.rd')} AS status, {_text('r.rd', 'A CONFIRMER')} AS reception_text,
       c.capacity_feet, CAST(coalesce(k.feet, 0) AS DECIMAL(38,3)) AS feet_loaded,
       CAST(coalesce(k.n, 0) AS BIGINT) AS package_count
FROM containers c
LEFT JOIN dispatches d ON d.dispatch_id = c.dispatch_id
LEFT JOIN r ON r.container_id = c.container_id
LEFT JOIN k ON k.container_id = c.container_id
"""

CONTAINER_TRACKING = f"""
SELECT c.container_id, c.container_number, d.dispatch_date,
       {_status('d.dispatch_date', 'r.reception_date')} AS status
FROM containers c
LEFT JOIN dispatches d ON d.dispatch_id = c.dispatch_id
LEFT JOIN receptions r ON r.container_id = c.container_id
"""

MARGIN_BY_DESTINATION_MONTH = f"""
SELECT d.destination_id, CAST(date_trunc('month', d.dispatch_date) AS DATE) AS period,
       CAST(count(*) AS BIGINT) AS container_count,
       CAST(sum(m.receivable) AS DECIMAL(38,5)) AS receivable,
       CAST(sum(m.received) AS DECIMAL(38,2)) AS received,
       CAST(sum(m.expenses) AS DECIMAL(38,2)) AS expenses,
       CAST(sum(m.gross_margin) AS DECIMAL(38,5)) AS gross_margin
FROM ({CONTAINER_MARGINS}) m
JOIN containers c ON c.container_id = m.container_id
LEFT JOIN dispatches d ON d.dispatch_id = c.dispatch_id
GROUP BY 1, 2
"""

CONTAINER_TURNAROUND_BY_DESTINATION = """
WITH r AS (SELECT container_id, min(reception_date) AS rd FROM receptions
           WHERE container_id IS NOT NULL GROUP BY container_id),
     x AS (SELECT d.destination_id, datediff('day', d.dispatch_date, r.rd) AS t
           FROM containers c JOIN dispatches d ON d.dispatch_id = c.dispatch_id
           JOIN r ON r.container_id = c.container_id
           WHERE d.dispatch_date IS NOT NULL AND r.rd IS NOT NULL),
     o AS (SELECT destination_id, t,
                  row_number() OVER (PARTITION BY destination_id ORDER BY t) AS rn,
                  count(*) OVER (PARTITION BY destination_id) AS n FROM x)
SELECT destination_id, CAST(max(n) AS BIGINT) AS received_count, CAST(min(t) AS INTEGER) AS min_days,
       CAST(max(CASE WHEN rn = (n + 1) // 2 THEN t END) AS INTEGER) AS median_days,
       CAST(max(CASE WHEN rn = (9 * n + 9) // 10 THEN t END) AS INTEGER) AS p90_days,
       CAST(max(t) AS INTEGER) AS max_days, CAST(avg(t) AS DOUBLE) AS avg_days
FROM o GROUP BY destination_id
"""

CONTAINER_CLIENT_INVOICES = """
SELECT cl.client_id, cl.client_name, cl.phone,
       CASE WHEN c.container_id IS NOT NULL THEN p.container_id ELSE 'NONE' END AS container_id,
       CAST(sum(p.feet * p.price_per_foot) AS DECIMAL(38,5)) AS invoice_total
FROM container_packages p
LEFT JOIN containers c ON c.container_id = p.container_id
LEFT JOIN client_accounts cl ON cl.client_id = p.client_id
GROUP BY 1, 2, 3, 4
"""

CONTAINER_CLIENT_BALANCE = """
WITH k AS (SELECT client_id, count(package_id) AS n, sum(feet) AS feet,
                  sum(feet * price_per_foot) AS due FROM container_packages GROUP BY client_id),
     y AS (SELECT client_id, sum(amount) AS paid FROM container_payments GROUP BY client_id)
SELECT c.client_id, c.client_name, CAST(coalesce(k.n, 0) AS BIGINT) AS package_count,
       CAST(coalesce(k.feet, 0) AS DECIMAL(38,3)) AS feet_used,
       CAST(coalesce(k.due, 0) AS DECIMAL(38,5)) AS amount_due,
       CAST(coalesce(y.paid, 0) AS DECIMAL(38,2)) AS amount_paid,
       CAST(coalesce(k.due, 0) - coalesce(y.paid, 0) AS DECIMAL(38,5)) AS balance
FROM client_accounts c
LEFT JOIN k ON k.client_id = c.client_id
LEFT JOIN y ON y.client_id = c.client_id
"""

CONTAINER_UTILIZATION = """
WITH k AS (SELECT container_id, sum(feet) AS feet FROM container_packages GROUP BY container_id)
SELECT c.container_id, c.capacity_feet, CAST(coalesce(k.feet, 0) AS DECIMAL(38,3)) AS feet_loaded,
       CAST(coalesce(k.feet, 0) AS DOUBLE) / CAST(c.capacity_feet AS DOUBLE) AS fill_ratio,
       coalesce(k.feet, 0) > c.capacity_feet AS over_capacity
FROM containers c LEFT JOIN k ON k.container_id = c.container_id
WHERE c.capacity_feet > 0
"""

CONTAINER_PAYMENT_MISMATCH = """
SELECT y.payment_id, y.payment_date, y.client_id, y.container_id, y.amount
FROM container_payments y
WHERE y.client_id IS NOT NULL AND y.container_id IS NOT NULL
  AND y.container_id IN (SELECT container_id FROM containers)
  AND NOT EXISTS (SELECT 1 FROM container_packages p
                  WHERE p.container_id = y.container_id AND p.client_id = y.client_id)
"""

_FIRST_RECEPTION = """
     r AS (SELECT shipment_id, min(reception_date) AS rd FROM receptions
           WHERE shipment_id IS NOT NULL GROUP BY shipment_id)
"""

SHIPMENT_TRACKING = f"""
WITH {_FIRST_RECEPTION}
SELECT s.shipment_id, s.ship_date, s.destination_id, s.label,
       {_status('s.ship_date', 'r.rd')} AS status, {_text('r.rd', 'A CONFIRMER')} AS reception_text
FROM shipments s LEFT JOIN r ON r.shipment_id = s.shipment_id
"""

_UNUSED_DESTINATIONS = """
SELECT * FROM destinations
WHERE destination_id NOT IN (SELECT destination_id FROM shipments WHERE destination_id IS NOT NULL)
"""

SHIPMENTS_WITH_DESTINATIONS = f"""
SELECT t.*, d.destination_name
FROM ({SHIPMENT_TRACKING}) t LEFT JOIN destinations d ON d.destination_id = t.destination_id
UNION ALL
SELECT NULL, NULL, u.destination_id, NULL, NULL, NULL, u.destination_name
FROM ({_UNUSED_DESTINATIONS}) u
"""

SHIPMENT_PARCEL_LINES = f"""
WITH l AS ({SHIPMENTS_WITH_DESTINATIONS}),
     p AS (SELECT DISTINCT * FROM parcels)
SELECT l.*, p.parcel_id, p.client_id, p.shipment_id AS parcel_shipment_id, p.weight_kg,
       p.price_per_kg, p.details, CAST(p.weight_kg * p.price_per_kg AS DECIMAL(38,5)) AS charge
FROM l LEFT JOIN p ON p.shipment_id = l.shipment_id
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, p.parcel_id, p.client_id, p.shipment_id,
       p.weight_kg, p.price_per_kg, p.details, CAST(p.weight_kg * p.price_per_kg AS DECIMAL(38,5))
FROM p WHERE p.shipment_id IS NULL OR p.shipment_id NOT IN (SELECT shipment_id FROM shipments)
"""

SHIPMENT_COST = f"""
WITH {_FIRST_RECEPTION},
     p AS (SELECT DISTINCT * FROM parcels),
     pt AS (SELECT shipment_id, count(parcel_id) AS n, sum(weight_kg) AS w,
                   sum(weight_kg * price_per_kg) AS f FROM p GROUP BY shipment_id),
     ex AS (SELECT shipment_id, sum(amount) AS oc FROM expenses
            WHERE container_id IS NULL GROUP BY shipment_id),
     ships AS (
       SELECT s.shipment_id, s.ship_date, {_status('s.ship_date', 'r.rd')} AS status,
              {_text('r.rd', 'A CONFIRMER')} AS reception_text, coalesce(pt.n, 0) AS n, s.label,
              d.destination_name, coalesce(round(pt.w, 2), 0) AS w,
              coalesce(round(pt.f, 2), 0) AS f, coalesce(round(ex.oc, 2), 0) AS oc
       FROM shipments s
       LEFT JOIN r ON r.shipment_id = s.shipment_id
       LEFT JOIN destinations d ON d.destination_id = s.destination_id
       LEFT JOIN pt ON pt.shipment_id = s.shipment_id
       LEFT JOIN ex ON ex.shipment_id = s.shipment_id),
     orphan AS (SELECT * FROM pt
                WHERE shipment_id IS NULL OR shipment_id NOT IN (SELECT shipment_id FROM shipments)),
     nullrow AS (
       SELECT * FROM (SELECT count(*) AS cnt, coalesce(sum(n), 0) AS n,
                             coalesce(round(sum(w), 2), 0) AS w,
                             coalesce(round(sum(f), 2), 0) AS f FROM orphan)
       WHERE cnt > 0 OR EXISTS ({_UNUSED_DESTINATIONS}))
SELECT shipment_id, ship_date, status, reception_text, CAST(n AS BIGINT) AS parcel_count, label,
       destination_name, CAST(w AS DECIMAL(38,2)) AS total_weight, CAST(f AS DECIMAL(38,2)) AS freight,
       CAST(oc AS DECIMAL(38,2)) AS other_costs, CAST(f + oc AS DECIMAL(38,2)) AS total_cost
FROM ships
UNION ALL
SELECT NULL, NULL, NULL, 'A confirmer', CAST(n AS BIGINT), NULL, NULL, CAST(w AS DECIMAL(38,2)),
       CAST(f AS DECIMAL(38,2)), NULL, NULL
FROM nullrow
"""

SHIPMENT_TOTALS = f"""
SELECT shipment_id, ship_date, status, reception_text, parcel_count, label, destination_name,
       total_weight, freight
FROM ({SHIPMENT_COST})
"""

SHIPMENT_SUMMARY = f"""
WITH {_FIRST_RECEPTION},
     p AS (SELECT DISTINCT * FROM parcels),
     pt AS (SELECT shipment_id, count(parcel_id) AS n, sum(coalesce(weight_kg, 0)) AS w,
                   sum(coalesce(weight_kg, 0) * price_per_kg) AS f FROM p GROUP BY shipment_id),
     ex AS (SELECT shipment_id, sum(amount) AS oc FROM expenses
            WHERE container_id IS NULL GROUP BY shipment_id)
SELECT s.shipment_id, s.ship_date, {_status('s.ship_date', 'r.rd')} AS status,
       {_text('r.rd', 'A Confirmer')} AS reception_text, CAST(pt.n AS BIGINT) AS parcel_count,
       s.label, d.destination_name, CAST(pt.w AS DECIMAL(38,3)) AS total_weight,
       CAST(pt.f AS DECIMAL(38,5)) AS freight,
       CAST(coalesce(ex.oc, 0) AS DECIMAL(38,2)) AS other_costs,
       CAST(pt.f + coalesce(ex.oc, 0) AS DECIMAL(38,5)) AS total_cost
FROM shipments s
LEFT JOIN r ON r.shipment_id = s.shipment_id
LEFT JOIN destinations d ON d.destination_id = s.destination_id
LEFT JOIN pt ON pt.shipment_id = s.shipment_id
LEFT JOIN ex ON ex.shipment_id = s.shipment_id
"""

SHIPMENT_MANIFEST = """
WITH p AS (SELECT DISTINCT * FROM parcels),
     keyed AS (SELECT CASE WHEN shipment_id IN (SELECT shipment_id FROM shipments)
                           THEN shipment_id END AS sid, * FROM p)
SELECT k.sid AS shipment_id, s.ship_date, d.destination_name, s.declared_status, s.label,
       CAST(sum(k.weight_kg) AS DECIMAL(38,3)) AS total_weight,
       CAST(count(*) AS BIGINT) AS parcel_count,
       CAST(sum(k.weight_kg * k.price_per_kg) AS DECIMAL(38,5)) AS freight
FROM keyed k
LEFT JOIN shipments s ON s.shipment_id = k.sid
LEFT JOIN destinations d ON d.destination_id = s.destination_id
GROUP BY 1, 2, 3, 4, 5
"""

SHIPMENT_EXPENSE_LINES = """
WITH e AS (SELECT * FROM expenses WHERE container_id IS NULL)
SELECT s.shipment_id, s.label, e.expense_id, e.expense_date, e.description, e.amount
FROM shipments s LEFT JOIN e ON e.shipment_id = s.shipment_id
UNION ALL
SELECT NULL, NULL, e.expense_id, e.expense_date, e.description, e.amount
FROM e WHERE e.shipment_id IS NULL OR e.shipment_id NOT IN (SELECT shipment_id FROM shipments)
"""

SHIPMENT_EXPENSE_TOTALS = f"""
SELECT shipment_id, CAST(coalesce(round(sum(amount), 2), 0) AS DECIMAL(38,2)) AS other_costs
FROM ({SHIPMENT_EXPENSE_LINES})
GROUP BY shipment_id
"""

DESTINATION_MONTHLY_VOLUME = """
WITH p AS (SELECT DISTINCT * FROM parcels),
     pt AS (SELECT shipment_id, count(*) AS n, sum(weight_kg) AS w,
                   sum(weight_kg * price_per_kg) AS f FROM p GROUP BY shipment_id)
SELECT s.destination_id, CAST(date_trunc('month', s.ship_date) AS DATE) AS period,
       CAST(count(*) AS BIGINT) AS shipment_count, CAST(coalesce(sum(pt.n), 0) AS BIGINT) AS parcel_count,
       CAST(coalesce(sum(pt.w), 0) AS DECIMAL(38,3)) AS total_weight,
       CAST(coalesce(sum(pt.f), 0) AS DECIMAL(38,5)) AS freight
FROM shipments s LEFT JOIN pt ON pt.shipment_id = s.shipment_id
GROUP BY 1, 2
"""

TRANSIT_TIME_BY_DESTINATION = f"""
WITH {_FIRST_RECEPTION},
     x AS (SELECT s.destination_id, datediff('day', CAST(s.ship_date AS DATE), r.rd) AS t
           FROM shipments s JOIN r ON r.shipment_id = s.shipment_id
           WHERE s.ship_date IS NOT NULL AND r.rd IS NOT NULL),
     o AS (SELECT destination_id, t,
                  row_number() OVER (PARTITION BY destination_id ORDER BY t) AS rn,
                  count(*) OVER (PARTITION BY destination_id) AS n FROM x)
SELECT destination_id, CAST(max(n) AS BIGINT) AS received_count, CAST(min(t) AS INTEGER) AS min_days,
       CAST(max(CASE WHEN rn = (n + 1) // 2 THEN t END) AS INTEGER) AS median_days,
       CAST(max(CASE WHEN rn = (9 * n + 9) // 10 THEN t END) AS INTEGER) AS p90_days,
       CAST(max(t) AS INTEGER) AS max_days, CAST(avg(t) AS DOUBLE) AS avg_days
FROM o GROUP BY destination_id
"""

RECEPTION_BACKLOG = f"""
WITH {_FIRST_RECEPTION}
SELECT s.shipment_id, s.ship_date, s.destination_id,
       CAST(datediff('day', CAST(s.ship_date AS DATE), DATE '2025-06-30') AS INTEGER) AS days_waiting
FROM shipments s LEFT JOIN r ON r.shipment_id = s.shipment_id
WHERE s.ship_date IS NOT NULL AND r.rd IS NULL
  AND datediff('day', CAST(s.ship_date AS DATE), DATE '2025-06-30') > 60
"""

DECLARED_STATUS_MISMATCH = f"""
WITH {_FIRST_RECEPTION},
     t AS (SELECT s.shipment_id, s.declared_status, s.ship_date,
                  {_status('s.ship_date', 'r.rd')} AS status
           FROM shipments s LEFT JOIN r ON r.shipment_id = s.shipment_id),
     i AS (SELECT shipment_id, declared_status, status,
                  CASE WHEN declared_status IS NULL THEN 'missing'
                       WHEN declared_status NOT IN ('EN ATTENTE', 'EXPEDIE') THEN 'invalid'
                       WHEN declared_status = 'EN ATTENTE' AND status = 'RECU' THEN 'contradicts'
                       WHEN declared_status = 'EXPEDIE' AND ship_date IS NULL THEN 'contradicts'
                  END AS issue FROM t)
SELECT * FROM i WHERE issue IS NOT NULL
"""

YEAR_SPINE = """
SELECT CAST(y AS INTEGER) AS year,
       CAST((SELECT count(*) FROM shipments WHERE year(ship_date) = y) AS BIGINT) AS row_count
FROM range(2000, 2030) t(y)
"""

MONTHLY_BUDGET = f"""
SELECT {_period_cols()}, CAST(budget AS DECIMAL(38,2)) AS budget
FROM (SELECT CAST(date_trunc('month', budget_date) AS DATE) AS period, sum(amount) AS budget
      FROM budgets GROUP BY 1)
"""

MONTHLY_SHIPMENTS = f"""
SELECT {_period_cols()}, CAST(pc AS BIGINT) AS parcel_count, CAST(sc AS BIGINT) AS shipment_count,
       CAST(w AS DECIMAL(38,2)) AS total_weight, CAST(f AS DECIMAL(38,2)) AS freight,
       CAST(oc AS DECIMAL(38,2)) AS other_costs, CAST(tc AS DECIMAL(38,2)) AS total_cost
FROM (SELECT CAST(date_trunc('month', ship_date) AS DATE) AS period, sum(parcel_count) AS pc,
             count(shipment_id) AS sc, sum(total_weight) AS w, sum(freight) AS f,
             sum(other_costs) AS oc, sum(total_cost) AS tc
      FROM ({SHIPMENT_COST}) GROUP BY 1)
"""

MONTHLY_PAYMENTS = f"""
SELECT {_period_cols()}, CAST(n AS BIGINT) AS payment_count, CAST(total AS DECIMAL(38,2)) AS receipts
FROM (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS period, count(*) AS n,
             sum(amount) AS total
      FROM (SELECT DISTINCT * FROM payments) GROUP BY 1)
"""

BUDGET_VS_SHIPMENTS = f"""
SELECT b.*, s.parcel_count, s.shipment_count, s.total_weight, s.freight, s.other_costs, s.total_cost
FROM ({MONTHLY_BUDGET}) b LEFT JOIN ({MONTHLY_SHIPMENTS}) s ON s.period = b.period
"""

MONTHLY_LEDGER = f"""
SELECT b.*, p.payment_count, p.receipts
FROM ({BUDGET_VS_SHIPMENTS}) b LEFT JOIN ({MONTHLY_PAYMENTS}) p ON p.period = b.period
"""

MONTHLY_NET = f"""
SELECT period, year, month, month_name,
       CAST(coalesce(budget, 0) AS DECIMAL(38,2)) AS budget,
       CAST(coalesce(parcel_count, 0) AS BIGINT) AS parcel_count,
       CAST(coalesce(shipment_count, 0) AS BIGINT) AS shipment_count,
       CAST(coalesce(total_weight, 0) AS DECIMAL(38,2)) AS total_weight,
       CAST(coalesce(freight, 0) AS DECIMAL(38,2)) AS freight,
       CAST(coalesce(other_costs, 0) AS DECIMAL(38,2)) AS other_costs,
       CAST(coalesce(total_cost, 0) AS DECIMAL(38,2)) AS total_cost,
       CAST(coalesce(payment_count, 0) AS BIGINT) AS payment_count,
       CAST(coalesce(receipts, 0) AS DECIMAL(38,2)) AS receipts,
       CAST(round(coalesce(budget, 0) + coalesce(receipts, 0) - coalesce(total_cost, 0), 2)
            AS DECIMAL(38,2)) AS net
FROM ({MONTHLY_LEDGER})
"""

_DATED_NET = f"(SELECT * FROM ({MONTHLY_NET}) WHERE period IS NOT NULL)"

PRIOR_MONTHS_TOTAL = f"""
SELECT a.period,
       CAST(coalesce((SELECT sum(b.net) FROM {_DATED_NET} b
                      WHERE b.period >= {START} AND b.period < a.period), 0) AS DECIMAL(38,2))
         AS prior_total
FROM {_DATED_NET} a
"""

PREVIOUS_MONTH_NET = f"""
SELECT a.period,
       CAST(CASE WHEN a.period = {START} THEN 0 ELSE coalesce(b.net, 0) END AS DECIMAL(38,2))
         AS previous_net
FROM {_DATED_NET} a
LEFT JOIN {_DATED_NET} b ON b.period = CAST(a.period - INTERVAL 1 MONTH AS DATE)
"""

CASH_TWO_MONTH = f"""
SELECT a.period, a.net,
       CAST(CASE WHEN a.period = {START} THEN 0 ELSE coalesce(b.net, 0) END AS DECIMAL(38,2))
         AS previous_net,
       CAST(CASE WHEN a.period <> {START} AND b.period IS NOT NULL THEN round(a.net + b.net, 2) END
            AS DECIMAL(38,2)) AS closing
FROM {_DATED_NET} a
LEFT JOIN {_DATED_NET} b ON b.period = CAST(a.period - INTERVAL 1 MONTH AS DATE)
"""

CASH_ON_HAND = f"""
WITH RECURSIVE n AS {_DATED_NET},
chain(period, budget, receipts, total_cost, net, opening, closing) AS (
  SELECT period, budget, receipts, total_cost, net, CAST(0 AS DECIMAL(38,2)), net
  FROM n WHERE period = {START}
  UNION ALL
  SELECT m.period, m.budget, m.receipts, m.total_cost, m.net, c.closing,
         CAST(c.closing + (c.receipts - c.total_cost) + m.net AS DECIMAL(38,2))
  FROM chain c JOIN n m ON m.period = CAST(c.period + INTERVAL 1 MONTH AS DATE))
SELECT period, budget, receipts, total_cost, net, CAST(opening AS DECIMAL(38,2)) AS opening,
       CAST(closing AS DECIMAL(38,2)) AS closing
FROM chain
"""

CASH_RUNNING_BALANCE = f"""
WITH RECURSIVE n AS {_DATED_NET},
chain(period, budget, receipts, total_cost, net, opening, closing) AS (
  SELECT period, budget, receipts, total_cost, net, CAST(0 AS DECIMAL(38,2)), net
  FROM n WHERE period = {START}
  UNION ALL
  SELECT m.period, m.budget, m.receipts, m.total_cost, m.net, c.closing,
         CAST(c.closing + m.net AS DECIMAL(38,2))
  FROM chain c JOIN n m ON m.period = CAST(c.period + INTERVAL 1 MONTH AS DATE))
SELECT period, budget, receipts, total_cost, net, CAST(opening AS DECIMAL(38,2)) AS opening,
       CAST(closing AS DECIMAL(38,2)) AS closing
FROM chain
"""

DAILY_CASH_MOVEMENTS = """
WITH moves AS (
  SELECT payment_date AS day, amount AS r, CAST(NULL AS DECIMAL(18,2)) AS s
  FROM (SELECT DISTINCT * FROM payments)
  UNION ALL SELECT payment_date, amount, NULL FROM container_payments
  UNION ALL SELECT expense_date, NULL, amount FROM expenses)
SELECT day, CAST(coalesce(sum(r), 0) AS DECIMAL(38,2)) AS receipts,
       CAST(coalesce(sum(s), 0) AS DECIMAL(38,2)) AS spending,
       CAST(coalesce(sum(r), 0) - coalesce(sum(s), 0) AS DECIMAL(38,2)) AS net
FROM moves WHERE day IS NOT NULL GROUP BY day
"""

EXPENSE_OUTLIERS = """
WITH e AS (SELECT *, CAST(amount AS DOUBLE) AS a FROM expenses WHERE amount IS NOT NULL),
     g AS (SELECT description, median(a) AS m FROM e GROUP BY description HAVING count(*) >= 5),
     x AS (SELECT e.*, abs(e.a - g.m) AS dev FROM e
           JOIN g ON e.description IS NOT DISTINCT FROM g.description),
     dd AS (SELECT description, median(dev) AS d FROM x GROUP BY description)
SELECT x.expense_id, x.description, x.amount, x.dev / dd.d AS score
FROM x JOIN dd ON x.description IS NOT DISTINCT FROM dd.description
WHERE dd.d > 0 AND x.dev / dd.d > 5
"""

SHIPMENT_PURGE = """
WITH c AS (SELECT shipment_id FROM shipments WHERE ship_date < TIMESTAMP '2020-07-01 00:00:00'),
     ref AS (SELECT shipment_id FROM parcels WHERE shipment_id IS NOT NULL
             UNION SELECT shipment_id FROM expenses WHERE shipment_id IS NOT NULL)
SELECT c.shipment_id,
       CASE WHEN c.shipment_id IN (SELECT shipment_id FROM ref) THEN 'blocked' ELSE 'removed' END
         AS outcome,
       CAST(CASE WHEN c.shipment_id IN (SELECT shipment_id FROM ref) THEN 0
                 ELSE (SELECT count(*) FROM receptions r WHERE r.shipment_id = c.shipment_id)
            END AS BIGINT) AS receptions_removed
FROM c
"""

CLIENT_NAMES_BY_SEGMENT = """
SELECT notes, CAST(count(client_name) AS BIGINT) AS name_count,
       coalesce(string_agg(client_name, '' ORDER BY client_id), '') AS names
FROM client_accounts GROUP BY notes
"""

AUDIT_RECEPTION_UNIQUENESS = """
SELECT shipment_id, CAST(count(*) AS BIGINT) AS row_count FROM receptions
WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1
"""

AUDIT_DECLARED_STATUS = """
SELECT shipment_id, declared_status FROM shipments
WHERE declared_status IS NOT NULL AND declared_status NOT IN ('EN ATTENTE', 'EXPEDIE')
"""


def _audit_primary_keys() -> str:
    parts = [f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS row_count,
       CASE WHEN {k} IS NULL THEN 'NULL' ELSE 'REPEATED' END AS violation
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1""" for t, k in PRIMARY_KEYS.items()]
    return "\nUNION ALL\n".join(parts)


def _audit_foreign_keys() -> str:
    parts = [f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS orphan_value,
       CAST(count(*) AS BIGINT) AS row_count
FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)
GROUP BY {c}""" for t, c, p, k in FOREIGN_KEYS]
    return "\nUNION ALL\n".join(parts)


def _audit_text_lengths() -> str:
    parts = []
    for table in SCHEMAS:
        for column, limit in declared_lengths(table).items():
            parts.append(f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
       CAST({limit} AS INTEGER) AS declared_length, CAST(count(*) AS BIGINT) AS row_count
FROM {table} WHERE length({column}) > {limit} HAVING count(*) > 0""")
    return "\nUNION ALL\n".join(parts)


def _data_quality_audit() -> str:
    parts = []
    for t, k in PRIMARY_KEYS.items():
        parts.append(f"""SELECT 'key', '{t}', '{k}', count(*) FROM {t}
WHERE {k} IS NULL OR {k} IN (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)""")
    parts.append("""SELECT 'unique', 'receptions', 'shipment_id', count(*) FROM receptions
WHERE shipment_id IN (SELECT shipment_id FROM receptions WHERE shipment_id IS NOT NULL
                      GROUP BY shipment_id HAVING count(*) > 1)""")
    for t, c, p, k in FOREIGN_KEYS:
        parts.append(f"""SELECT 'reference', '{t}', '{c}', count(*) FROM {t}
WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)""")
    parts.append("""SELECT 'enum', 'shipments', 'declared_status', count(*) FROM shipments
WHERE declared_status IS NOT NULL AND declared_status NOT IN ('EN ATTENTE', 'EXPEDIE')""")
    for table in SCHEMAS:
        for column, limit in declared_lengths(table).items():
            parts.append(f"""SELECT 'length', '{table}', '{column}', count(*) FROM {table}
WHERE length({column}) > {limit}""")
    body = "\nUNION ALL\n".join(parts)
    return f"""SELECT c AS "check", t AS table_name, col AS column_name,
       CAST(n AS BIGINT) AS violations
FROM ({body}) v(c, t, col, n) WHERE n > 0"""


def _load_raw_tables() -> str:
    parts = []
    for table, schema in SCHEMAS.items():
        key = schema.fields[0].name
        parts.append(f"""SELECT '{table}' AS table_name,
       CAST((SELECT count(*) FROM {table}) AS BIGINT) AS rows_read,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS BIGINT) AS rows_distinct,
       CAST((SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                                   WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) = 1))
            AS BIGINT) AS rows_written,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) -
            (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table})
                                   WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) = 1))
            AS BIGINT) AS rows_quarantined""")
    return "\nUNION ALL\n".join(parts)


AUDIT_PRIMARY_KEYS = _audit_primary_keys()
AUDIT_FOREIGN_KEYS = _audit_foreign_keys()
AUDIT_TEXT_LENGTHS = _audit_text_lengths()
DATA_QUALITY_AUDIT = _data_quality_audit()
LOAD_RAW_TABLES = _load_raw_tables()

_PUBLISHED = {
    "client_balance_credit": CLIENT_BALANCE_CREDIT, "client_balance_due": CLIENT_BALANCE_DUE,
    "shipment_tracking": SHIPMENT_TRACKING, "shipment_summary": SHIPMENT_SUMMARY,
    "shipment_cost": SHIPMENT_COST, "container_load": CONTAINER_LOAD,
    "container_margins": CONTAINER_MARGINS, "container_client_balance": CONTAINER_CLIENT_BALANCE,
    "container_client_invoices": CONTAINER_CLIENT_INVOICES, "cash_on_hand": CASH_ON_HAND,
}
PUBLISH_REPORTS = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})"
    for name, sql in _PUBLISHED.items())

# Reference SQL by report name.
REFERENCE_SQL = {
    "client_balance_credit": CLIENT_BALANCE_CREDIT,
    "client_balance_due": CLIENT_BALANCE_DUE,
    "client_amount_due": CLIENT_AMOUNT_DUE,
    "client_amount_paid": CLIENT_AMOUNT_PAID,
    "client_payment_history": CLIENT_PAYMENT_HISTORY,
    "client_parcel_lines": CLIENT_PARCEL_LINES,
    "top_clients_by_freight": TOP_CLIENTS_BY_FREIGHT,
    "client_monthly_statement": CLIENT_MONTHLY_STATEMENT,
    "container_margins": CONTAINER_MARGINS,
    "container_load": CONTAINER_LOAD,
    "container_tracking": CONTAINER_TRACKING,
    "margin_by_destination_month": MARGIN_BY_DESTINATION_MONTH,
    "container_client_invoices": CONTAINER_CLIENT_INVOICES,
    "container_turnaround_by_destination": CONTAINER_TURNAROUND_BY_DESTINATION,
    "container_client_balance": CONTAINER_CLIENT_BALANCE,
    "container_utilization": CONTAINER_UTILIZATION,
    "container_payment_mismatch": CONTAINER_PAYMENT_MISMATCH,
    "shipment_tracking": SHIPMENT_TRACKING,
    "shipments_with_destinations": SHIPMENTS_WITH_DESTINATIONS,
    "shipment_parcel_lines": SHIPMENT_PARCEL_LINES,
    "shipment_totals": SHIPMENT_TOTALS,
    "shipment_cost": SHIPMENT_COST,
    "shipment_summary": SHIPMENT_SUMMARY,
    "shipment_manifest": SHIPMENT_MANIFEST,
    "shipment_expense_lines": SHIPMENT_EXPENSE_LINES,
    "shipment_expense_totals": SHIPMENT_EXPENSE_TOTALS,
    "destination_monthly_volume": DESTINATION_MONTHLY_VOLUME,
    "transit_time_by_destination": TRANSIT_TIME_BY_DESTINATION,
    "reception_backlog": RECEPTION_BACKLOG,
    "declared_status_mismatch": DECLARED_STATUS_MISMATCH,
    "year_spine": YEAR_SPINE,
    "monthly_budget": MONTHLY_BUDGET,
    "monthly_shipments": MONTHLY_SHIPMENTS,
    "monthly_payments": MONTHLY_PAYMENTS,
    "budget_vs_shipments": BUDGET_VS_SHIPMENTS,
    "monthly_ledger": MONTHLY_LEDGER,
    "monthly_net": MONTHLY_NET,
    "prior_months_total": PRIOR_MONTHS_TOTAL,
    "previous_month_net": PREVIOUS_MONTH_NET,
    "cash_two_month": CASH_TWO_MONTH,
    "cash_on_hand": CASH_ON_HAND,
    "cash_running_balance": CASH_RUNNING_BALANCE,
    "daily_cash_movements": DAILY_CASH_MOVEMENTS,
    "expense_outliers": EXPENSE_OUTLIERS,
    "shipment_purge": SHIPMENT_PURGE,
    "client_names_by_segment": CLIENT_NAMES_BY_SEGMENT,
    "audit_primary_keys": AUDIT_PRIMARY_KEYS,
    "audit_reception_uniqueness": AUDIT_RECEPTION_UNIQUENESS,
    "audit_foreign_keys": AUDIT_FOREIGN_KEYS,
    "audit_declared_status": AUDIT_DECLARED_STATUS,
    "audit_text_lengths": AUDIT_TEXT_LENGTHS,
    "data_quality_audit": DATA_QUALITY_AUDIT,
    "repair_reference_codes": REPAIR_REFERENCE_CODES,
    "load_raw_tables": LOAD_RAW_TABLES,
    "publish_reports": PUBLISH_REPORTS,
}
