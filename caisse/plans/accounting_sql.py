"""Reference SQL (DuckDB dialect) for the bookkeeping journal, used by the tests."""

ACCOUNTING_JOURNAL_SQL = """
WITH b AS (SELECT id_order, id_store, CAST(timezone('UTC', closed) AS DATE) AS day
      FROM (SELECT t.id_order, t.id_store, t.date_closed AS closed, row_number() OVER (
              PARTITION BY id_order ORDER BY date_closed DESC NULLS LAST, id_store DESC NULLS LAST) AS n
            FROM till_orders t)
      WHERE n = 1 AND id_order IS NOT NULL AND id_store IS NOT NULL AND closed IS NOT NULL),
l AS (SELECT DISTINCT ON (id_order_line) id_order, m_tax_percent AS rate,
             coalesce(CAST(m_total_price_inc_vat AS DECIMAL(24,9)), 0) AS gross,
             coalesce(CAST(m_total_price_exc_vat AS DECIMAL(24,9)), 0) AS net
      FROM order_details WHERE m_unit_price > 0),
p AS (SELECT DISTINCT ON (id_pay) id_order, upper(trim(dim_type)) AS tender,
             CAST(m_amount AS DECIMAL(24,9)) AS paid
      FROM payments WHERE upper(trim(dim_status)) = 'ACCEPTED' AND m_amount IS NOT NULL),
e AS (SELECT id_order, 'payment' AS entry, tender AS tender_type, CAST(NULL AS DOUBLE) AS tax_rate,
             paid AS amount FROM p
      UNION ALL SELECT id_order, 'sales', NULL, rate, -net FROM l
      UNION ALL SELECT id_order, 'vat', NULL, rate, net - gross FROM l),
due AS (SELECT b.*, coalesce((SELECT sum(amount) FROM e WHERE e.id_order = b.id_order), 0) AS due
        FROM b)
SELECT id_store, day, entry, tender_type, tax_rate, CAST(sum(amount) AS DOUBLE) AS amount
FROM b JOIN e USING (id_order) GROUP BY ALL
UNION ALL
SELECT id_store, day, 'tip', NULL, NULL, CAST(-sum(greatest(due, 0)) AS DOUBLE) FROM due GROUP BY ALL
UNION ALL
SELECT id_store, day, 'shortfall', NULL, NULL, CAST(-sum(least(due, 0)) AS DOUBLE)
FROM due GROUP BY ALL"""
