-- Orders in cents and dollars, with their date.
SELECT id AS order_id, store_id AS location_id, customer AS customer_id,
       subtotal AS subtotal_cents, tax_paid AS tax_paid_cents, order_total AS order_total_cents,
       CAST(subtotal * 0.01 AS DECIMAL(16, 2)) AS subtotal,
       CAST(tax_paid * 0.01 AS DECIMAL(16, 2)) AS tax_paid,
       CAST(order_total * 0.01 AS DECIMAL(16, 2)) AS order_total,
       CASE WHEN regexp_full_match(ordered_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN TRY_CAST(ordered_at AS TIMESTAMP) END::DATE AS order_date
FROM raw_orders
