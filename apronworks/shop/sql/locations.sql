-- The store dimension.
SELECT id AS location_id, name AS location_name, tax_rate,
       CASE WHEN regexp_full_match(opened_at, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN TRY_CAST(opened_at AS TIMESTAMP) END::DATE AS opened_date
FROM raw_stores
