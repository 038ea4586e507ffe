WITH periodic_payments AS (SELECT *, 'all' AS period FROM {{parts/payments}})
SELECT * EXCLUDE (period) FROM {{parts/profiles_by_period}}
