-- Both payment tables, labelled by their origin.
SELECT *, 1::TINYINT AS target FROM business_transactions
UNION ALL
SELECT *, 0::TINYINT AS target FROM consumer_transactions
