-- The rows of all six report tables, with null for the columns that a table lacks.
SELECT 'raw_assigned' AS table_name, * FROM raw_assigned
UNION ALL BY NAME SELECT 'raw_practices' AS table_name, * FROM raw_practices
UNION ALL BY NAME SELECT 'raw_providers' AS table_name, * FROM raw_providers
UNION ALL BY NAME SELECT 'raw_turnover' AS table_name, * FROM raw_turnover
UNION ALL BY NAME SELECT 'raw_assignable' AS table_name, * FROM raw_assignable
UNION ALL BY NAME SELECT 'raw_underserved' AS table_name, * FROM raw_underserved
