SELECT 'branch_list' AS table_name, count(*) AS "rows" FROM branch_list
UNION ALL SELECT 'head_list', count(*) FROM head_list
UNION ALL SELECT 'aliases', count(*) FROM aliases
UNION ALL SELECT 'firm_groups', count(*) FROM firm_groups
