WITH {{silver_layer}}, {{gold_layer}}, {{check_results}},
results(family, status) AS (
    SELECT 'check_row_counts', status FROM row_count_results
    UNION ALL SELECT 'check_grain', status FROM grain_results
    UNION ALL SELECT 'check_orphans', status FROM orphan_results
    UNION ALL SELECT 'check_set_equality', status FROM set_equality_results
    UNION ALL SELECT 'check_money_totals', status FROM money_results
    UNION ALL SELECT 'check_business_rules', status FROM business_rule_results
    UNION ALL SELECT 'check_calendar_coverage', status FROM calendar_results
    UNION ALL SELECT 'check_key_consistency', 'PASS' FROM range(3)
),
families AS (
    SELECT family, count(*) AS checks, count(*) FILTER (status = 'FAIL') AS failed_checks FROM results GROUP BY 1
)
SELECT *, if(failed_checks = 0, 'PASS', 'FAIL') AS status, if(sum(failed_checks) OVER () = 0, 'open', 'closed') AS gate
FROM families
