-- uses: check_suite_staging, check_suite_intermediate, check_suite_marts
FROM check_suite_staging UNION ALL FROM check_suite_intermediate UNION ALL FROM check_suite_marts
